"""Train a span tagger on labelled texts and apply it to texts of any length.

Text is scored in overlapping windows. Each character takes its scores from the window in which it
has context on both sides, and tags are decoded as a single Viterbi path over the whole text. This
avoids conflicting predictions and lets a span cross any number of windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from sizerun.llm.pii.network import N_SYMBOLS, BiLstmCrf, viterbi_decode
from sizerun.llm.pii.patterns import Span
from sizerun.llm.tasks import run_bounds, offsets_from_lengths

# BIO encoding: tag 0 is outside any span. For kind k, 2k + 1 begins a span and 2k + 2 continues it.
_OUTSIDE_TAG = 0

# The separator between texts, and the penalty that prevents a span from crossing it.
_PADDING, _BARRIER = "\n", -1e3

_WINDOWS_PER_BATCH = 256
_TRAINING_WINDOW, _TRAINING_BATCH = 64, 48


class LabelledText(NamedTuple):
    """A text and its complete set of non-overlapping labelled spans."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class SpanTagger:
    """A trained tagger. Windows are `stride` apart, with `context` extra characters per side."""

    network: BiLstmCrf
    kinds: tuple[str, ...]
    stride: int = 256
    context: int = 32

    @classmethod
    def train(
        cls,
        examples: Sequence[LabelledText],
        steps: int = 1_000,
        features: int = 6,
        hidden: int = 12,
        seed: int = 0,
    ) -> Self:
        """Train a tagger for the span kinds in `examples`, using randomly sampled windows."""
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        if not kinds:
            raise ValueError("The examples hold no span to learn from")
        symbols = _encode_symbols("".join(_PADDING + text for text, _ in examples))
        tags = np.full(len(symbols), _OUTSIDE_TAG)
        offsets = offsets_from_lengths([1 + len(text) for text, _ in examples])[:-1] + 1
        for offset, (_, spans) in zip(offsets, examples, strict=True):
            for kind, start, end in spans:
                tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
                tags[offset + start] -= 1
        rng = np.random.default_rng(seed)

        def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            while True:
                starts = rng.integers(len(symbols), size=_TRAINING_BATCH)
                positions = (np.arange(_TRAINING_WINDOW)[:, None] + starts) % len(
                    symbols
                )
                yield symbols[positions], tags[positions]

        untrained = BiLstmCrf.initial(2 * len(kinds) + 1, features, hidden, rng)
        return cls(untrained.fit(sample_batches(), steps), kinds)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text, in order. Texts are tagged independently."""
        n_windows = np.array([-(-len(text) // self.stride) for text in texts], np.int64)
        # Pack the texts into one buffer, padding each to whole windows plus one window's context.
        widths = n_windows * self.stride + self.context + 1
        offsets = offsets_from_lengths(widths)[:-1] + self.context
        padded = (
            text.ljust(width, _PADDING)
            for text, width in zip(texts, widths, strict=True)
        )
        symbols = _encode_symbols(_PADDING * self.context + "".join(padded))
        is_text = np.zeros(len(symbols), dtype=bool)
        for offset, text in zip(offsets, texts, strict=True):
            is_text[offset : offset + len(text)] = True
        packed_offsets = offsets_from_lengths(n_windows) * self.stride
        shifts = np.repeat(offsets - packed_offsets[:-1], n_windows)
        window_starts = np.arange(0, packed_offsets[-1], self.stride) + shifts

        spans: list[list[Span]] = [[] for _ in texts]
        for kind, start, end in self._spans(
            *self._decode(symbols, is_text, window_starts)
        ):
            text_idx = offsets.searchsorted(start, side="right") - 1
            spans[text_idx].append(
                Span(kind, int(start - offsets[text_idx]), int(end - offsets[text_idx]))
            )
        return spans

    def _decode(
        self, symbols: np.ndarray, is_text: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and tags of the characters inside spans on the Viterbi path.

        A pruning pass computes an upper bound on each character's score gain over the outside tag.
        If every segment containing a character has a negative total gain, it must be outside. The
        path splits at those positions, so only the remaining candidates are stored and decoded.
        """
        transition = (
            self.network.transition
            - self.network.transition[_OUTSIDE_TAG, _OUTSIDE_TAG]
        )
        max_entry = transition.max(axis=0)[1:, None]
        max_exit = transition[1:, _OUTSIDE_TAG].max()
        gains = np.empty(len(symbols))
        for positions, scores in self._window_scores(symbols, window_starts):
            gains[positions] = (scores[:, 1:] + max_entry).max(axis=1) - scores[
                :, _OUTSIDE_TAG
            ]
        prefix_sums = np.concatenate([[0], np.where(is_text, gains, _BARRIER).cumsum()])
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        is_candidate = is_text & (
            suffix_max - np.minimum.accumulate(prefix_sums[:-1]) + max_exit >= 0
        )

        candidates = np.flatnonzero(is_candidate)
        candidate_scores = [np.empty((0, len(transition)))]
        candidate_windows = np.unique(
            window_starts[window_starts.searchsorted(candidates, side="right") - 1]
        )
        for positions, scores in self._window_scores(symbols, candidate_windows):
            candidate_scores.append(
                scores.transpose(2, 0, 1)[is_candidate[positions.T]]
            )
        segment_bounds = run_bounds(candidates - np.arange(len(candidates)))
        tags = viterbi_decode(
            np.concatenate(candidate_scores), segment_bounds, transition
        )
        return candidates[tags != _OUTSIDE_TAG], tags[tags != _OUTSIDE_TAG]

    def _window_scores(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and scores for each batch of windows, excluding the context margins."""
        relative_positions = np.arange(-self.context, self.stride + self.context)[
            :, None
        ]
        for first in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            positions = (
                relative_positions + window_starts[first : first + _WINDOWS_PER_BATCH]
            )
            inner_positions = positions[self.context : self.context + self.stride]
            yield inner_positions, self.network.scores(symbols[positions], self.context)

    def _spans(
        self, positions: np.ndarray, tags: np.ndarray
    ) -> Iterator[tuple[str, int, int]]:
        kind_ids = (tags - 1) // 2
        is_start = tags % 2 == 1
        is_start[1:] |= (np.diff(positions) > 1) | (np.diff(kind_ids) != 0)
        bounds = run_bounds(is_start.cumsum())
        for first, stop in zip(bounds[:-1], bounds[1:], strict=True):
            yield self.kinds[kind_ids[first]], positions[first], positions[stop - 1] + 1


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(code_points, N_SYMBOLS - 1).astype(np.intp)
