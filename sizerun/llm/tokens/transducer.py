"""BPE merging as a lazily built deterministic transducer from bytes to token ids.

This relies on two properties. First, the tokens before any token boundary are the encoding of that
prefix. Second, regardless of future input, the token covering the last byte read must start at a
position where the remaining input is a prefix of some token. Tokens shared by the encodings up to
all such positions are therefore final and can be emitted. A state is the input since the last
final token. Its length is bounded for a given vocabulary (Berglund and van der Merwe, "Formalizing
BPE tokenization"), so the state space is finite, but too large to enumerate.
"""

import math
from array import array
from collections.abc import Mapping

# The pending bytes and, for each of their prefixes, the length of the last token in its encoding.
State = tuple[bytes, bytes]

INITIAL_STATE: State = (b"", b"")

_MAX_TOKEN_BYTES = 255


class MergeTransducer:
    """Streaming BPE encoder. `ranks` maps each token to its id, and lower ids merge first.

    Ids are emitted as packed 32-bit integers. The transition cache is cleared whenever it would
    exceed `max_transitions` entries.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 500_000
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        if max(map(len, ranks)) > _MAX_TOKEN_BYTES:
            raise ValueError(f"A token may have at most {_MAX_TOKEN_BYTES} bytes")
        self._ranks = ranks
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_transitions = max_transitions
        self._transitions: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def feed(self, state: State, data: bytes) -> tuple[bytes, State]:
        """Consume `data` and return the finalized token ids and the next state."""
        pending, last_lengths = state
        lookup, output = self._transitions.get, []
        for i in range(len(data)):
            buf = pending + data[i : i + 1]
            emitted, pending, last_lengths = lookup(buf) or self._determinise(
                buf, last_lengths
            )
            output.append(emitted)
        return b"".join(output), (pending, last_lengths)

    def finish(self, state: State) -> bytes:
        """Return the token ids for the bytes still pending at the end of the input."""
        pending, last_lengths = state
        ids, end = array("i"), len(pending)
        while end:
            start = end - last_lengths[end - 1]
            ids.append(self._ranks[pending[start:end]])
            end = start
        return ids[::-1].tobytes()

    def _determinise(
        self, buf: bytes, last_lengths: bytes
    ) -> tuple[bytes, bytes, bytes]:
        last_lengths += bytes([self._last_token_length(buf)])
        candidates = {i for i in range(len(buf)) if buf[i:] in self._beginnings}
        while len(candidates) > 1:
            rightmost = max(candidates)
            candidates.remove(rightmost)
            candidates.add(rightmost - last_lengths[rightmost - 1])
        (boundary,) = candidates
        emitted = self.finish((buf[:boundary], last_lengths)) if boundary else b""
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
        transition = self._transitions[buf] = (
            emitted,
            buf[boundary:],
            last_lengths[boundary:],
        )
        return transition

    def _last_token_length(self, data: bytes) -> int:
        """Apply all merges (lowest rank, then leftmost) and return the last token's length."""
        get_rank, no_merge = self._ranks.get, math.inf
        bounds = list(range(len(data) + 1))
        pair_ranks = [get_rank(data[i : i + 2], no_merge) for i in range(len(data) - 1)]
        while pair_ranks and (min_rank := min(pair_ranks)) != no_merge:
            i = pair_ranks.index(min_rank)
            del bounds[i + 1], pair_ranks[i]
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(data[bounds[i] : bounds[i + 2]], no_merge)
            if i:
                pair_ranks[i - 1] = get_rank(
                    data[bounds[i - 1] : bounds[i + 1]], no_merge
                )
        return len(data) - bounds[-2]
