"""Compile license templates into word-level finite automata.

| Markup | Meaning |
| --- | --- |
| `[the terms of]` | Optional text, which may contain nested markup |
| `{license\\|licence}` | One of several alternatives, which may contain nested markup |
| `<holder:1-12>` | Wildcard matching any 1 to 12 words |

All other text is required and must match word for word. Case, ASCII punctuation and whitespace are
ignored, so comment markers and line breaks inside a notice don't affect matching.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MARKUP = re.compile(r"([\[\]{}|]|<\w+:\d+-\d+>)")
_WILDCARD = re.compile(r"<\w+:(\d+)-(\d+)>")

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_ACCEPT_STATE = -1


def split_normalized_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Match(NamedTuple):
    """A matched word span [`start`, `end`) containing `n_fixed` literal (non-wildcard) words."""

    start: int
    end: int
    n_fixed: int


class Template:
    """A nondeterministic finite automaton with one state per word and no epsilon transitions."""

    def __init__(self, label: str, markup: str) -> None:
        self.label = label
        self._expected: list[bytes | None] = []
        self._following: list[frozenset[int]] = []
        tokens = _MARKUP.split(markup)
        entry_states, self._mandatory = self._compile(
            tokens, frozenset([_ACCEPT_STATE])
        )
        if tokens:
            raise ValueError(f"Unbalanced markup in a template of {label}")
        if _ACCEPT_STATE in entry_states or any(
            self._expected[state] is None for state in entry_states
        ):
            raise ValueError(
                f"A template of {label} doesn't begin with wording of its own"
            )
        self._entries: dict[bytes, list[int]] = {}
        for state in entry_states:
            self._entries.setdefault(self._expected[state], []).append(state)

    def may_match(self, vocabulary: set[bytes]) -> bool:
        """Check that `vocabulary` contains every required word and at least one start word."""
        return self._mandatory <= vocabulary and not vocabulary.isdisjoint(
            self._entries
        )

    def accepted(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Yield the match with the most literal words at each end position, in a single pass."""
        active: dict[int, tuple[int, int]] = {}
        for index, word in enumerate(words):
            if not active and word not in self._entries:
                continue
            pending = dict.fromkeys(self._entries.get(word, ()), (0, index)) | active
            active = {}
            for state, (n_fixed, start) in pending.items():
                expected = self._expected[state]
                if expected is None or expected == word:
                    candidate = (n_fixed + (expected is not None), start)
                    for next_state in self._following[state]:
                        active[next_state] = max(
                            candidate, active.get(next_state, candidate)
                        )
            if _ACCEPT_STATE in active:
                n_fixed, start = active.pop(_ACCEPT_STATE)
                yield Match(start, index + 1, n_fixed)

    def find(self, words: Sequence[bytes]) -> list[Match]:
        """Return matches in order, resolving overlaps in favor of the most literal words."""
        matches: list[Match] = []
        for match in self.accepted(words):
            if not matches or match.start >= matches[-1].end:
                matches.append(match)
            elif match.n_fixed > matches[-1].n_fixed:
                matches[-1] = match
        return matches

    def _compile(
        self, tokens: list[str], entry_states: frozenset[int]
    ) -> tuple[frozenset[int], frozenset[bytes]]:
        """Pop `tokens` back to an opening delimiter, building a fragment leading to `entry_states`.

        Returns the fragment's own entry states and its required words.
        """
        required_words: frozenset[bytes] = frozenset()
        while tokens and tokens[-1] not in ("[", "{", "|"):
            token = tokens.pop()
            if token in ("]", "}"):
                branches = [self._compile(tokens, entry_states)]
                while (delimiter := tokens.pop() if tokens else "") == "|":
                    branches.append(self._compile(tokens, entry_states))
                if delimiter + token not in ("[]", "{}"):
                    raise ValueError(f"Unbalanced markup in a template of {self.label}")
                if token == "]":
                    branches.append((entry_states, frozenset()))
                branch_entry_states, branch_required_words = zip(*branches, strict=True)
                entry_states = frozenset.union(*branch_entry_states)
                required_words |= frozenset.intersection(*branch_required_words)
            elif wildcard := _WILDCARD.fullmatch(token):
                min_words = int(wildcard[1])
                max_words = int(wildcard[2])
                exit_states = entry_states
                for n_consumed in reversed(range(max_words)):
                    entry_states = self._state(None, entry_states) | (
                        exit_states if n_consumed >= min_words else set()
                    )
            else:
                words = split_normalized_words(token.encode())
                required_words |= set(words)
                for word in reversed(words):
                    entry_states = self._state(word, entry_states)
        return entry_states, required_words

    def _state(
        self, expected: bytes | None, next_states: frozenset[int]
    ) -> frozenset[int]:
        self._expected.append(expected)
        self._following.append(next_states)
        return frozenset([len(self._expected) - 1])
