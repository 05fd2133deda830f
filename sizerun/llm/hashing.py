"""64-bit hashes of words and word n-grams."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers from the SplitMix64 generator.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return one hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    mixed = left * _GOLDEN_RATIO_MULTIPLIER + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Each pass doubles the window, up to `width`."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = pair_hashes(hashes[:-shift], hashes[shift:])
        current_width += shift
    return hashes
