"""MinHash signatures, LSH bands and odd sketches for estimating set similarity.

Each MinHash sample flips one bit of the sketch. Samples shared by two sets cancel in the XOR of
their sketches, so its population count measures only their differences, and the estimate gets more
precise as similarity increases. See Mitzenmacher, Pagh and Pham, "Efficient estimation for high
similarities using odd sketches".
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sizerun.llm.hashing import pair_hashes

_ELEMENTS_PER_STEP = 256


@dataclass(frozen=True)
class Sketcher:
    """Computes LSH band keys and odd sketches for sets of 64-bit hashes.

    With the defaults, two sets with Jaccard similarity 0.75 share no band with probability 2e-6.

    Attributes:
        samples: MinHash samples per set. The sketch uses all of them; the bands use a prefix.
        bands: Number of LSH bands.
        band_samples: Samples per band.
        bits: Sketch length in bits. Must be a multiple of 64.
        seed: Random seed for the hash functions.
    """

    samples: int = 512
    bands: int = 48
    band_samples: int = 5
    bits: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples or self.bits % 64:
            raise ValueError(
                "The bands must fit into the samples, and the bits fill 64-bit words"
            )

    def summarize(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and odd sketch of a non-empty set, both as int64 arrays."""
        hashes32 = (elements >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), _ELEMENTS_PER_STEP):
            permuted = (
                hashes32[start : start + _ELEMENTS_PER_STEP, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        samples = pair_hashes(min_hashes.astype(np.uint64), self._salts)
        banded = samples[: self.bands * self.band_samples].reshape(self.bands, -1)
        bit_positions = (samples >> np.uint64(32)).astype(np.int64) % self.bits
        parities = np.bincount(bit_positions, minlength=self.bits) & 1
        return banded.sum(axis=1).view(np.int64), np.packbits(parities).view(np.int64)

    def similarity(self, distance: int) -> float:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        if 2 * distance >= self.bits:
            return 0.0
        return max(
            1 + self.bits / (4 * self.samples) * math.log(1 - 2 * distance / self.bits),
            0.0,
        )

    def max_distance(self, similarity: float, n_std_devs: float = 5.0) -> int:
        """Return the mean Hamming distance at `similarity` plus `n_std_devs` standard deviations."""
        flips = 2 * self.samples * (1 - similarity)
        decay = math.exp(-2 * flips / self.bits)
        sampling_variance = 2 * flips * similarity * decay**2
        collision_variance = max(self.bits * (1 - decay**2) / 4 - flips * decay**2, 0.0)
        std_dev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(self.bits * (1 - decay) / 2 + n_std_devs * std_dev)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no LSH band."""
        return (1 - similarity**self.band_samples) ** self.bands

    @cached_property
    def _salts(self) -> np.ndarray:
        return np.random.PCG64(self.seed).random_raw(self.samples)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return self._salts.astype(np.uint32) | np.uint32(1)


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each of `sketches` to `sketch`."""
    return np.bitwise_count((sketches ^ sketch).view(np.uint64)).sum(axis=-1)
