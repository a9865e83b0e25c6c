"""Circulant MinHash (Li and Li, "C-MinHash", 2022) with LSH banding.

The whole signature is derived from two permutations. The first maps a set's elements to random positions
in the universe. Signature entry k is their minimum under the second, circularly shifted by k positions.
An element's hash values are therefore contiguous in one lookup table and can be read as a single slice.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Size of the hash space. Sets of around a million elements saturate it, which inflates their similarity.
UNIVERSE_SIZE = 1 << 20

_ELEMENTS_PER_BATCH = 128


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are a candidate pair if all `rows` entries match in any of the `bands`."""

    rows: int
    bands: int

    @classmethod
    def reaching(cls, similarity: float, rows: int, miss_rate: float) -> "Banding":
        """Choose the fewest bands whose false negative rate at this Jaccard similarity is at most `miss_rate`."""
        if not (0 < similarity <= 1 and 0 < miss_rate < 1 and rows > 0):
            raise ValueError(
                "similarity and miss_rate must lie between 0 and 1, and a band needs a row"
            )
        return cls(
            rows,
            (
                1
                if similarity == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows)))
            ),
        )


class CirculantMinHash:
    """Computes MinHash signatures. Each task rebuilds the two permutations (8 MB) from the seed to avoid serializing them."""

    def __init__(self, banding: Banding, seed: int = 42):
        rng = np.random.RandomState(seed)
        length = banding.rows * banding.bands
        self.scatter, self.values = (
            rng.permutation(UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        self._shifted = sliding_window_view(
            np.resize(self.values, UNIVERSE_SIZE + length - 1), length
        )
        self._weights = rng.randint(
            1 << 64, size=(banding.bands, banding.rows), dtype=np.uint64
        ) | np.uint64(1)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty set from its element hashes."""
        positions = self.scatter[hashes % UNIVERSE_SIZE]
        minima = self._shifted[positions[:_ELEMENTS_PER_BATCH]].min(axis=0)
        for start in range(_ELEMENTS_PER_BATCH, len(positions), _ELEMENTS_PER_BATCH):
            np.minimum(
                minima,
                self._shifted[positions[start : start + _ELEMENTS_PER_BATCH]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Hash each band of the signature to a band-specific LSH bucket id. An empty set has no buckets."""
        if not len(hashes):
            return np.empty(0, np.int64)
        return (
            ((self.signature(hashes) + 1).reshape(self._weights.shape) * self._weights)
            .sum(axis=1)
            .view(np.int64)
        )
