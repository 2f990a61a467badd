"""Random-hyperplane sign sketches: a 32-byte similarity prefilter for vectors of any dimension (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit with probability
angle / pi, so their Hamming distance is binomial, and a threshold on it has a known false negative rate.
"""

import math
from dataclasses import dataclass

import numpy as np

WORDS = 4
BITS = 64 * WORDS
COMPARISON_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class SignSketch:
    """Treats two vectors as a candidate pair if their sketches differ in at most ``max_distance`` bits."""

    max_distance: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, threshold: float, max_miss_rate: float, seed: int = 0
    ) -> "SignSketch":
        """Choose the smallest distance limit whose miss rate at cosine ``threshold`` is at most ``max_miss_rate``."""
        flip_prob = math.acos(threshold) / math.pi
        tail_prob = 0.0
        for distance in range(BITS, 0, -1):
            tail_prob += (
                math.comb(BITS, distance)
                * flip_prob**distance
                * (1 - flip_prob) ** (BITS - distance)
            )
            if tail_prob > max_miss_rate:
                return cls(distance, seed)
        return cls(0, seed)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's sketch, packed into ``WORDS`` 64-bit integers."""
        planes = np.random.default_rng([self.seed, vectors.shape[1], BITS]).normal(
            size=(vectors.shape[1], BITS)
        )
        return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)

    def has_partner(
        self, sketches: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the rows that belong to a candidate pair with at least one row in ``query_indices``."""
        words = np.ascontiguousarray(sketches.T).view(np.uint64)
        has_candidate = np.zeros(len(sketches), bool)
        block_size = max(COMPARISON_BATCH_SIZE // len(sketches), 1)
        for block in np.split(
            query_indices, range(block_size, len(query_indices), block_size)
        ):
            distances = np.zeros((len(block), len(sketches)), np.uint16)
            for word in words:
                distances += np.bitwise_count(word[block, None] ^ word)
            is_close = distances <= self.max_distance
            is_close[np.arange(len(block)), block] = False
            has_candidate |= is_close.any(axis=0)
            has_candidate[block] |= is_close.any(axis=1)
        return has_candidate
