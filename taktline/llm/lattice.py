"""Locality-sensitive hashing of unit vectors using the E8 lattice, the best known quantizer in eight dimensions."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# Per-coordinate standard deviation, in lattice units, of the projected difference of two vectors at the threshold.
NEAR_SPREAD = 0.14
# The collision probability of unrelated pairs is about 1 / (2 pi (spread^2 + CELL_VARIANCE))^4 per block.
CELL_VARIANCE = 0.143
PROBES_PER_BLOCK = 4
TYPICAL_CELL_ROWS = 256
TRIALS = 4000


def _shortest_vectors() -> np.ndarray:
    integer_vectors = [
        coords for coords in product((-1, 0, 1), repeat=8) if sum(map(abs, coords)) == 2
    ]
    half_integer_vectors = [
        coords for coords in product((-0.5, 0.5), repeat=8) if sum(coords) % 2 == 0
    ]
    return np.array(integer_vectors + half_integer_vectors)


# Offsets from a lattice point to the 240 neighbours whose Voronoi cells share a face with its own.
NEIGHBOURS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row: all integers or all half-integers, with an even sum."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH: ``tables`` random projections onto ``blocks`` copies of E8, with ``probes`` cells per table."""

    scale: float
    blocks: int
    probes: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "LatticeHash":
        """Choose enough blocks to keep cells small and enough tables to reach ``recall`` for pairs at the threshold."""
        scale = NEAR_SPREAD / max(math.sqrt(2 - 2 * threshold), 0.01)
        cells_per_block = max((2 * math.pi * (2 * scale**2 + CELL_VARIANCE)) ** 4, 8)
        blocks = max(
            math.ceil(
                math.log(max(num_vectors, 1) / TYPICAL_CELL_ROWS, cells_per_block)
            ),
            1,
        )
        single_table = cls(scale, blocks, PROBES_PER_BLOCK * blocks, 1, seed)
        rng = np.random.default_rng(seed)
        points = rng.uniform(0, 2, (TRIALS, 8 * blocks))
        cells = single_table.cells_around(
            np.vstack([points, points + rng.normal(0, NEAR_SPREAD, points.shape)])
        )
        left, right = np.split(cells[:, 0], 2)
        collision_rate = (
            ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).mean()
        )
        return replace(
            single_table,
            tables=max(math.ceil(math.log1p(-recall) / math.log1p(-collision_rate)), 1),
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return, per unit vector and table, the home cell key followed by the keys of the nearest other cells."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        width = self.tables * self.blocks * 8
        # Quantization makes all sums exact, so a vector gets the same cells in any batch and on any machine.
        projection = _quantize(
            rng.normal(0, self.scale, (unit_vectors.shape[1], width)), 16
        )
        return self.cells_around(
            _quantize(unit_vectors, 20) @ projection
            + _quantize(rng.uniform(0, 2, width), 16)
        )

    def cells_around(self, projected: np.ndarray) -> np.ndarray:
        """Like ``cells``, for points that are already projected."""
        points = projected.reshape(-1, 8)
        nearest = nearest_points(points)
        # Keys are linear in the lattice point, so a neighbour's key is the home cell's key plus the offset's key.
        weights = (
            np.random.default_rng(self.seed).integers(-(2**63), 2**63, (self.blocks, 8))
            | 1
        )
        home_keys = (2 * nearest).astype(np.int64).reshape(
            -1, self.blocks * 8
        ) @ weights.ravel()
        offset_keys = (weights @ (2 * NEIGHBOURS).astype(np.int64).T).ravel()
        probe_scores = ((points - nearest) @ NEIGHBOURS.T).reshape(len(home_keys), -1)
        keys = [home_keys]
        for _ in range(self.probes - 1):
            best = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(home_keys)), best] = -np.inf
            keys.append(home_keys + offset_keys[best])
        return np.stack(keys, axis=1).reshape(len(projected), self.tables, self.probes)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    nearest = np.rint(points)
    errors = points - nearest
    odd_sum_rows = np.flatnonzero(nearest.sum(axis=1) % 2)
    max_error_cols = np.abs(errors[odd_sum_rows]).argmax(axis=1)
    nearest[odd_sum_rows, max_error_cols] += np.copysign(
        1, errors[odd_sum_rows, max_error_cols]
    )
    return nearest


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2**bits) / 2**bits
