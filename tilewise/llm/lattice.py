"""Locality-sensitive hashing of unit vectors on the E8 lattice (Jégou, Amsaleg, Schmid and Gros, 2008).

Each hash table projects a vector onto a few random groups of eight axes and quantizes each group to its nearest E8
point. Together, those points identify the vector's cell. A near neighbour outside that cell is usually just across
one of its facets, so multi-probe LSH also checks the cells across the nearest facets (Lv et al., 2007).
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

from tilewise.runtime import register_pickle_by_value

# The 240 shortest vectors of E8. Each is the offset from a lattice point to its neighbour across one Voronoi facet.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Vectors hashed per batch, sized so that their distances to all facets fit in the CPU cache.
_VECTOR_BATCH_SIZE = 16

# Lower bound on the radius used to size cells, so rounding error cannot separate vectors with the same direction.
_MIN_RADIUS = 1e-4

register_pickle_by_value(__name__)


class LatticeHash(NamedTuple):
    """Parameters of an E8 LSH index.

    With the defaults, the collision probability is 0.999 for two vectors one radius apart, and 3e-9 at seven times
    the radius. ``spread`` is the standard deviation of the per-axis distance between vectors one radius apart, in
    lattice units. More ``lattices`` per table reduce false positives in larger datasets, but require more ``tables``.
    """

    tables: int = 10
    lattices: int = 4
    probes: int = 3
    spread: float = 0.11
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return the 64-bit ids of each unit vector's own cell and probed cells across all tables."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.lattices, 8)
        axes = rng.normal(
            0, self.spread / max(radius, _MIN_RADIUS), (unit_vectors.shape[1], *shape)
        )
        shifts = rng.uniform(0, 2, shape)
        # Cell ids are linear in the doubled coordinates, so crossing a given facet adds a constant to the id.
        coefficients = rng.integers(-(2**63), 2**63, shape)
        table_salts = rng.integers(-(2**63), 2**63, self.tables)
        probe_deltas = (coefficients @ (2 * ROOTS.T).astype(np.int64)).reshape(
            self.tables, -1
        )

        cell_ids = np.empty((len(unit_vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            rows = slice(start, start + _VECTOR_BATCH_SIZE)
            projected = np.tensordot(unit_vectors[rows], axes, 1) + shifts
            points = nearest_e8(projected)
            cell_ids[rows] = (
                table_salts
                + ((2 * points).astype(np.int64) * coefficients).sum(axis=(2, 3))
            )[..., None]
            facet_scores = ((projected - points).reshape(-1, 8) @ ROOTS.T).reshape(
                len(points), self.tables, -1
            )
            for probe in range(1, 1 + self.probes):
                nearest_facets = facet_scores.argmax(axis=2)
                cell_ids[rows, :, probe] += probe_deltas[
                    np.arange(self.tables), nearest_facets
                ]
                np.put_along_axis(
                    facet_scores, nearest_facets[..., None], -np.inf, axis=2
                )
        return cell_ids.reshape(len(unit_vectors), -1)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to the nearest E8 point. E8 is the union of D8 and D8 + 1/2 (Conway and Sloane, 1982)."""
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    squared_errors = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integer_points, half_integer_points)
    ]
    return np.where(
        squared_errors[0] <= squared_errors[1], integer_points, half_integer_points
    )


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to the nearest even-sum integer vector. If the sum is odd, flip the rounding with the largest error."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + np.copysign(
        is_max_error * (rounded.sum(axis=-1, keepdims=True) % 2), errors
    )
