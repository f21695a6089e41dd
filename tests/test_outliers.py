"""Test local outlier factors against a brute-force reference based on pairwise distances."""

from __future__ import annotations

import numpy as np

from tests.support import pairwise_distances, make_points_df
from tilewise.operators import outliers


def test_outlier_scores_joins_only_points_near_strip_boundaries(spark, monkeypatch):
    join_input_counts = []
    original_join = outliers.nearest_join

    def spy_nearest_join(points_df, *args, **kwargs):
        join_input_counts.append(points_df.count())
        return original_join(points_df, *args, **kwargs)

    monkeypatch.setattr(outliers, "nearest_join", spy_nearest_join)
    rng = np.random.default_rng(0)
    sparse_coords = rng.random((2500, 2)) * [400, 0.3]
    dense_coords = rng.normal([90, 0.1], 0.001, (200, 2))
    lattice_coords = np.indices((10, 10)).reshape(2, -1).T / 64 + [300, 0]
    coords = np.vstack(
        [sparse_coords, dense_coords, lattice_coords, [[2e6, 0], [200, -3e7]]]
    )
    distances = pairwise_distances(coords, coords) + np.diag(
        np.full(len(coords), np.inf)
    )
    k_distances = np.sort(distances)[:, 3]
    is_neighbor = distances <= k_distances[:, None]
    mean_reach_dist = np.maximum(distances, k_distances).mean(axis=1, where=is_neighbor)
    expected = np.column_stack(
        [
            k_distances,
            is_neighbor.sum(axis=1),
            (mean_reach_dist[:, None] / mean_reach_dist).mean(
                axis=1, where=is_neighbor
            ),
        ]
    )

    result_df = outliers.outlier_scores(
        make_points_df(spark, [*coords, *coords[:50]]), 4, "point_id"
    )
    np.testing.assert_allclose(
        np.array(sorted(result_df.collect()))[:, 1:],
        [*expected, *expected[:50]],
        rtol=1e-12,
    )
    assert 0 < join_input_counts[0] < len(coords) / 2
