"""Test connected components and the clustering operators built on them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import (
    collect_multiset,
    pairwise_distances,
    reference_component_labels,
    make_points_df,
    make_rectangles_df,
)
from tilewise import Area
from tilewise.operators.clusters import density_clusters
from tilewise.operators.components import connected_components
from tilewise.operators.density_levels import variable_density_clusters
from tilewise.operators.ordering import count_at_or_above, with_previous
from tilewise.operators.rectangles import group_similar_rectangles
from tilewise.operators.surfaces import assign_peak_basins
from tilewise.runtime import create_small_dataframe


def test_connected_components_of_long_paths_and_hubs_across_partitions(spark, crowded):
    rng = np.random.default_rng(1)
    ordered = np.arange(1500)
    permuted = rng.permutation(1500) - 2**62
    expected = [set(ordered), set(permuted), set(range(5000, 6001)), {2**63 - 1}]
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(permuted, permuted[1:]),
        *((6000, i) for i in range(5000, 6000)),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (2**63 - 1, 2**63 - 1)], "a bigint, b bigint"
    ).repartition(16)
    actual = connected_components(edges_df).toPandas()
    assert actual.node.is_unique
    assert {frozenset(nodes) for _, nodes in actual.groupby("component").node} == set(
        map(frozenset, expected)
    )


def test_density_clusters(spark, each_strategy):
    rng = np.random.default_rng(2)
    # Two dense blobs linked by a single pair, a third just beyond the radius, a long chain, duplicates and noise.
    blobs = [rng.uniform(0, 0.4, (70, 2)) + [x_offset, 0] for x_offset in (0, 1.6, 3.2)]
    chain = np.column_stack([np.arange(120) * 0.5, np.full(120, 9.0)])
    edge_cases = [
        [[0.5, 0.25], [1.5, 0.25]],
        np.tile([-7.0, 3.0], (200, 1)),
        np.tile([1e18, 0.0], (5, 1)),
    ]
    points = rng.permutation(
        np.vstack([*blobs, chain, *edge_cases, rng.uniform(-20, -5, (250, 2))])
    )
    adjacency = pairwise_distances(points, points) <= 1
    is_core = adjacency.sum(axis=1) >= 5
    labels = reference_component_labels(adjacency & is_core & is_core[:, None])
    expected = Counter(
        (
            i,
            "core" if is_core[i] else "border" if (row & is_core).any() else "noise",
            min(labels[row & is_core], default=None),
        )
        for i, row in enumerate(adjacency)
    )
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert (
        collect_multiset(density_clusters(make_points_df(spark, points), 1, 5))
        == expected
    )


def test_overlapping_rectangle_groups(spark, each_strategy):
    rng = np.random.default_rng(3)
    jittered = [
        np.array([-1, -1, 1, 1]) * scale + rng.normal(0, 0.16 * scale, (90, 4))
        for scale in (1e-5, 1, 3e6)
    ]
    chain = [[step, 50, step + 9, 51] for step in range(40)]
    edge_cases = [
        [0, 0, 0, 0],
        [-0.0, 0, 0, 0],
        [3, 0, 3, 5],
        [3, 0, 3, 5],
        [3, 0, 3, 4.9],
        [20, 0, 24, 1],
        [19, 0, 24, 1],
    ]
    boxes = rng.permutation(
        np.vstack([*jittered, chain, edge_cases, np.tile([7, 7, 8, 8], (150, 1))])
    )
    areas = (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
    overlap_sides = np.minimum(boxes[:, None, 2:], boxes[:, 2:]) - np.maximum(
        boxes[:, None, :2], boxes[:, :2]
    )
    overlap_areas = overlap_sides.clip(0).prod(axis=2)
    is_similar = (
        overlap_areas
        / np.where(overlap_areas > 0, areas[:, None] + areas - overlap_areas, 1)
        >= 0.8
    )
    groups = reference_component_labels(
        is_similar | (boxes[:, None] == boxes).all(axis=2)
    )
    expected = Counter(
        (i, group, (groups == group).sum()) for i, group in enumerate(groups)
    )
    assert (
        collect_multiset(group_similar_rectangles(make_rectangles_df(spark, boxes)))
        == expected
    )


def test_peak_basin_assignment_has_no_step_limit(spark, each_join):
    ramp = [(x, 0, x + 1) for x in range(300)]
    plateau = [(x, y, 7) for x in range(-3, 0) for y in (10, 11)]
    basins_df = assign_peak_basins(
        create_small_dataframe(spark, ramp + plateau, "x int, y int, n bigint")
    )
    expected = [(*tile, 299, 0, 299 - tile[0]) for tile in ramp]
    expected += [(x, y, n, -3, 10, max(x + 3, y - 10)) for x, y, n in plateau]
    assert collect_multiset(basins_df) == Counter(expected)


def test_variable_density_recovers_clusters_not_separable_by_fixed_radius(spark):
    rng = np.random.default_rng(4)
    # The gap between the two dense clusters has a higher density than the center of the sparse cluster.
    blob_specs = [
        ((30, 30), 1.5, 6000),
        ((39, 30), 1.5, 6000),
        ((95, 80), 7, 900),
        ((25, 95), 3, 500),
    ]
    blobs = [rng.normal(center, std, (size, 2)) for center, std, size in blob_specs]
    points = np.vstack([*blobs, rng.uniform(0, 130, (500, 2)), [[-1e9, 0]]])
    true_labels = np.repeat(np.arange(5), [*map(len, blobs), 501])
    actual = variable_density_clusters(
        make_points_df(spark, points), Area(1, (0, 129), (0, 129))
    ).toPandas()
    assert len(actual) == len(points) - 1 and actual.point_id.is_unique
    grouped_labels = actual.cluster_id.fillna(0).groupby(true_labels[actual.point_id])
    majority_labels = grouped_labels.agg(lambda ids: ids.mode()[0])
    assert sorted(majority_labels[:4]) == [1, 2, 3, 4] and majority_labels[4] == 0
    assert (
        grouped_labels.agg(lambda ids: ids.value_counts(normalize=True).max()) > 0.75
    ).all()
    assert actual.edge_density.max() >= 30 * actual.edge_density.min()


def test_density_spike_does_not_split_surrounding_cluster(spark):
    rng = np.random.default_rng(5)
    large_blob = rng.normal(40, 6, (10_000, 2))
    small_blob = rng.normal(100, 3, (800, 2))
    points = np.vstack([large_blob, np.tile([47.5, 40.5], (5000, 1)), small_blob])
    clusters_df = variable_density_clusters(
        make_points_df(spark, points), Area(1, (0, 129), (0, 129))
    )
    sizes = collect_multiset(clusters_df, "cluster_id")
    assert sizes[(1,)] > 14_500 and sizes[(2,)] > 750 and (3,) not in sizes


def test_with_previous_spans_range_partitions_of_hot_key(spark):
    df = spark.range(200_000).selectExpr("IF(id < 150000, 0, id DIV 3) AS key", "id")
    actual = (
        with_previous(df, "key", ["id"], "struct(id)")
        .selectExpr("*", "previous.id AS before")
        .toPandas()
    )
    expected = actual.sort_values("id").groupby("key").id.shift()
    assert actual.before.equals(expected.sort_index())


@pytest.mark.parametrize(
    "values", [[0.0, 0.0, 1e-300, 1.0, 1.001, 1.001, 7.0, np.inf, None], []]
)
def test_count_at_or_above(spark, values):
    non_null = [value for value in values if value is not None]
    expected = {
        (value, non_null.count(value), sum(other >= value for other in non_null))
        for value in non_null
    }
    assert (
        set(
            collect_multiset(
                count_at_or_above(
                    create_small_dataframe(
                        spark, [(value,) for value in values], "v double"
                    ),
                    "v",
                )
            )
        )
        == expected
    )
