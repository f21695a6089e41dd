"""Test spatial joins and counts against brute force for each size-dependent execution strategy."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

import tilewise
from tests.support import (
    collect_multiset,
    pairwise_distances,
    get_physical_plan,
    make_points_df,
    make_rectangles_df,
)
from tilewise.operators import counting
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.calls import evaluate_calls
from tilewise.operators.distance_join import points_without_neighbor
from tilewise.operators.nearest import with_nearest_distance
from tilewise.operators.range_join import TiledRectangles
from tilewise.operators.rectangles import (
    find_rectangle_overlaps,
    find_smallest_containing_rectangle,
)
from tilewise.runtime import shuffle_partitions, create_small_dataframe
from tilewise.sources.tables import SCHEMAS


def make_skewed_points(seed: int, size: int) -> np.ndarray:
    """Generate equal parts duplicate, tightly clustered and lattice points (for exact ties), plus extreme outliers."""
    rng = np.random.default_rng(seed)
    return np.vstack(
        [
            np.tile([0.5, 0.25], (size // 3, 1)),
            rng.normal([1, -1], 0.05, (size // 3, 2)),
            rng.integers(-12, 12, (size // 3, 2)) / 4,
            [[-9e7, 0.25], [1e18, 1e18], [-1e150, 3], [-0.0, 0.0], [0.0, 0.0]],
        ]
    )


POINTS = make_skewed_points(1, 600)
SITES = make_skewed_points(2, 900)


def make_boxes() -> np.ndarray:
    rng = np.random.default_rng(3)
    corners = rng.integers(-12, 12, (120, 2)) / 4
    typical_boxes = np.hstack([corners, corners + rng.integers(0, 4, (120, 2)) / 4])
    extreme_boxes = [
        [-1e8, 0.2, 3, 0.3],
        [0.9, -1e5, 1, 1e5],
        [-1e151, -1e151, 1e151, 1e151],
        [-200, -200, 200, 0],
        [1e18] * 4,
    ]
    return np.vstack([typical_boxes, np.tile([0, 0, 0.5, 0.5], (60, 1)), extreme_boxes])


BOXES = make_boxes()
CONTAINMENT_MATRIX = (
    (POINTS[:, None] >= BOXES[:, :2]) & (POINTS[:, None] <= BOXES[:, 2:])
).all(axis=2)


def index_pairs(mask: np.ndarray) -> Counter:
    return Counter(map(tuple, np.argwhere(mask).tolist()))


@pytest.mark.parametrize("corners", [(0, 0, 2, 2), (2, 2, 0, 0), (0, 2, 2, 0)])
def test_range_query_includes_boundary_for_any_corner_order(spark, corners):
    points_df = make_points_df(
        spark, [(1, 1), (0, 1), (2, 2), (2.000001, 1), (math.nan, 1), (None, 1)]
    )
    assert set(
        collect_multiset(tilewise.range_query(points_df, corners), "point_id")
    ) == {(0,), (1,), (2,)}


@pytest.mark.parametrize(
    ("distance", "matches"), [(5, 3), (4.999, 2), (math.sqrt(13), 2), (0, 1), (-1, 0)]
)
def test_distance_query_compares_unsquared_distance(spark, distance, matches):
    points_df = make_points_df(spark, [(0, 0), (2, 3), (3, 4), (math.nan, 0)])
    assert (
        tilewise.count_matches(tilewise.distance_query(points_df, (0, 0), distance))
        .first()
        .n
        == matches
    )


@pytest.mark.parametrize("tile", [None, 0.01, 1000])
def test_range_join(spark, each_join, tile):
    pairs_df = tilewise.range_join(
        make_points_df(spark, POINTS), make_rectangles_df(spark, BOXES), tile
    )
    assert collect_multiset(pairs_df, "point_id", "rectangle_id") == index_pairs(
        CONTAINMENT_MATRIX
    )


def test_uncovered_points(spark, each_join):
    box_mask = np.abs(BOXES).max(axis=1) < 1e100
    uncovered_df = TiledRectangles(
        make_rectangles_df(spark, BOXES[box_mask])
    ).uncovered(make_points_df(spark, POINTS))
    assert collect_multiset(uncovered_df, "point_id") == index_pairs(
        ~CONTAINMENT_MATRIX[:, box_mask].any(axis=1)
    )


@pytest.mark.parametrize("distance", [-1, 0, 0.25, 1.25, 1e308])
def test_distance_join(spark, each_join, distance):
    sampled_sites = SITES[::9]
    pairs_df = tilewise.distance_join(
        make_points_df(spark, POINTS),
        make_points_df(spark, sampled_sites, "site_id"),
        distance,
    )
    assert collect_multiset(pairs_df, "point_id", "site_id") == index_pairs(
        pairwise_distances(POINTS, sampled_sites) <= distance
    )


def test_joins_preserve_extra_columns_and_ignore_invalid_coordinates(spark):
    rows = [
        ("a", 0.0, 0.0),
        ("a", 0.0, 0.0),
        ("b", 3.0, 4.0),
        ("c", math.nan, 0.0),
        ("d", math.inf, 0.0),
        ("e", None, 0.0),
    ]
    points_df = create_small_dataframe(spark, rows, "name string, x double, y double")
    assert collect_multiset(
        tilewise.distance_join(points_df, points_df, 0), "left_name", "right_name"
    ) == {("a", "a"): 4, ("b", "b"): 1}
    assert tilewise.count_distance_pairs(points_df, points_df, 5).first().n == 9
    boxes_df = make_rectangles_df(
        spark, [(0, 0, 1, 1), (0, 0, math.nan, 9), (None, 0, 9, 9), (5, 5, -5, -5)]
    )
    named_boxes_df = boxes_df.selectExpr("*", "'box' AS name", "7 AS x")
    assert collect_multiset(
        tilewise.range_join(points_df, named_boxes_df),
        "point_name",
        "rectangle_name",
        "point_x",
    ) == {("a", "box", 0.0): 2}


def test_distance_join_rejects_non_finite_distance(spark):
    points_df = make_points_df(spark, [(0, 0)])
    with pytest.raises(ValueError, match="finite"):
        tilewise.distance_join(points_df, points_df, math.nan)


def test_points_without_neighbor(spark, each_join):
    unmatched_df = points_without_neighbor(
        make_points_df(spark, POINTS), make_points_df(spark, SITES[300::7]), 0.25
    )
    assert collect_multiset(unmatched_df, "point_id") == index_pairs(
        (pairwise_distances(POINTS, SITES[300::7]) > 0.25).all(axis=1)
    )


@pytest.mark.parametrize("km", [10, 25_000])
def test_great_circle_join_handles_poles_and_antimeridian(spark, each_join, km):
    rng = np.random.default_rng(4)
    polar_coords = np.column_stack(
        [rng.uniform(-180, 180, 60), 90 - rng.uniform(0, 0.15, 60)]
    )
    antimeridian_coords = np.column_stack(
        [(rng.uniform(-0.2, 0.2, 60) % 360) - 180, rng.uniform(-0.1, 0.1, 60)]
    )
    coords = np.vstack(
        [polar_coords, antimeridian_coords, [[180, 0], [-180, 0], [5, -90], [99, -90]]]
    )
    lon, lat = np.radians(coords).T
    hav_dlat, hav_dlon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = hav_dlat + np.outer(np.cos(lat), np.cos(lat)) * hav_dlon
    expected_km = 2 * 6371.0088 * np.arcsin(np.sqrt(haversine.clip(0, 1)))
    points_df = make_points_df(spark, [*coords, (181, 0), (0, 91)])
    pairs = tilewise.great_circle_join(points_df, points_df, km).toPandas()
    assert Counter(zip(pairs.left_point_id, pairs.right_point_id)) == index_pairs(
        expected_km <= km
    )
    np.testing.assert_allclose(
        pairs.km,
        expected_km[pairs.left_point_id, pairs.right_point_id],
        rtol=1e-9,
        atol=1e-9,
    )


def test_rectangle_overlaps(spark, each_join):
    overlap_dims = np.minimum(BOXES[:, None, 2:], BOXES[:, 2:]) - np.maximum(
        BOXES[:, None, :2], BOXES[:, :2]
    )
    expected = Counter(
        (a, b, overlap_dims[a, b].prod())
        for a, b in index_pairs(np.triu((overlap_dims >= 0).all(axis=2), 1))
    )
    assert (
        collect_multiset(find_rectangle_overlaps(make_rectangles_df(spark, BOXES)))
        == expected
    )


def test_range_counts(spark, each_strategy):
    points_df = make_points_df(spark, POINTS)
    boxes_df = make_rectangles_df(spark, BOXES)
    assert (
        tilewise.count_range_pairs(points_df, boxes_df).first().n
        == CONTAINMENT_MATRIX.sum()
    )
    weighted_counts_df = counting.with_point_counts(
        boxes_df, points_df, weight="point_id - 100"
    )
    assert collect_multiset(weighted_counts_df, "rectangle_id", "n") == Counter(
        enumerate((np.arange(len(POINTS)) - 100) @ CONTAINMENT_MATRIX)
    )


def test_smallest_containing_rectangle(spark, each_strategy):
    areas = np.where(
        CONTAINMENT_MATRIX, (BOXES[:, 2:] - BOXES[:, :2]).prod(axis=1), np.inf
    )
    expected = Counter(
        (i, row.argmin(), CONTAINMENT_MATRIX[i].sum()) for i, row in enumerate(areas)
    )
    expected[len(POINTS), None, 0] = 1
    points_df = make_points_df(spark, [*POINTS, (1e200, 0)])
    assert (
        collect_multiset(
            find_smallest_containing_rectangle(
                points_df, make_rectangles_df(spark, BOXES)
            )
        )
        == expected
    )


def test_distance_counts(spark, each_strategy):
    points_df = make_points_df(spark, POINTS)
    pair_count_df = tilewise.count_distance_pairs(
        points_df, make_points_df(spark, SITES), 1.25
    )
    assert pair_count_df.first().n == (pairwise_distances(POINTS, SITES) <= 1.25).sum()
    radii = (0, 0.05, 0.25, 1.25)
    distances = pairwise_distances(POINTS, POINTS)[np.triu_indices(len(POINTS), 1)]
    bands_df = counting.distance_band_counts(points_df, radii)
    assert collect_multiset(bands_df, "radius", "pairs") == Counter(
        (radius, (distances <= radius).sum()) for radius in radii
    )


def test_space_time_neighbors(spark, each_strategy):
    seconds = np.random.default_rng(5).integers(0, 80, len(POINTS)) * 100
    rows = [
        (i, *point, datetime(2012, 3, 11, 1, 15) + timedelta(seconds=int(seconds[i])))
        for i, point in enumerate(POINTS)
    ]
    events_df = create_small_dataframe(
        spark, rows, "id bigint, x double, y double, ts timestamp_ntz"
    )
    is_neighbor = (pairwise_distances(POINTS, POINTS) <= 0.25) & (
        np.abs(seconds[:, None] - seconds) <= 600
    )
    assert collect_multiset(
        counting.space_time_neighbors(events_df, 0.25, 600, "id")
    ) == Counter(enumerate(is_neighbor.sum(axis=1) - 1))


@pytest.mark.parametrize(("size", "copies"), [(2000, 0), (4000, 0), (4000, 800)])
def test_space_time_neighbors_limits_partition_size(
    spark, no_broadcast, monkeypatch, size, copies
):
    partition_sizes = []
    original_weighted_places = counting.weighted_places

    def spy_weighted_places(df, *axes):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_weighted_places(df, *axes)

    monkeypatch.setattr(counting, "weighted_places", spy_weighted_places)
    monkeypatch.setattr(counting, "EVENTS_PER_TASK", 200)
    events_df = spark.range(0, size, 1, 1).selectExpr(
        "id",
        "1D AS x",
        "2D AS y",
        f"TIMESTAMP_NTZ '2012-01-01' + greatest(id, {copies}) * INTERVAL 1 HOUR AS ts",
    )
    original_conf = spark.conf.getAll
    counts_df = counting.space_time_neighbors(events_df, 0.25, 600, "id")
    assert spark.conf.getAll == original_conf
    assert (
        max(partition_sizes) <= 400
        and max(counts_df.rdd.glom().map(len).collect()) <= 400
    )
    assert collect_multiset(counts_df) == Counter(
        (event_id, copies if event_id <= copies else 0) for event_id in range(size)
    )


@pytest.mark.parametrize(
    ("per_task", "copies"),
    [(1000, 0), (24, 0), (24, 60)],
    ids=["small", "by_span", "evenly"],
)
def test_space_time_neighbors_handles_edge_cases_and_duplicates(
    spark, each_join, monkeypatch, per_task, copies
):
    monkeypatch.setattr(counting, "EVENTS_PER_TASK", per_task)
    valid_events = [
        (i % 90 or None, (0.0, -0.0, 0.25, 1e18)[i % 4], 100 * i)
        for i in range(-100, 100)
    ]
    valid_events += valid_events[::5] + valid_events[:2] * (copies // 2)
    epoch = datetime(1970, 1, 1)
    valid_rows = [
        (key, x, 0.0, epoch + timedelta(seconds=second))
        for key, x, second in valid_events
    ]
    invalid_rows = [
        (1, None, 0.0, epoch),
        (2, math.nan, 0.0, epoch),
        (3, 0.0, math.inf, epoch),
        (4, 0.0, 0.0, None),
    ]
    expected = Counter(
        (
            key,
            sum(
                abs(x - other_x) <= 0.25 and abs(second - other_second) <= 600
                for _, other_x, other_second in valid_events
            )
            - 1,
        )
        for key, x, second in valid_events
    )
    schema = "id bigint, x double, y double, ts timestamp_ntz"
    assert (
        collect_multiset(
            counting.space_time_neighbors(
                create_small_dataframe(spark, valid_rows + invalid_rows, schema),
                0.25,
                600,
                "id",
            )
        )
        == expected
    )
    assert counting.space_time_neighbors(
        create_small_dataframe(spark, invalid_rows, schema), 0.25, 600, "id"
    ).isEmpty()


@pytest.mark.parametrize("copies", [1, 20])
def test_skewed_location_join_size_is_bounded_by_distinct_timestamps(
    spark, each_join, monkeypatch, copies
):
    joined_dfs = []
    original_join = counting.proximity_join

    def spy_proximity_join(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(counting, "proximity_join", spy_proximity_join)
    rng = np.random.default_rng(2)
    seconds = rng.integers(-2000, 2000, 2000)
    coords = np.where(
        np.arange(2000)[:, None] < 1950, 0.0, rng.uniform(-0.5, 0.5, (2000, 2))
    )
    rows = [
        (*point, datetime(1970, 1, 1) + timedelta(seconds=int(second)))
        for point, second in zip(coords, seconds)
    ] * copies
    schema = "id bigint, x double, y double, ts timestamp_ntz"
    events_df = create_small_dataframe(
        spark, [(index, *row) for index, row in enumerate(rows)], schema
    )
    is_neighbor = (pairwise_distances(coords, coords) <= 0.25) & (
        np.abs(seconds[:, None] - seconds) <= 600
    )
    expected = np.tile(copies * is_neighbor.sum(axis=1) - 1, copies)
    assert collect_multiset(
        counting.space_time_neighbors(events_df, 0.25, 600, "id")
    ) == Counter(enumerate(expected))
    assert sum(pairs_df.count() for pairs_df in joined_dfs) < 12 * len(set(seconds))


def test_evaluate_calls(spark, each_strategy):
    circles = list(zip(SITES[::11], [0, 0.25, 1.25, -1, 1e9] * 20))
    calls = [("rangequery", [",".join(map(str, box))]) for box in BOXES]
    calls += [
        ("distancequery", [",".join(map(str, center)), str(radius)])
        for center, radius in circles
    ]
    expected = [
        *CONTAINMENT_MATRIX.sum(axis=0),
        *(
            (pairwise_distances(center[None], POINTS) <= radius).sum()
            for center, radius in circles
        ),
    ]
    calls_df = create_small_dataframe(
        spark, [(i, *call) for i, call in enumerate(calls)], SCHEMAS["query_calls"]
    )
    assert collect_multiset(
        evaluate_calls(calls_df, make_points_df(spark, POINTS)), "call_id", "n"
    ) == Counter(enumerate(expected))


@pytest.mark.parametrize(
    ("sites", "k"),
    [(SITES, 3), (SITES, 40), (SITES[-2:], 3)],
    ids=["three", "many", "too_few"],
)
def test_nearest_join(spark, each_join, sites, k):
    distances = pairwise_distances(POINTS, sites)
    nearest_ids = np.argsort(distances, axis=1, kind="stable")[:, :k]
    expected = Counter(
        (i, rank + 1, site_id, distances[i, site_id])
        for (i, rank), site_id in np.ndenumerate(nearest_ids)
    )
    result_df = tilewise.nearest_join(
        make_points_df(spark, POINTS),
        make_points_df(spark, sites, "site_id"),
        k,
        "point_id",
        "site_id",
    )
    assert (
        collect_multiset(result_df, "point_id", "position", "site_id", "distance")
        == expected
    )


def test_nearest_distance(spark, each_strategy):
    area = tilewise.Area(0.3, (-8, 6), (-7, 9))
    cells = np.floor(POINTS / 0.3)
    in_area = np.flatnonzero(((cells >= [-8, -7]) & (cells <= [6, 9])).all(axis=1))
    result_df = with_nearest_distance(
        make_points_df(spark, POINTS), make_points_df(spark, SITES[::4]), area
    )
    min_distances = pairwise_distances(POINTS[in_area], SITES[::4]).min(axis=1)
    assert collect_multiset(result_df, "point_id", "distance") == Counter(
        zip(in_area, min_distances)
    )


@pytest.mark.parametrize(
    ("hot_key", "how", "rows"),
    [("-1", "inner", 1000 * 100 + 200), ("NULL", "left", 3000)],
)
@pytest.mark.parametrize(
    "content", ["id", "0"], ids=["distinct_rows", "identical_rows"]
)
def test_balanced_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, many_tasks, hot_key, how, rows, content
):
    left_df = spark.range(3000, numPartitions=1).selectExpr(
        f"IF(id < 1000, {hot_key}, id) AS key", f"{content} AS a"
    )
    right_df = spark.range(300).selectExpr(
        f"IF(id < 100, {hot_key}, id + 1000) AS key", f"{content} AS b"
    )
    joined_df = balanced_join(left_df, right_df, ["key"], right_bytes=1, how=how)
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert sum(partition_sizes) == rows and max(partition_sizes) < rows / 4


@pytest.mark.parametrize(
    "how, keys",
    [("inner", range(50, 100)), ("left", range(100)), ("left_anti", range(50))],
)
@pytest.mark.parametrize("right_rows, needed", [(100, 2), (1900, 20)])
def test_balanced_join_derives_partition_count_from_rows_when_size_is_unknown(
    spark, no_broadcast, many_tasks, monkeypatch, how, keys, right_rows, needed
):
    # A row with two numeric columns is estimated at 32 bytes, giving 100 rows per task.
    monkeypatch.setattr("tilewise.operators.balanced_join.BYTES_PER_TASK", 3200)
    left_df = spark.range(100).selectExpr("id AS key", "id AS a")
    right_df = spark.range(right_rows).selectExpr("id + 50 AS key", "id AS b")
    joined_df = balanced_join(left_df, right_df, ["key"], math.inf, how=how)
    assert joined_df.rdd.getNumPartitions() == max(needed, shuffle_partitions(spark))
    assert collect_multiset(joined_df, "key") == Counter((key,) for key in keys)
