"""Tests for zone counts, zone median centers, stand catchments and new stand selection."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

import tilewise
from tests.support import pairwise_distances, make_points_df, query_parsed_inputs
from tilewise.operators.medians import zone_median_centers
from tilewise.operators.stands import choose_new_stands, compute_stand_catchments
from tilewise.plans import demand
from tilewise.plans.inputs_sql import IN_CITY
from tilewise.runtime import create_small_dataframe


def make_zones_df(spark, texts):
    return tilewise.prepare_rectangles(
        create_small_dataframe(spark, [(text,) for text in texts], "rectangle string")
    )


def test_hot_zones_sums_duplicate_zones_and_omits_empty_zones(spark):
    zones_df = make_zones_df(spark, ["1,1,3,3", "0,0,2,2", "8,8,9,9", "0,0,2,2"])
    result_df = tilewise.hot_zones(
        make_points_df(spark, [(1, 1), (2, 2), (3, 3)]), zones_df
    )
    assert list(map(tuple, result_df.collect())) == [("0,0,2,2", 4), ("1,1,3,3", 3)]


def test_hot_zones_groups_and_sorts_by_zone_text(spark):
    result_df = tilewise.hot_zones(
        make_points_df(spark, [(15, 0)]),
        make_zones_df(spark, ["2,0,20,1", "10,0,20,1", "2.0,0,20,1"]),
    )
    assert [row.rectangle for row in result_df.collect()] == [
        "10,0,20,1",
        "2,0,20,1",
        "2.0,0,20,1",
    ]


def find_min_mean_distance(points: np.ndarray) -> float:
    """Find the minimum mean distance by coarse-to-fine grid search, which is safe because the objective is convex."""
    center = points.mean(axis=0)
    span = np.ptp(points, axis=0).max()
    offsets = np.array(list(product(np.linspace(-1, 1, 13), repeat=2)))
    for _ in range(45):
        candidates = center + offsets * span
        center = candidates[
            pairwise_distances(candidates, points).mean(axis=1).argmin()
        ]
        span = span * 0.6
    return pairwise_distances(center[None], points).mean()


def test_zone_median_centers_are_within_tolerance_of_optimum(spark):
    rng = np.random.default_rng(1)
    point_sets = [
        rng.uniform(0, 1, (800, 2)),
        np.vstack([np.tile([0.9, 0.1], (600, 1)), rng.uniform(0, 1, (400, 2))]),
        np.vstack([np.tile([0.9, 0.1], (480, 1)), rng.uniform(0, 0.2, (520, 2))]),
        np.vstack([rng.normal(0.3, 1e-5, (995, 2)), rng.uniform(0, 1, (5, 2))]),
        np.column_stack([rng.uniform(0, 1, 50) ** 3, np.ones(50)]),
        np.array([[0.0, 0.0], [1.0, 0.25]]),
        np.tile([0.123, 0.456], (30, 1)),
    ]
    points_by_zone = {
        f"{2 * i},0,{2 * i + 1},1": points + [2 * i, 0]
        for i, points in enumerate(point_sets)
    }
    points_by_zone["-1e7,0,1,1"] = points_by_zone["0,0,1,1"]
    all_points = np.vstack(list(points_by_zone.values())[:-1])
    zones_df = make_zones_df(spark, [*points_by_zone, "0,0,1,1", "0,5,1,6"])
    actual = zone_median_centers(make_points_df(spark, all_points), zones_df).collect()
    assert sorted(row.rectangle for row in actual) == sorted(points_by_zone)
    for row in actual:
        points = points_by_zone[row.rectangle]
        assert row.pickups == len(points)
        assert row.mean_distance == pytest.approx(
            pairwise_distances(np.array([[row.x, row.y]]), points).mean(), rel=1e-9
        )
        assert row.mean_distance <= find_min_mean_distance(points) * 1.001 + 1e-7


def test_stand_catchments(spark, each_join):
    rng = np.random.default_rng(3)
    # Grid-aligned points make many pickups equidistant from several stands, some of which share coordinates.
    pickups = np.vstack(
        [rng.integers(0, 30, (600, 2)) / 4, np.tile([2.0, 2.0], (300, 1))]
    )
    stands = np.vstack([rng.integers(0, 12, (60, 2)) / 2, [[1e9, 0]]])
    distances = pairwise_distances(pickups, stands)
    assignments = (distances <= 1) & (
        distances.argmin(axis=1)[:, None] == np.arange(len(stands))
    )
    result_df = compute_stand_catchments(
        make_points_df(spark, pickups), make_points_df(spark, stands, "stand_id"), 1
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (
            i,
            (distances[:, i] <= 1).sum(),
            is_assigned.sum(),
            (
                pytest.approx(distances[is_assigned, i].mean())
                if is_assigned.any()
                else None
            ),
        )
        for i, is_assigned in enumerate(assignments.T)
    ]


def select_stands_greedily(unserved_tiles: np.ndarray, k: int) -> list[tuple]:
    unserved_counts = Counter(map(tuple, unserved_tiles))
    neighborhoods = {
        (x, y): list(product((x - 1, x, x + 1), (y - 1, y, y + 1)))
        for x, y in unserved_counts
    }
    selected_stands = []
    while len(selected_stands) < k and unserved_counts:
        negative_gain, stand = min(
            (-sum(unserved_counts[tile] for tile in tiles), stand)
            for stand, tiles in neighborhoods.items()
        )
        selected_stands.append((len(selected_stands) + 1, *stand, -negative_gain))
        for tile in neighborhoods[stand]:
            del unserved_counts[tile]
    return selected_stands


@pytest.mark.parametrize(
    ("size", "k"), [(6000, 5), (12, 20)], ids=["shortlisted", "stops_early"]
)
def test_new_stands_match_greedy_reference(spark, size, k):
    rng = np.random.default_rng(2)
    pickups = rng.normal(0, 9, (size, 2))
    stands = rng.normal(0, 9, (12, 2))
    unserved = pickups[
        ((pickups >= -20) & (pickups < 20)).all(axis=1)
        & (pairwise_distances(pickups, stands) > 2).all(axis=1)
    ]
    city = tilewise.Area(10, (-2, 1), (-2, 1))
    result_df = choose_new_stands(
        make_points_df(spark, pickups), make_points_df(spark, stands), k, 2, 1, city
    )
    assert sorted(map(tuple, result_df.collect())) == select_stands_greedily(
        np.floor(unserved), k
    )


def test_new_stands_query_matches_greedy_reference(spark, odd_tables):
    pickups = query_parsed_inputs(
        odd_tables, f"SELECT x, y FROM pickups WHERE {IN_CITY}"
    ).to_numpy()
    stands = query_parsed_inputs(odd_tables, "SELECT x, y FROM stand_rows").to_numpy()
    expected = select_stands_greedily(
        np.floor(
            pickups[(pairwise_distances(pickups, stands) > 0.002).all(axis=1)] / 0.002
        ),
        20,
    )
    assert (
        sorted(map(tuple, demand.choose_new_stands(spark, odd_tables).collect()))
        == expected
    )
