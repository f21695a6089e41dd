"""Test ride pooling against a brute-force greedy matching over all trip pairs."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    collect_multiset,
    pairwise_distances,
    make_trip_fields,
    query_parsed_inputs,
    write_tables,
)
from tilewise.operators import pooling
from tilewise.plans import demand
from tilewise.runtime import create_small_dataframe

SCHEMA = "trip_id bigint, ts timestamp_ntz, x double, y double, dropoff_x double, dropoff_y double"


def run_pool_rides(spark, ids, times, routes, limits=(2.0, 3.0, 300)):
    start = datetime(1969, 12, 31, 23, 58)
    rows = [
        (int(id_), start + timedelta(seconds=int(t)), *map(float, r))
        for id_, t, r in zip(ids, times, routes)
    ]
    return collect_multiset(
        pooling.pool_rides(create_small_dataframe(spark, rows, SCHEMA), *limits)
    )


def reference_pool_rides(ids, times, routes, limits=(2.0, 3.0, 300)):
    time_gaps = abs(times[:, None] - times)
    pickups, dropoffs = routes[:, :2], routes[:, 2:]
    is_candidate = (
        (pairwise_distances(pickups, pickups) <= limits[0])
        & (pairwise_distances(dropoffs, dropoffs) <= limits[1])
        & (time_gaps <= limits[2])
    )
    partners = {}
    for gap, a, b in sorted(
        (time_gaps[i, j], ids[i], ids[j])
        for i, j in zip(*is_candidate.nonzero())
        if ids[i] < ids[j]
    ):
        if a not in partners and b not in partners:
            partners[a], partners[b] = (b, gap), (a, gap)
    return Counter((id_, *partners.get(id_, (None, None))) for id_ in ids)


@pytest.mark.parametrize("span, width", [(3, 7), (2000, 8)])
def test_random_trips_with_many_ties_match_reference(
    spark, many_tasks, each_join, span, width
):
    rng = np.random.default_rng(span)
    trips = (
        rng.permutation(600) - 50,
        rng.integers(span, size=600),
        rng.integers(width, size=(600, 4)) - 3.0,
    )
    assert run_pool_rides(spark, *trips) == reference_pool_rides(*trips)


def test_duplicate_trips_pair_with_unmatched_trips_before_each_other(spark, many_tasks):
    rng = np.random.default_rng(1)
    repeat_counts = rng.choice([1, 1, 1, 1, 2, 3, 4, 61], size=120)
    routes = np.repeat(rng.integers(5, size=(120, 4)), repeat_counts, axis=0).astype(
        float
    )
    trips = (
        np.arange(len(routes)) + 2**40,
        np.repeat(rng.integers(2, size=120), repeat_counts),
        routes,
    )
    assert run_pool_rides(spark, *trips) == reference_pool_rides(*trips)


def test_dependent_matches_resolve_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(pooling, "LINKS_PER_TASK", 1500)
    trips = np.arange(401), np.arange(401) * 60, np.zeros((401, 4))
    assert run_pool_rides(spark, *trips) == reference_pool_rides(*trips)


def test_handles_zero_limits_and_extreme_coordinates(spark):
    routes = np.array(
        [[1e308] * 4, [0] * 4, [1e308] * 4, [-0.0] * 4, [0] * 4, [1e-9] * 4]
    )
    trips = np.arange(6), np.array([0, 0, 0, 0, 1, 1]), routes
    assert run_pool_rides(spark, *trips, (0.0, 0.0, 0)) == reference_pool_rides(
        *trips, (0.0, 0.0, 0)
    )


def test_large_duplicate_group_is_matched_without_enumerating_all_pairs(
    spark, many_tasks
):
    duplicate_trips = spark.range(300_001).selectExpr(
        "id AS trip_id",
        "TIMESTAMP_NTZ'2012-01-01' AS ts",
        "0D AS x",
        "0D AS y",
        "1D AS dropoff_x",
        "1D AS dropoff_y",
    )
    pooled = pooling.pool_rides(duplicate_trips, 0.002, 0.01, 300)
    assert collect_multiset(pooled.filter("NOT partner_id <=> trip_id ^ 1")) == Counter(
        [(300_000, None, None)]
    )


def test_only_trips_at_time_partition_boundaries_are_joined(spark, monkeypatch):
    join_input_counts = []
    original_pair_simultaneous = pooling._pair_simultaneous

    def spy_pair_simultaneous(trips, limits):
        join_input_counts.append(trips.count())
        return original_pair_simultaneous(trips, limits)

    monkeypatch.setattr(pooling, "_pair_simultaneous", spy_pair_simultaneous)
    rng = np.random.default_rng(2)
    trips = (
        rng.permutation(2000),
        rng.integers(4000, size=2000) * 10,
        rng.integers(6, size=(2000, 4)) - 3.0,
    )
    assert run_pool_rides(spark, *trips) == reference_pool_rides(*trips)
    assert 0 < join_input_counts[0] < 1000


def test_rejects_negative_limits(spark):
    with pytest.raises(ValueError):
        pooling.pool_rides(create_small_dataframe(spark, [], SCHEMA), -1.0, 1.0, 1)


def test_shared_rides_pairs_across_midnight_and_logs_savings(spark, tmp_path, caplog):
    station, park = "(-73.99,40.75)", "(-73.97,40.78)"
    trip_specs = [
        ("2012-01-31 23:57:00", station, park),
        ("2012-02-01 00:02:00", station, park),
        ("2012-02-01 00:07:01", station, park),
        ("2012-02-01 00:07:01", station, "(0,0)"),
        ("soon", station, park),
    ]
    trips = [
        (
            trip_id,
            "trips.csv",
            *make_trip_fields(
                pickup_time, pickup, dropoff_point=dropoff, dropoff_time=None
            ),
        )
        for trip_id, (pickup_time, pickup, dropoff) in enumerate(trip_specs)
    ]
    with caplog.at_level(logging.INFO, demand.__name__):
        pooled = demand.shared_rides(spark, write_tables(tmp_path, trips=trips))
    assert collect_multiset(pooled) == Counter(
        [(0, 1, 300), (1, 0, 300), (2, None, None)]
    )
    assert "pooling 3 trips saves 1 rides" in caplog.text


def test_shared_rides_matches_reference_on_full_table(spark, odd_tables):
    in_city = " AND ".join(
        f"floor({prefix}x / 0.01) BETWEEN -7450 AND -7370 AND floor({prefix}y / 0.01) BETWEEN 4050 AND 4090"
        for prefix in ("", "end_")
    )
    rides = query_parsed_inputs(
        odd_tables,
        f"SELECT *, epoch(ts)::BIGINT AS time FROM rides WHERE ts IS NOT NULL AND {in_city}",
    )
    trips = (
        rides["trip_id"].to_numpy(),
        rides["time"].to_numpy(),
        rides[["x", "y", "end_x", "end_y"]].to_numpy(),
    )
    assert collect_multiset(
        demand.shared_rides(spark, odd_tables)
    ) == reference_pool_rides(*trips, (0.002, 0.01, 300))
