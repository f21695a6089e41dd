"""Test that sample- and sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import (
    collect_multiset,
    pairwise_distances,
    run_duckdb_query,
    make_points_df,
    query_parsed_inputs,
)
from tilewise.operators.estimates import (
    find_frequent_locations,
    estimate_distance_pairs,
)
from tilewise.plans import cells_sql, estimates
from tilewise.plans.inputs_sql import IN_CITY, inside


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_zone_counts(tables: str):
    return query_parsed_inputs(
        tables,
        f"""SELECT rectangle, count(x) AS n, count(DISTINCT (x, y)) AS true_places
            FROM zone_list z LEFT JOIN pickups p ON {inside("p", "z")} GROUP BY rectangle""",
    )


def test_zone_estimates(spark, tables):
    exact = get_exact_zone_counts(tables)
    merged = (
        estimates.approx_hot_zones(spark, tables)
        .toPandas()
        .merge(exact, validate="1:1")
    )
    assert len(merged) == len(exact) and (merged.estimate[merged.n == 0] == 0).all()
    assert ((merged.estimate - merged.n).abs() <= 18 * np.sqrt(merged.n) + 60).all()
    assert (
        (0 <= merged.low)
        & (merged.low <= merged.estimate)
        & (merged.estimate <= merged.high)
    ).all()
    assert (merged.high - merged.low <= 14 * np.sqrt(merged.estimate) + 60).all()
    assert merged.n.between(merged.low, merged.high).mean() >= 0.85


def test_hot_cell_estimates(spark, tables):
    exact = run_duckdb_query(tables, cells_sql.GETIS_ORD).to_pandas()
    threshold = exact.nlargest(50, "gi_star").block_sum.min()
    merged = (
        estimates.approx_hot_cells(spark, tables)
        .toPandas()
        .merge(exact, validate="1:1")
    )
    assert sorted(merged.position) == list(range(1, 51))
    assert (
        (merged.block_estimate - merged.block_sum).abs()
        <= 18 * np.sqrt(merged.block_sum) + 60
    ).all()
    assert (merged.block_sum >= threshold - 25 * math.sqrt(threshold)).all()


def test_distinct_location_estimates(spark, tables):
    exact = get_exact_zone_counts(tables).query("n > 0")
    merged = (
        estimates.approx_zone_locations(spark, tables)
        .toPandas()
        .merge(exact, how="outer", validate="1:1")
    )
    assert (merged.pickups == merged.n).all() and (merged.places >= 1).all()
    assert (
        (merged.places - merged.true_places).abs() <= 0.05 * merged.true_places + 2
    ).all()


def test_stand_distance_quantiles(spark, tables):
    pickups = query_parsed_inputs(
        tables, f"SELECT x, y, hour(ts) AS hour FROM timed WHERE {IN_CITY}"
    )
    stands = query_parsed_inputs(tables, "SELECT x, y FROM stand_rows").to_numpy()
    nearest_distances = pairwise_distances(pickups[["x", "y"]].to_numpy(), stands).min(
        axis=1
    )
    rows = estimates.approx_stand_distance_quantiles(spark, tables).collect()
    assert {
        row.hour_of_day: row.pickups for row in rows
    } == pickups.hour.value_counts().to_dict()
    for row in rows:
        distances = nearest_distances[pickups.hour == row.hour_of_day]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (distances < estimate).mean() <= quantile + 0.005 and (
                distances <= estimate
            ).mean() >= quantile - 0.005


def assert_heavy_hitters(rows, counts) -> None:
    total = counts.sum()
    reported = {(row.x, row.y): row.estimate for row in rows}
    assert len(reported) == len(rows)
    assert (
        set(counts[counts >= 0.001 * total].index)
        <= set(reported)
        <= set(counts[counts >= 0.0005 * total].index)
    )
    assert all(
        abs(estimate - counts[location]) <= 0.0005 * total
        for location, estimate in reported.items()
    )


def test_heavy_hitter_locations(spark, tables):
    counts = query_parsed_inputs(tables, "SELECT x, y FROM pickups").value_counts()
    assert_heavy_hitters(
        estimates.approx_busy_locations(spark, tables).collect(), counts
    )


def test_finds_heavy_hitters_regardless_of_partitioning(spark):
    points_df = spark.range(200_000, numPartitions=7).selectExpr(
        "double(CASE WHEN pmod(id, 1000) = 999 THEN -1 WHEN id < 200 THEN -2 WHEN id < 290 THEN -3 ELSE id END) AS x",
        "IF(id < 100, -0D, 0D) AS y",
    )
    assert_heavy_hitters(
        find_frequent_locations(points_df, 0.001).collect(),
        points_df.toPandas().value_counts(),
    )


def test_join_size(spark, tables):
    points = query_parsed_inputs(tables, "SELECT x, y FROM point_rows").to_numpy()
    distances = pairwise_distances(points, points)
    actual = dict(estimates.approx_distance_join_size(spark, tables).collect())
    assert actual == pytest.approx(
        {radius: (distances <= radius).sum() for radius in (0.1, 1, 10)}, rel=0.03
    )


def test_join_size_with_small_sample_and_skewed_locations(spark, monkeypatch):
    monkeypatch.setattr("tilewise.operators.estimates.PROBES_PER_RADIUS", 1000)
    points = np.vstack(
        [
            np.random.default_rng(1).uniform(0, 100, (5000, 2)),
            np.tile([3.0, 3.0], (110, 1)),
        ]
    )
    distances = pairwise_distances(points, points)
    actual = dict(
        estimate_distance_pairs(make_points_df(spark, points), (1, 10)).collect()
    )
    assert actual == pytest.approx(
        {radius: (distances <= radius).sum() for radius in (1, 10)}, rel=0.05
    )


@pytest.mark.parametrize(
    ("places", "radius"),
    [
        ([(0.5, 0.0), (1.5, 0.0)] * 100, 1),
        ([(-0.0014, 0.0), (0.0014, 0.0), (0.0995, 0.0), (0.0995, 0.0)] * 100, 0.1),
        ([(x + 0.5, y + 0.5) for x in range(-12, 12) for y in range(-12, 12)] * 3, 1),
    ],
    ids=["on_tile_edges", "split_by_the_radius", "lattice"],
)
def test_join_size_at_radius_boundary(spark, places, radius):
    expected_pairs = (
        pairwise_distances(np.array(places), np.array(places)) <= radius
    ).sum()
    assert estimate_distance_pairs(
        make_points_df(spark, places), [radius]
    ).first().estimate == pytest.approx(expected_pairs)


def test_map_sample(spark, tables):
    population = query_parsed_inputs(
        tables,
        f"""SELECT *, count(*) OVER (PARTITION BY x, y) AS n,
                   row_number() OVER (PARTITION BY x, y ORDER BY trip_id) AS r
            FROM (SELECT trip_id, floor(x / 1e-2)::INT AS x, floor(y / 1e-2)::INT AS y FROM pickups WHERE {IN_CITY})""",
    )
    sample_df = estimates.map_sample(spark, tables)
    merged = (
        sample_df.toPandas()
        .merge(population, how="left", validate="1:1")
        .sort_values("trip_id")
    )
    strata = merged.groupby(["x", "y"])
    population_sizes = population.groupby(["x", "y"]).size()
    assert (
        strata.size().equals(population_sizes.clip(upper=20))
        and (merged.slot == strata.cumcount() + 1).all()
    )
    np.testing.assert_allclose(strata.weight.sum(), population_sizes)
    downsampled = merged[merged.n > 20]
    assert abs(((downsampled.r - 0.5) / downsampled.n).mean() - 0.5) <= 1 / math.sqrt(
        len(downsampled)
    )
    assert collect_multiset(sample_df) == collect_multiset(
        estimates.map_sample(spark, tables)
    )
