"""Test sparse space-time cube statistics against dense reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

import tilewise
from tests.support import (
    collect_multiset,
    neighborhood_sums,
    dense_gi_star_scores,
    query_parsed_inputs,
)
from tilewise import Area, Grid, Period
from tilewise.functions.stats import normal_survival_function
from tilewise.operators.hotspots import getis_ord_of_all_cells
from tilewise.operators.significance import permutation_test, find_significant_cells
from tilewise.operators.trends import space_time_scan
from tilewise.plans import cells
from tilewise.plans.inputs_sql import IN_CITY, PERIOD_DAY
from tilewise.runtime import create_small_dataframe

COUNTS_SCHEMA = "x int, y int, z int, n bigint"
PICKUPS_SCHEMA = "x double, y double, ts timestamp_ntz"
CITY_GRID_ORIGIN = (-7450, 4050, 1)


def to_sparse_counts(spark, cube: np.ndarray):
    """Convert a dense cube to a DataFrame of nonzero cell counts and its grid."""
    x, y, z = ((0, length - 1) for length in cube.shape)
    return create_small_dataframe(
        spark, [(*cell, n) for cell, n in np.ndenumerate(cube) if n], COUNTS_SCHEMA
    ), Grid(Area(1, x, y), z)


def make_clustered_cube() -> np.ndarray:
    rng = np.random.default_rng(1)
    rates = np.full((14, 11, 9), 0.4)
    rates[2:7, 3:7, 1:6] = 2.5
    rates[10:, :3, 6:] = 1.8
    return rng.poisson(rates)


def test_getis_ord_matches_worked_example(spark):
    grid = Grid(Area(1, (0, 3), (0, 3)), (1, 4))
    counts_df = create_small_dataframe(
        spark,
        [(0, 0, 1, 4), (1, 0, 1, 1), (1, 1, 1, 3), (1, 1, 2, 2), (3, 3, 4, 1)],
        COUNTS_SCHEMA,
    )
    assert tuple(tilewise.grid_statistics(counts_df, grid).first()) == pytest.approx(
        (64, 5, 11, 0.171875, 0.674414)
    )
    ranked = (
        tilewise.top_cells(tilewise.getis_ord(counts_df, grid))
        .orderBy("position")
        .collect()
    )
    assert [
        (row.n, row.block_sum, row.block_cells, round(row.gi_star, 6)) for row in ranked
    ] == [
        (4, 10, 8, 4.795832),
        (1, 10, 12, 3.739687),
        (3, 10, 18, 2.824691),
        (2, 10, 27, 1.995608),
        (1, 1, 8, -0.208514),
    ]


def test_cell_assignment_uses_double_division_and_filters_by_cell_bounds(spark):
    coords = [
        (-74.505, 40.76),
        (-74.5, 40.76),
        (-74.04, 40.73),
        (-73.695, 40.755),
        (-73.685, 40.755),
        (-1e300, 40.7),
    ]
    pickups_df = create_small_dataframe(
        spark,
        [(*point, datetime(2024, 2, 15, 23, 59, 59)) for point in coords],
        PICKUPS_SCHEMA,
    )
    assert set(collect_multiset(tilewise.occupied_cells(pickups_df))) == {
        (-7450, 4075, 15),
        (-7405, 4072, 15),
        (-7370, 4075, 15),
    }
    assert set(
        collect_multiset(tilewise.assign_cells(pickups_df, Grid.by_day_of_year()), "z")
    ) == {(46,)}


def test_hot_cells_ranks_only_occupied_cells_and_breaks_ties_by_coordinates(spark):
    pickups_df = create_small_dataframe(
        spark,
        [(x, 40.705, datetime(2024, 1, 10)) for x in (-73.975, -73.995)],
        PICKUPS_SCHEMA,
    )
    assert set(collect_multiset(tilewise.hot_cells(pickups_df), "position", "x")) == {
        (1, -7400),
        (2, -7398),
    }


@pytest.mark.parametrize(
    "cube",
    [
        np.full((4, 4, 3), 10**11 + 1),
        np.array([[[5]]]),
        np.arange(1, 9).reshape(2, 2, 2),
    ],
)
def test_undefined_scores_are_null(spark, cube):
    assert collect_multiset(
        tilewise.getis_ord(*to_sparse_counts(spark, cube)), "gi_star"
    ) == {(None,): cube.size}


@pytest.mark.parametrize("scale", [1, 10**10])
def test_sparse_scores_match_dense_scores_at_any_scale(spark, each_strategy, scale):
    cube = make_clustered_cube()
    actual = tilewise.getis_ord(*to_sparse_counts(spark, cube * scale)).toPandas()
    assert len(actual) == np.count_nonzero(cube)
    np.testing.assert_allclose(
        actual.gi_star,
        dense_gi_star_scores(cube)[actual.x, actual.y, actual.z],
        rtol=1e-9,
    )


def test_getis_ord_of_all_cells_scores_empty_cells(spark):
    cube = np.pad(make_clustered_cube(), [(0, 4), (0, 0), (0, 0)])
    actual = getis_ord_of_all_cells(*to_sparse_counts(spark, cube)).toPandas()
    assert len(actual) == cube.size
    np.testing.assert_allclose(
        actual.gi_star,
        dense_gi_star_scores(cube)[actual.x, actual.y, actual.z],
        rtol=1e-9,
    )


def test_normal_survival_function(spark):
    rows = (
        spark.range(-400, 2000)
        .selectExpr("id / 100 AS z", normal_survival_function("z"))
        .collect()
    )
    np.testing.assert_allclose(
        [p for _, p in rows],
        [math.erfc(z / math.sqrt(2)) / 2 for z, _ in rows],
        rtol=1e-11,
    )


def build_city_cube(tables: str, layer_expr: str, num_layers: int) -> np.ndarray:
    """Build a dense cube of pickup counts with its first cell at ``CITY_GRID_ORIGIN``."""
    pickup_cells = query_parsed_inputs(
        tables,
        f"""SELECT floor(x / 1e-2)::INT, floor(y / 1e-2)::INT, {layer_expr} AS z FROM timed
            WHERE {IN_CITY} AND z BETWEEN 1 AND {num_layers}""",
    )
    cube = np.zeros((81, 41, num_layers), int)
    np.add.at(cube, tuple((pickup_cells.to_numpy() - CITY_GRID_ORIGIN).T), 1)
    return cube


def benjamini_hochberg(cube: np.ndarray, origin: tuple[int, int, int]) -> Counter:
    p = np.vectorize(math.erfc)(dense_gi_star_scores(cube) / math.sqrt(2)) / 2
    sorted_p, significant = np.sort(p, axis=None), {}
    for confidence, alpha in ((90, 0.10), (95, 0.05), (99, 0.01)):
        cutoff = sorted_p[sorted_p <= alpha * np.arange(1, p.size + 1) / p.size].max()
        significant |= dict.fromkeys(map(tuple, np.argwhere(p <= cutoff)), confidence)
    assert set(significant.values()) == {90, 95, 99} and any(
        cube[cell] == 0 for cell in significant
    )
    return Counter(
        (*np.add(cell, origin), cube[cell], confidence)
        for cell, confidence in significant.items()
    )


def test_significant_cells_match_benjamini_hochberg(spark, medium_tables):
    cube = make_clustered_cube()
    assert collect_multiset(
        find_significant_cells(*to_sparse_counts(spark, cube)).drop("gi_star")
    ) == benjamini_hochberg(cube, (0, 0, 0))
    expected = benjamini_hochberg(
        build_city_cube(medium_tables, "day(ts)", 31), CITY_GRID_ORIGIN
    )
    assert (
        collect_multiset(cells.significant_cells(spark, medium_tables).drop("gi_star"))
        == expected
    )


def test_permutation_test_matches_independent_sampling(spark):
    rng = np.random.default_rng(2)
    # In a grid this small, a cell often appears in the shared samples. The large count exposes double counting.
    cube = rng.poisson(1.0, (5, 4, 4))
    cube[2, 2, 2] = 60
    block_sums = neighborhood_sums(cube)
    block_sizes = neighborhood_sums(np.ones_like(cube))
    rows = permutation_test(*to_sparse_counts(spark, cube)).collect()
    assert len(rows) == np.count_nonzero(cube)
    for *cell, block_sum, p_value in rows:
        cell = tuple(cell)
        other_counts = np.delete(cube, np.ravel_multi_index(cell, cube.shape))
        samples = rng.permuted(np.tile(other_counts, (20_000, 1)), axis=1)[
            :, : block_sizes[cell] - 1
        ]
        expected_p = (cube[cell] + samples.sum(axis=1) >= block_sums[cell]).mean()
        assert block_sum == block_sums[cell] and 0 < p_value <= 1
        assert abs(p_value - expected_p) <= 0.01 + 4 * math.sqrt(
            expected_p * (1 - expected_p) / 999
        )


def exhaustive_scan(
    cube: np.ndarray, origin: tuple[int, ...], start_date: date, k: int
) -> list[tuple]:
    total = cube.sum()
    block_sums = neighborhood_sums(cube, axes=(0, 1))
    windows = []
    for first, last in combinations_with_replacement(range(cube.shape[2]), 2):
        if last - first < 7:
            observed = block_sums[:, :, first : last + 1].sum(axis=2)
            expected = (
                block_sums.sum(axis=2) * cube[:, :, first : last + 1].sum() / total
            )
            x, y = np.nonzero(observed > expected)
            c, e = observed[x, y], expected[x, y]
            score = c * np.log(c / e) + (total - c) * np.log((total - c) / (total - e))
            windows.append(
                pd.DataFrame(
                    {
                        "loss": -score,
                        "x": x,
                        "y": y,
                        "first": first,
                        "last": last,
                        "c": c,
                        "e": e,
                    }
                )
            )
    candidates = pd.concat(windows).sort_values(["loss", "x", "y", "first", "last"])
    clusters = []
    while len(clusters) < k:
        loss, x, y, first, last, c, e = next(candidates.itertuples(index=False))
        dates = start_date + timedelta(first), start_date + timedelta(last)
        clusters.append(
            (
                len(clusters) + 1,
                x + origin[0],
                y + origin[1],
                *dates,
                c,
                pytest.approx(e),
                pytest.approx(-loss),
            )
        )
        candidates = candidates[
            ((candidates.x - x).abs() > 2) | ((candidates.y - y).abs() > 2)
        ]
    return clusters


def test_space_time_scan_matches_exhaustive_search(spark):
    cube = make_clustered_cube()
    start = datetime(2012, 2, 25)
    cube[:, :, 0] = 0
    rows = [
        (x + 0.5, y + 0.5, start + timedelta(z))
        for (x, y, z), n in np.ndenumerate(cube)
        for _ in range(n)
    ]
    period = Period(start.date(), start.date() + timedelta(cube.shape[2] - 1))
    result_df = space_time_scan(
        create_small_dataframe(spark, rows, PICKUPS_SCHEMA),
        period,
        Area(1, (0, 13), (0, 10)),
        k=4,
    )
    assert sorted(map(tuple, result_df.collect())) == exhaustive_scan(
        cube, (0, 0), period.first, 4
    )


def test_space_time_scan_on_city_grid(spark, odd_tables):
    expected = exhaustive_scan(
        build_city_cube(odd_tables, PERIOD_DAY, 122),
        CITY_GRID_ORIGIN,
        date(2011, 12, 1),
        10,
    )
    assert (
        sorted(map(tuple, cells.space_time_scan(spark, odd_tables).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "make", [lambda: Area(0), lambda: Area(x=(2, 1)), lambda: Grid(z=(1, 0))]
)
def test_invalid_grids_are_rejected(make):
    with pytest.raises(ValueError):
        make()
