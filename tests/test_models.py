"""Test models for goodness of fit, holdout accuracy and data leakage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    collect_multiset,
    dense_gi_star_scores,
    pairwise_distances,
    run_duckdb_query,
    make_points_df,
    query_parsed_inputs,
)
from tilewise.models.centers import assign_centers, fit_centers
from tilewise.models.durations import backtest_durations
from tilewise.models.hot_squares import backtest_hot_squares
from tilewise.models.mixture import fit_mixture, with_log_density
from tilewise.models.zone_demand import backtest_zone_demand, predict_zone_demand
from tilewise.plans import inputs, models, zones_sql
from tilewise.plans.inputs import PERIOD
from tilewise.plans.inputs_sql import IN_CITY, PERIOD_DAY
from tilewise.plans.models import FIRST_TEST_DAY


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def load_city_points(tables: str) -> np.ndarray:
    return query_parsed_inputs(
        tables, f"SELECT x, y FROM pickups WHERE {IN_CITY}"
    ).to_numpy()


def within_cluster_sum_of_squares(coords: np.ndarray, *keys: np.ndarray) -> float:
    points = pd.DataFrame(coords)
    return (
        ((points - points.groupby(list(keys)).transform("mean")) ** 2).to_numpy().sum()
    )


def gaussian_log_pdf(
    coords: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    offsets = coords - mean
    squared_mahalanobis = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
    return -squared_mahalanobis / 2 - np.log(
        2 * np.pi * np.sqrt(np.linalg.det(covariance))
    )


def read_saved_errors(spark, folder) -> tuple[float, float]:
    row = spark.read.parquet(f"{folder}/errors").first()
    return row.model, row.baseline


def test_demand_centers(spark, tables):
    coords = load_city_points(tables)
    model = models.demand_centers(spark, tables)
    centers = model.toPandas().sort_values(["x", "y"])
    assert (
        list(centers.center_id) == list(range(1, 21))
        and not centers.duplicated(["x", "y"]).any()
    )
    squared_distances = pairwise_distances(coords, centers[["x", "y"]].to_numpy()) ** 2
    labels = squared_distances.argmin(axis=1)
    assert list(centers.pickups) == list(np.bincount(labels, minlength=20))
    np.testing.assert_allclose(
        centers.sse, np.bincount(labels, squared_distances.min(axis=1)), rtol=1e-9
    )
    assert centers.sse.sum() <= 0.4 * within_cluster_sum_of_squares(
        coords, *np.floor(coords / [0.2, 0.1]).T
    )
    assert within_cluster_sum_of_squares(coords, labels) >= 0.99 * centers.sse.sum()
    assigned_df = assign_centers(make_points_df(spark, coords), model)
    assert set(collect_multiset(assigned_df, "point_id", "center_id")) == set(
        enumerate(labels + 1)
    )


def test_fit_centers_returns_distinct_points_when_fewer_than_k(spark):
    coords = [(0.1, 0.7)] * 3 + [(0.1, 0.7000001)] + [(-2.0, 5.0)] * 2
    assert set(collect_multiset(fit_centers(make_points_df(spark, coords), 20))) == {
        (1, -2.0, 5.0, 2, 0.0),
        (2, 0.1, 0.7, 3, 0.0),
        (3, 0.1, 0.7000001, 1, 0.0),
    }


def validate_and_compute_log_density(model, coords: np.ndarray) -> np.ndarray:
    components = model.orderBy("component").collect()
    weights = [row.weight for row in components]
    assert [row.component for row in components] == list(range(1, 9))
    assert (
        weights == sorted(weights, reverse=True)
        and min(weights) > 0
        and sum(weights) == pytest.approx(1)
    )
    covariances = np.array(
        [[[row.var_x, row.cov_xy], [row.cov_xy, row.var_y]] for row in components]
    )
    assert np.linalg.eigvalsh(covariances).min() >= 1e-6
    log_probs = [
        np.log(row.weight)
        + gaussian_log_pdf(coords, np.array([row.mean_x, row.mean_y]), cov)
        for row, cov in zip(components, covariances)
    ]
    return np.logaddexp.reduce(log_probs)


def test_pickup_mixture(spark, tables):
    coords = load_city_points(tables)
    model = models.pickup_mixture(spark, tables)
    log_density = validate_and_compute_log_density(model, coords)
    assert (
        log_density.mean()
        >= gaussian_log_pdf(
            coords, coords.mean(axis=0), np.cov(coords.T, bias=True)
        ).mean()
        + 1.5
    )
    scored = with_log_density(make_points_df(spark, coords), model).toPandas()
    np.testing.assert_allclose(
        scored.log_density, log_density[scored.point_id], atol=1e-6
    )


def test_mixture_converges_to_em_fixed_point_on_raw_points(spark):
    rng = np.random.default_rng(3)
    blobs = [
        rng.normal(mean, scale, (4000, 2))
        for mean, scale in (((0, 0), 0.002), ((0.02, 0), (0.01, 0.003)))
    ]
    coords = np.vstack([*blobs, blobs[1][:2000], np.tile([0.05, 0.05], (500, 1))])
    components = fit_mixture(make_points_df(spark, coords), 3, tolerance=1e-9).collect()
    means = np.array([[row.mean_x, row.mean_y] for row in components])
    covariances = np.array(
        [[[row.var_x, row.cov_xy], [row.cov_xy, row.var_y]] for row in components]
    )
    log_probs = np.array(
        [
            np.log(row.weight) + gaussian_log_pdf(coords, *params)
            for row, *params in zip(components, means, covariances)
        ]
    )
    for row, mean, covariance, responsibilities in zip(
        components,
        means,
        covariances,
        np.exp(log_probs - np.logaddexp.reduce(log_probs)),
    ):
        assert responsibilities.mean() == pytest.approx(row.weight, rel=1e-4)
        np.testing.assert_allclose(
            np.average(coords, axis=0, weights=responsibilities), mean, atol=1e-6
        )
        variances = np.linalg.eigvalsh(
            np.cov(coords.T, aweights=responsibilities, bias=True)
        )
        np.testing.assert_allclose(
            np.maximum(variances, 1e-6), np.linalg.eigvalsh(covariance), rtol=2e-4
        )


def test_em_iteration_reads_multiple_points_per_row(spark, monkeypatch):
    points_df = make_points_df(
        spark, np.random.default_rng(4).normal(0, 0.01, (20_000, 2))
    )
    input_dfs = []
    original_map_in_arrow = type(points_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_dfs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(points_df), "mapInArrow", spy_map_in_arrow)
    assert fit_mixture(points_df, 2, tolerance=0.1).count() == 2
    assert input_dfs[-1].count() < 400


def test_assign_centers_avoids_interpreted_expressions_with_many_centers(spark):
    rng = np.random.default_rng(5)
    coords = rng.integers(20, size=(500, 2)) / 4
    centers = rng.integers(20, size=(40, 2)) / 4
    model = make_points_df(spark, centers, "center_id")
    assigned_df = assign_centers(make_points_df(spark, [*coords, (None, 1.0)]), model)
    assert (
        "lambdafunction"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )
    nearest_ids = ((coords[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert [row.center_id for row in assigned_df.orderBy("point_id").collect()] == [
        *nearest_ids,
        None,
    ]


def test_mixture_does_not_collapse_on_identical_points(spark):
    coords = np.tile([-73.9, 40.7], (50, 1))
    assert np.isfinite(
        validate_and_compute_log_density(
            fit_mixture(make_points_df(spark, coords), 8), coords
        )
    ).all()


def test_zone_demand_outperforms_seasonal_naive_baseline(spark, tables, tmp_path):
    pickups_df = inputs.timed_pickups(spark, tables)
    zones_df = inputs.zones(spark, tables)
    result_df = backtest_zone_demand(
        pickups_df, zones_df, PERIOD, FIRST_TEST_DAY, str(tmp_path)
    )
    predictions = result_df.toPandas().pivot(index="rectangle", columns="pickup_date")
    daily_counts = run_duckdb_query(tables, zones_sql.ZONE_DAILY_ANOMALIES).to_pandas()
    ground_truth = daily_counts.pivot(index="rectangle", columns="pickup_date").pickups
    actual = ground_truth.to_numpy()[:, -14:]
    predicted = predictions.predicted.to_numpy()
    last_week = ground_truth.to_numpy()[:, -21:-14]
    assert (
        predictions.actual.equals(ground_truth.iloc[:, -14:]) and (predicted >= 0).all()
    )
    errors = (
        np.abs(predicted - actual).mean(),
        np.abs(np.tile(last_week, 2) - actual).mean(),
    )
    assert errors[0] < errors[1] and read_saved_errors(
        spark, tmp_path
    ) == pytest.approx(errors)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert collect_multiset(
        predict_zone_demand(
            result_df.drop("predicted"), spark.read.parquet(f"{tmp_path}/model")
        )
    ) == collect_multiset(result_df)


def test_hot_squares_outperform_previous_day_baseline(spark, tables, tmp_path):
    cells = query_parsed_inputs(
        tables,
        f"""SELECT {PERIOD_DAY} - 1 AS day, floor(x / 1e-2)::INT + 7450 AS i, floor(y / 1e-2)::INT - 4050 AS j
            FROM timed WHERE {IN_CITY} AND day BETWEEN 107 AND 121""",
    )
    counts = np.zeros((15, 81, 41))
    np.add.at(counts, (cells.day - 107, cells.i, cells.j), 1)
    is_hot = np.array([dense_gi_star_scores(day) >= 1.96 for day in counts])

    result_df = backtest_hot_squares(
        inputs.timed_pickups(spark, tables), PERIOD, FIRST_TEST_DAY, str(tmp_path)
    )
    predictions = result_df.toPandas().sort_values(["pickup_date", "x", "y"])
    assert (
        np.array_equal(predictions.is_hot, is_hot[1:].ravel())
        and predictions.probability.between(0, 1).all()
    )
    errors = ((predictions.probability - predictions.is_hot) ** 2).mean(), (
        is_hot[1:] != is_hot[:-1]
    ).mean()
    assert errors[0] <= 0.75 * errors[1] and read_saved_errors(
        spark, tmp_path
    ) == pytest.approx(errors)


def test_duration_model_outperforms_median_baseline(spark, medium_tables, tmp_path):
    rides = query_parsed_inputs(
        medium_tables,
        f"""SELECT trip_id, ts >= DATE '{FIRST_TEST_DAY}' AS held_out, epoch(end_ts) - epoch(ts) AS seconds FROM rides
            WHERE {IN_CITY} AND {IN_CITY.replace("(x", "(end_x").replace("(y", "(end_y")} AND seconds BETWEEN 1
                       AND 10800""",
    )
    result_df = backtest_durations(
        inputs.rides(spark, medium_tables, require_time=True),
        FIRST_TEST_DAY,
        str(tmp_path),
    )
    predictions = result_df.toPandas().merge(
        rides[rides.held_out], how="outer", validate="1:1"
    )
    assert (predictions.actual_seconds == predictions.seconds).all() and (
        predictions.predicted_seconds > 0
    ).all()
    median = rides.seconds[~rides.held_out].median()
    errors = (predictions.predicted_seconds - predictions.seconds).abs().mean(), (
        median - predictions.seconds
    ).abs().mean()
    assert errors[0] <= 0.4 * errors[1] and read_saved_errors(
        spark, tmp_path
    ) == pytest.approx(errors)


def test_held_out_rows_do_not_affect_predictions(spark, small_tables, tmp_path):
    rides_df = inputs.rides(spark, small_tables, require_time=True)
    zones_df = inputs.zones(spark, small_tables)

    def run_backtests(input_df, folder):
        demand_df = backtest_zone_demand(
            input_df, zones_df, PERIOD, FIRST_TEST_DAY, f"{folder}/demand"
        )
        squares_df = backtest_hot_squares(
            input_df, PERIOD, FIRST_TEST_DAY, f"{folder}/squares"
        )
        backtest_durations(input_df, FIRST_TEST_DAY, f"{folder}/durations")
        output_dfs = [
            demand_df.orderBy("rectangle", "pickup_date").select("predicted"),
            squares_df.where(f"pickup_date = DATE '{FIRST_TEST_DAY}'")
            .orderBy("x", "y")
            .select("probability"),
            spark.read.parquet(f"{folder}/durations/model")
            .orderBy("feature")
            .select("coefficient"),
        ]
        return [value for df in output_dfs for (value,) in df.collect()]

    train_df = rides_df.where(f"CAST(ts AS DATE) < DATE '{FIRST_TEST_DAY}'")
    with ThreadPoolExecutor() as pool:
        full_outputs, train_only_outputs = pool.map(
            run_backtests, (rides_df, train_df), (tmp_path / "all", tmp_path / "past")
        )
    assert full_outputs == pytest.approx(train_only_outputs, abs=1e-6)
