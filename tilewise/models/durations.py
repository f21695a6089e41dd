"""Predict travel time from a ride's pickup, dropoff and start time, using regression on the log duration."""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tilewise.functions import clock
from tilewise.functions.geometry import POINT, Point, distance, double
from tilewise.models.linear import fit_linear, linear_score
from tilewise.models.storage import save_evaluation, save_model
from tilewise.operators.grid import Area
from tilewise.runtime import checkpoint

MAX_DURATION_SECONDS = 10_800

_DROPOFF = Point.columns("dropoff_")

# Number of Fourier harmonics used to model traffic speed by time of day and along each spatial axis.
_DAILY_HARMONICS = 4
_SPATIAL_HARMONICS = 5


def filter_valid_rides(rides: DataFrame, city: Area = Area()) -> DataFrame:
    """Keep rides that start and end in the city and last one second to three hours, adding ``actual_seconds``."""
    durations = rides.selectExpr(
        "trip_id",
        *POINT,
        *_DROPOFF,
        "ts",
        f"{clock.seconds_between('ts', 'dropoff_ts')} AS seconds",
    )
    valid_rides = durations.filter(
        f"{city.holds(POINT)} AND {city.holds(_DROPOFF)} AND seconds BETWEEN 1 AND {MAX_DURATION_SECONDS}"
    )
    return valid_rides.selectExpr(
        "* EXCEPT (seconds)", "int(seconds) AS actual_seconds"
    )


def fit_durations(rides: DataFrame, city: Area = Area()) -> DataFrame:
    """Fit on the output of :func:`filter_valid_rides`. The normal equations need one pass regardless of input size."""
    training = _with_base_features(rides, city).selectExpr(
        "*", "ln(actual_seconds) AS label"
    )
    return fit_linear(
        training,
        _build_feature_expressions(),
        GeneralizedLinearRegression(family="gaussian", regParam=1e-3),
    )


def predict_durations(
    rides: DataFrame, model: DataFrame, city: Area = Area()
) -> DataFrame:
    """Add ``predicted_seconds``. The exponentiated mean log approximates the median, which minimises absolute error."""
    seconds_sql = f"least(greatest(exp({linear_score(model, _build_feature_expressions())}), 1D), {MAX_DURATION_SECONDS}D)"
    return _with_base_features(rides, city).selectExpr(
        *rides.columns, f"{seconds_sql} AS predicted_seconds"
    )


def backtest_durations(
    rides: DataFrame, first_test_day: date, folder: str, city: Area = Area()
) -> DataFrame:
    """Train on rides before ``first_test_day`` and predict the rest.

    Returns ``(trip_id, actual_seconds, predicted_seconds)``. The model, its error and the error of a
    median-duration baseline are saved in ``folder``.
    """
    valid_rides = checkpoint(filter_valid_rides(rides, city))
    is_training = f"CAST(ts AS DATE) < DATE '{first_test_day}'"
    training = valid_rides.filter(is_training)
    model = save_model(fit_durations(training, city), folder)
    # The exact median keeps one count per distinct duration, of which there are at most 10,800.
    median = training.selectExpr("median(actual_seconds)").scalar().alias("median")
    held_out = predict_durations(
        valid_rides.filter(f"NOT ({is_training})"), model, city
    )
    predictions = held_out.select(
        "trip_id", "actual_seconds", "predicted_seconds", median
    )
    return save_evaluation(
        predictions,
        folder,
        "mean absolute error",
        "abs(predicted_seconds - actual_seconds)",
        "abs(median - actual_seconds)",
    ).drop("median")


def _with_base_features(rides: DataFrame, city: Area) -> DataFrame:
    """Add the ride distance, a weekend flag, and the time of day and midpoint encoded as angles."""
    midpoint_exprs = (
        f"pi() * (({axis} + {dropoff_col}) / {double(2 * city.step)} - {low}) / {high - low + 1} AS _across_{axis}"
        for axis, dropoff_col, (low, high) in zip(POINT, _DROPOFF, (city.x, city.y))
    )
    return rides.selectExpr(
        "*",
        f"{distance(POINT, _DROPOFF)} + 0.003D AS _length",
        f"2 * pi() * pmod({clock.seconds('ts')}, 86400) / 86400 AS _clock",
        "int(weekday(ts) >= 5) AS _weekend",
        *midpoint_exprs,
    )


def _build_feature_expressions() -> dict[str, str]:
    features = {
        "log_length": "ln(_length)",
        "log_length_squared": "ln(_length) * ln(_length)",
        "east_west": "abs(x - dropoff_x) / _length",
        "north_south": "abs(y - dropoff_y) / _length",
        "weekend": "_weekend",
    }
    for harmonic, trig_func in product(range(1, _DAILY_HARMONICS + 1), ("sin", "cos")):
        features[f"clock_{trig_func}_{harmonic}"] = f"{trig_func}({harmonic} * _clock)"
    for i, j in product(range(_SPATIAL_HARMONICS), repeat=2):
        if i or j:
            features[f"place_{i}_{j}"] = f"cos({i} * _across_x) * cos({j} * _across_y)"
    return features
