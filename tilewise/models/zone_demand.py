"""Forecast daily pickups per zone as the typical citywide total for the weekday times the zone's recent share."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tilewise.functions.clock import Period
from tilewise.models.storage import save_evaluation, save_model
from tilewise.operators.zones import count_daily_pickups_by_zone
from tilewise.runtime import aggregate, checkpoint

# Half-life of the exponential decay that weights each day's contribution to a zone's share.
_HALF_LIFE_DAYS = 14

# Smoothing prior: at this many pickups, a zone's weekly seasonality has the same weight as the city's.
_PRIOR_PICKUPS = 30


def fit_zone_demand(history: DataFrame, last_day: date) -> DataFrame:
    """Fit on ``(rectangle, pickup_date, actual)`` through ``last_day`` and return ``(rectangle, weekday, rate)``.

    Zone shares are robust to citywide events such as holidays and storms. The typical citywide total is the
    mean of the quartiles, which is also robust to these outliers.
    """
    daily_counts = history.filter(f"pickup_date <= DATE '{last_day}'").selectExpr(
        "*",
        "weekday(pickup_date) AS weekday",
        f"datediff(DATE '{last_day}', pickup_date) AS age",
    )
    # Both aggregates are small enough to broadcast: one row per date and one per weekday, respectively.
    daily_totals = aggregate(
        daily_counts.groupBy("age", "weekday"), "sum(actual) AS total"
    )
    typical_totals = aggregate(
        daily_totals.groupBy("weekday"),
        "(percentile(total, 0.25) + percentile(total, 0.5) + percentile(total, 0.75)) / 3 AS usual",
    )
    decay_sql = f"pow(0.5D, age / {_HALF_LIFE_DAYS})"
    sums = aggregate(
        daily_counts.join(broadcast(daily_totals), ["age", "weekday"]).groupBy(
            "rectangle", "weekday"
        ),
        "sum(actual) AS own",
        "sum(total) AS city",
        f"sum(actual * {decay_sql}) AS recent_own",
        f"sum(total * {decay_sql}) AS recent_city",
    )
    zone_window = "OVER (PARTITION BY rectangle)"
    expected_sql = f"city * try_divide(sum(own) {zone_window}, sum(city) {zone_window})"
    seasonality = sums.selectExpr(
        "*",
        f"(own + {_PRIOR_PICKUPS}) / ({expected_sql} + {_PRIOR_PICKUPS}) AS pattern",
    )
    share_sql = f"pattern * try_divide(sum(recent_own) {zone_window}, sum(pattern * recent_city) {zone_window})"
    return seasonality.join(broadcast(typical_totals), "weekday").selectExpr(
        "rectangle", "weekday", f"coalesce({share_sql} * usual, 0D) AS rate"
    )


def predict_zone_demand(zone_dates: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` to rows with a ``rectangle`` and a ``pickup_date``, defaulting to 0 for unknown zones."""
    rates = zone_dates.selectExpr("*", "weekday(pickup_date) AS weekday").join(
        model, ["rectangle", "weekday"], "left"
    )
    return rates.selectExpr(*zone_dates.columns, "coalesce(rate, 0D) AS predicted")


def backtest_zone_demand(
    pickups: DataFrame,
    zones: DataFrame,
    period: Period,
    first_test_day: date,
    folder: str,
) -> DataFrame:
    """Train on days before ``first_test_day`` and predict the rest.

    Returns ``(rectangle, pickup_date, actual, predicted)``. The model, its error and the error of a baseline
    that repeats the last training week are saved in ``folder``.
    """
    split_day = period.number_of(first_test_day)
    daily_counts = checkpoint(
        count_daily_pickups_by_zone(pickups, zones, period).selectExpr(
            "rectangle",
            "day",
            f"{period.date_sql('day')} AS pickup_date",
            "pickups AS actual",
        )
    )
    model = save_model(
        fit_zone_demand(daily_counts, first_test_day - timedelta(days=1)), folder
    )
    with_baseline = daily_counts.filter(f"day >= {split_day - 7}").selectExpr(
        "*",
        "first(actual) OVER (PARTITION BY rectangle, weekday(pickup_date) ORDER BY day) AS last_week",
    )
    predictions = predict_zone_demand(
        with_baseline.filter(f"day >= {split_day}").drop("day"), model
    )
    return save_evaluation(
        predictions,
        folder,
        "mean absolute error",
        "abs(predicted - actual)",
        "abs(last_week - actual)",
    ).drop("last_week")
