"""Predict the probability that a grid square is a hot spot on a given day, using logistic regression on prior days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tilewise.functions import stats
from tilewise.functions.clock import Period
from tilewise.models.linear import fit_linear, linear_score
from tilewise.models.storage import save_evaluation, save_model
from tilewise.operators.grid import SQUARE, Area, Grid, block_sums, cell_counts
from tilewise.runtime import aggregate, checkpoint

_FEATURES = {
    name: name for name in ("hot_odds", "usual_heat", "weekday_heat", "recent_heat")
}

_LOOKBACK_WEEKS = 8


def daily_scores(pickups: DataFrame, period: Period, city: Area = Area()) -> DataFrame:
    """Return ``(x, y, day, gi_star, is_hot)`` for every square and day, scoring each day independently."""
    grid = Grid.by_day(period, city)
    counts = checkpoint(cell_counts(pickups, grid))
    daily_stats = aggregate(
        counts.groupBy("z"), *stats.mean_and_stddev("n", str(city.size))
    )
    blocks = block_sums(
        counts, SQUARE, city.has_square(), ["z"], also=grid.cells(pickups.sparkSession)
    )
    return blocks.join(broadcast(daily_stats), "z", "left").selectExpr(
        *SQUARE,
        "z AS day",
        f"{stats.getis_ord('block_sum', city.block_size(), str(city.size), 'mean', 'stddev')} AS gi_star",
        f"coalesce(gi_star >= {stats.CRITICAL_SCORE}D, false) AS is_hot",
    )


def with_history_features(scores: DataFrame) -> DataFrame:
    """Add the model's features and ``was_hot``, all computed from prior days only."""
    window_spec = "PARTITION BY x, y ORDER BY day"
    # Clip and log-transform the score, since its magnitude no longer matters far from the threshold.
    log_scores = scores.selectExpr(
        "*", "ln(least(greatest(gi_star, 0D), 8D) + 0.3D) AS heat"
    )
    weekly_lags = [
        f"lag(heat, {7 * week}, 0D) OVER ({window_spec})"
        for week in range(1, _LOOKBACK_WEEKS + 1)
    ]
    expanding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    history = log_scores.selectExpr(
        *SQUARE,
        "day",
        "is_hot",
        f"lag(is_hot, 1, false) OVER ({window_spec}) AS was_hot",
        f"avg(int(is_hot)) {expanding_window} AS hot_share",
        f"avg(heat) {expanding_window} AS usual_heat",
        f"try_divide({' + '.join(weekly_lags)}, least((day - 1) DIV 7, {_LOOKBACK_WEEKS})) AS weekday_heat",
        f"avg(heat) OVER ({window_spec} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_heat",
    )
    features = history.selectExpr(
        "* EXCEPT (hot_share)",
        "ln((hot_share + 0.02D) / (1.02D - hot_share)) AS hot_odds",
    )
    return features.fillna(0.0, list(_FEATURES))


def fit_hot_squares(history: DataFrame) -> DataFrame:
    """Fit on the output of :func:`with_history_features`.

    Most squares are not hot spots and have similar features, so near-duplicate rows are merged into weighted rows.
    """
    rounded = history.selectExpr(
        "double(is_hot) AS label",
        *(f"rint({name} * 20) / 20 AS {name}" for name in _FEATURES),
    )
    training = checkpoint(
        aggregate(rounded.groupBy("label", *_FEATURES), "count(*) AS weight")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-5, maxIter=1000, tol=1e-4
    )
    return fit_linear(training, _FEATURES, estimator)


def predict_hot_squares(history: DataFrame, model: DataFrame) -> DataFrame:
    """Add the hot spot ``probability`` to the output of :func:`with_history_features`."""
    return history.selectExpr(
        "*", f"1 / (1 + exp(-{linear_score(model, _FEATURES)})) AS probability"
    )


def backtest_hot_squares(
    pickups: DataFrame,
    period: Period,
    first_test_day: date,
    folder: str,
    city: Area = Area(),
) -> DataFrame:
    """Train on days before ``first_test_day`` and predict the rest.

    Returns ``(x, y, pickup_date, is_hot, probability)``. The model, its error and the error of a baseline
    that repeats the previous day are saved in ``folder``.
    """
    history = checkpoint(with_history_features(daily_scores(pickups, period, city)))
    split_day = period.number_of(first_test_day)
    model = save_model(fit_hot_squares(history.filter(f"day < {split_day}")), folder)
    predictions = predict_hot_squares(
        history.filter(f"day >= {split_day}"), model
    ).selectExpr(
        *SQUARE,
        f"{period.date_sql('day')} AS pickup_date",
        "is_hot",
        "probability",
        "was_hot",
    )
    return save_evaluation(
        predictions,
        folder,
        "mean squared error",
        "pow(probability - int(is_hot), 2)",
        "int(was_hot != is_hot)",
    ).drop("was_hot")
