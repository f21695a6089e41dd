"""Save models and report their error on held-out data. Each fit requires a new folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


def save_model(model: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/model`` and return the model as read back from there."""
    return _save(model, f"{folder}/model")


def save_evaluation(
    predictions: DataFrame,
    folder: str,
    metric_name: str,
    model_loss: str,
    baseline_loss: str,
) -> DataFrame:
    """Write ``<folder>/predictions`` and ``<folder>/errors``, and return the saved predictions.

    The errors table has one row, which is also logged, with the mean loss of the model and of a simple baseline.
    """
    predictions = _save(predictions, f"{folder}/predictions")
    errors = predictions.selectExpr(
        f"'{metric_name}' AS measure",
        "count(*) AS rows",
        f"avg({model_loss}) AS model",
        f"avg({baseline_loss}) AS baseline",
    )
    errors = _save(errors, f"{folder}/errors")
    if logger.isEnabledFor(logging.INFO):
        logger.info("held-out error of the model in %s: %s", folder, errors.first())
    return predictions


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
