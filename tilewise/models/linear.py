"""Linear models over SQL feature expressions, fitted with MLlib and stored as a table of coefficients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tilewise.functions.geometry import double
from tilewise.runtime import create_small_dataframe

SCHEMA = "feature string, coefficient double"

# Logistic regression returns an infinite intercept if all labels are equal.
_MAX_INTERCEPT = 1e6


def fit_linear(
    training: DataFrame,
    features: Mapping[str, str],
    estimator: GeneralizedLinearRegression | LogisticRegression,
) -> DataFrame:
    """Fit a model that predicts ``label``. Empty training data produces an empty model that predicts 0.

    Raises ``RuntimeError`` if the estimator reaches its iteration limit before converging.
    """
    if training.isEmpty():
        return create_small_dataframe(training.sparkSession, [], SCHEMA)
    feature_array = expr(
        f"array({', '.join(f'double({sql})' for sql in features.values())})"
    )
    fitted = estimator.fit(
        training.withColumn("features", array_to_vector(feature_array))
    )
    summary = fitted.summary
    iterations = (
        summary.totalIterations
        if isinstance(estimator, LogisticRegression)
        else summary.numIterations
    )
    if iterations >= estimator.getMaxIter():
        raise RuntimeError(f"the model has not converged after {iterations} iterations")
    intercept = max(-_MAX_INTERCEPT, min(fitted.intercept, _MAX_INTERCEPT))
    rows = [("intercept", intercept), *zip(features, fitted.coefficients.toArray())]
    return create_small_dataframe(training.sparkSession, rows, SCHEMA)


def linear_score(model: DataFrame, features: Mapping[str, str]) -> str:
    """Return a SQL expression for the intercept plus each feature times its coefficient."""
    feature_exprs = {"intercept": "1", **features}
    terms = [
        f"{double(coefficient)} * ({feature_exprs[name]})"
        for name, coefficient in sorted(model.collect())
    ]
    return f"({' + '.join(terms) or '0D'})"
