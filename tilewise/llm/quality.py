"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) on document statistics.

Each class is modelled as a Gaussian over transformed counts. The features need no word list, so they work for any
space-delimited language. Spark aggregates the moments of all labelled rows; only the aggregates reach the driver.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tilewise.functions.geometry import double
from tilewise.llm.batches import count_pairs, apply_sliced_udf, split_words
from tilewise.llm.rows import DOCUMENT_STRUCT, get_consistent_labels, unpack_document
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    fits_broadcast,
    register_pickle_by_value,
    spread,
)

# The elements of the ``features`` array. Sizes are log-transformed and proportions are arcsine-square-root
# transformed, which makes both approximately normal.
FEATURES = (
    "words",
    "characters_per_word",
    "capital_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
)

# Standard sentence punctuation. Any other punctuation counts as a symbol.
_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"
_MAX_SHORT_WORD_LENGTH = 3
_CHAR_CLASSES = _OTHER, _SMALL, _CAPITAL, _SYMBOL = range(4)

# Added to each variance, so that a class with a single document, or only duplicates, still has a valid density.
_MIN_VARIANCE = 1e-4

register_pickle_by_value(__name__)


@dataclass(frozen=True, eq=False)
class Gaussian:
    """The distribution of one class: its example count, mean and regularised covariance."""

    examples: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self) -> str:
        """Return SQL for the log density of ``features`` weighted by class size, up to a constant shared by classes.

        With the covariance factored as L Lᵀ, the Mahalanobis distance is the norm of L⁻¹(x - mean).
        """
        whitening = np.linalg.inv(self.cholesky)
        whitened_exprs = (
            " + ".join(
                [
                    *(f"{double(row[j])} * features[{j}]" for j in range(i + 1)),
                    double(-row @ self.mean),
                ]
            )
            for i, row in enumerate(whitening)
        )
        log_scale = math.log(self.examples) - np.log(np.diag(self.cholesky)).sum()
        return f"({double(log_scale)} - ({' + '.join(f'power({expr}, 2)' for expr in whitened_exprs)}) / 2)"


@dataclass(frozen=True)
class QualityModel:
    """The fitted Gaussians for bad and good documents; ``None`` for a class with no training examples."""

    bad: Gaussian | None
    good: Gaussian | None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is good, to the output of :func:`with_features`.

        A text with no words scores 0. All other texts score 1 if there were no bad training examples, or 0 if there
        were only bad ones. All rows, including duplicates, and other columns are kept; an existing ``score`` is
        overwritten.
        """
        if self.bad and self.good:
            posterior = (
                f"1 / (1 + exp({self.bad.log_density()} - {self.good.log_density()}))"
            )
        else:
            posterior = "0D" if self.bad else "1D"
        return features_df.withColumn(
            "score",
            F.expr(f"IF(features[{FEATURES.index('words')}] = 0, 0D, {posterior})"),
        )


def with_features(docs: DataFrame) -> DataFrame:
    """Add ``features``, an array of the ``FEATURES`` computed on the full text (all 0 for null or empty text).

    All rows are kept, including duplicates, and an existing ``features`` column is overwritten. Empty input gives
    empty output.
    """
    return spread(docs).withColumn(
        "features", apply_sliced_udf(_extract_features, "array<double>")
    )


def fit_quality(
    features_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    pooling: float = 0.8,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a model on the output of :func:`with_features`, using column ``label`` of ``labels`` (1 means good).

    Each class covariance is blended with the pooled covariance by the fraction ``pooling``, then shrunk towards its
    own diagonal by ``shrinkage``. Documents with no label, conflicting labels or a null id are excluded.
    Duplicate documents each count as an example, while duplicate labels count once.
    """
    labelled = left_join_lookup(
        features_df.select("doc_id", "features"),
        get_consistent_labels(labels, label),
        ["doc_id"],
    )
    exploded = labelled.filter("label IS NOT NULL").selectExpr(
        "*", "posexplode(features) AS (feature, value)"
    )
    moments = aggregate(
        exploded.groupBy("label", "feature"),
        "count(*) AS examples",
        "avg(value) AS mean",
        f"array({', '.join(f'covar_pop(value, features[{j}])' for j in range(len(FEATURES)))}) AS covariances",
    ).collect()
    gaussians = {
        class_label: Gaussian(
            rows[0].examples,
            np.array([r.mean for r in rows]),
            np.array([r.covariances for r in rows]),
        )
        for class_label in (0, 1)
        if (rows := sorted(row for row in moments if row.label == class_label))
    }
    total_examples = sum(gaussian.examples for gaussian in gaussians.values())
    pooled_cov = sum(
        gaussian.covariance * gaussian.examples / total_examples
        for gaussian in gaussians.values()
    )
    for class_label, gaussian in gaussians.items():
        blended_cov = (1 - pooling) * gaussian.covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(blended_cov) + _MIN_VARIANCE
        )
        gaussians[class_label] = Gaussian(gaussian.examples, gaussian.mean, shrunk_cov)
    return QualityModel(gaussians.get(0), gaussians.get(1))


def fit_quality_from_documents(
    docs: DataFrame, labels: DataFrame, **options: str | float
) -> QualityModel:
    """Run :func:`fit_quality` on raw documents, featurising only labelled ones if their ids can be broadcast."""
    texts = docs.select("doc_id", "text")
    labelled_ids, metrics = checkpoint_with_metrics(labels.select("doc_id"))
    if fits_broadcast(docs.sparkSession, metrics.bytes):
        texts = texts.join(broadcast(labelled_ids), "doc_id", "left_semi")
    return fit_quality(checkpoint(with_features(texts).drop("text")), labels, **options)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least ``threshold``, preserving the input columns.

    Texts are never truncated, duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    scored = model.score(with_features(docs.selectExpr(DOCUMENT_STRUCT, "text")))
    return unpack_document(scored.filter(col("score") >= threshold))


def _extract_features(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slices:
        class_counts = _count_char_classes(texts)
        char_counts = class_counts.sum(axis=1)
        letter_counts = class_counts[:, _SMALL] + class_counts[:, _CAPITAL]
        row_indices, word_ids, vocabulary = split_words(texts)
        is_short = pc.and_(
            pc.utf8_is_alpha(vocabulary),
            pc.less_equal(pc.utf8_length(vocabulary), _MAX_SHORT_WORD_LENGTH),
        )
        word_counts, short_word_counts, distinct_word_counts, adjacent_repeat_counts = (
            np.bincount(indices, minlength=len(texts))
            for indices in (
                row_indices,
                row_indices[is_short.to_numpy(zero_copy_only=False)[word_ids]],
                count_pairs(row_indices, word_ids)[0],
                row_indices[1:][
                    (row_indices[1:] == row_indices[:-1])
                    & (word_ids[1:] == word_ids[:-1])
                ],
            )
        )
        sizes = [word_counts, char_counts / np.maximum(word_counts, 1)]
        ratios = [
            (class_counts[:, _CAPITAL], letter_counts),
            (class_counts[:, _SYMBOL], char_counts),
            (short_word_counts, word_counts),
            (distinct_word_counts, word_counts),
            (adjacent_repeat_counts, word_counts),
        ]
        features = np.column_stack(
            [
                *np.log1p(sizes),
                *(
                    np.arcsin(np.sqrt(count / np.maximum(total, 1)))
                    for count, total in ratios
                ),
            ]
        )
        yield pa.ListArray.from_arrays(
            np.arange(0, features.size + 1, len(FEATURES)), features.ravel()
        )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Count the characters of each character class in each text."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    frequencies = np.bincount(code_points)
    class_lookup = np.zeros(len(frequencies), np.uint8)
    class_lookup[frequencies > 0] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(frequencies)
    ]
    bins = (
        np.repeat(
            np.arange(len(texts)) * len(_CHAR_CLASSES), pc.utf8_length(texts).to_numpy()
        )
        + class_lookup[code_points]
    )
    return np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES)).reshape(
        -1, len(_CHAR_CLASSES)
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    return (
        _OTHER
        if category[0] == "N" or character.isspace() or character in _PUNCTUATION
        else _SYMBOL
    )
