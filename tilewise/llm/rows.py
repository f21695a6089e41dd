"""Helpers for applying results to documents without carrying their text through the stages that compute them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tilewise.operators.balanced_join import JoinType, balanced_join
from tilewise.runtime import aggregate, checkpoint_with_metrics

# Composite key that distinguishes documents even if ids are null or duplicated. Sorts by id, nulls last.
ROW_KEY = "named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', xxhash64(text))"

# Packs a row into one struct column, so that temporary columns cannot collide with the input columns.
DOCUMENT_STRUCT = "struct(*) AS document"


def unpack_document(packed: DataFrame, **column_exprs: str) -> DataFrame:
    """Flatten ``DOCUMENT_STRUCT`` and add the named SQL expressions, overwriting columns of the same name."""
    document = col("document")
    for name, sql in column_exprs.items():
        document = document.withField(name, expr(sql))
    return packed.select(document.alias("document")).select("document.*")


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``ROW_KEY`` appears in ``keys.row_key``, preserving the input columns."""
    return unpack_document(_join_on_row_key(docs, keys, "left_anti"))


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each ``ROW_KEY`` that appears in ``keys.row_key``."""
    return unpack_document(
        _join_on_row_key(docs, keys, "inner").dropDuplicates(["row_key"])
    )


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id whose labels are all 0 or all 1; other values are ignored."""
    valid_labels = labels.selectExpr("doc_id", f"int(`{label_col}`) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = aggregate(
        valid_labels.groupBy("doc_id"), "min(label) AS label", "max(label) AS highest"
    )
    return label_ranges.filter("label = highest").drop("highest")


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: JoinType) -> DataFrame:
    keys, metrics = checkpoint_with_metrics(keys.select("row_key").distinct())
    packed = docs.selectExpr(DOCUMENT_STRUCT, f"{ROW_KEY} AS row_key")
    return balanced_join(packed, keys, ["row_key"], metrics.bytes, how=how)
