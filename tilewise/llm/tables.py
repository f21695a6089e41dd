"""Readers and schemas for the corpus Parquet tables, and tokenizer path resolution."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may have more columns than ``SCHEMAS`` lists."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def table_version(spark: SparkSession, folder: str, name: str) -> int | None:
    """Return a fingerprint of the table's file paths, sizes and modification times. Reads no data columns."""
    file_hash_sql = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    return (
        read_table(spark, folder, name)
        .selectExpr(file_hash_sql)
        .distinct()
        .selectExpr("bit_xor(stamp)")
        .first()[0]
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
