"""Replay a stored log in batches to backfill an incremental table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tilewise.sources import files

# A replayed batch has one file per core, unless that would make files smaller than this.
_MIN_ROWS_PER_FILE = 20_000


def split_into_batches(
    df: DataFrame, offset_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a log into batches covering consecutive ranges of ``offset_col``, which must not be null."""
    min_offset, max_offset = df.selectExpr(
        f"coalesce(min({offset_col}), 0)", f"coalesce(max({offset_col}), 0)"
    ).first()
    bounds = [
        min_offset + (max_offset - min_offset + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(f"{offset_col} >= {start} AND {offset_col} < {stop}")
        for start, stop in zip(bounds, bounds[1:])
    ]


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def replay_as_stream(df: DataFrame, input_dir: str, num_batches: int) -> DataFrame:
    """Write a log to a new folder as Parquet and stream it back in about ``num_batches`` micro-batches."""
    spark = df.sparkSession
    rows_per_batch = df.count() / num_batches
    files_per_batch = (
        min(
            math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE),
            spark.sparkContext.defaultParallelism,
        )
        or 1
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(input_dir)
    num_files = len(files.list_folder(spark, input_dir))
    max_files_per_batch = max(num_files - 1, 0) // max(num_batches - 1, 1)
    return read_parquet_stream(
        spark,
        input_dir,
        df.schema,
        min(math.ceil(num_files / num_batches), max_files_per_batch) or 1,
    )
