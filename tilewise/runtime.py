"""Shared storage for intermediate results and size checks for broadcast joins."""

from __future__ import annotations

import re
import sys
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
    VariantType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tilewise.sources import files

# Maximum in-memory size, in bytes, of a table that may be broadcast.
BROADCAST_LIMIT_SETTING = "spark.tilewise.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 48 << 20

# Spark does not split a scan into tasks smaller than this.
_MIN_SPLIT_BYTES = 4 << 20

# Matches a size estimate of 1e100 bytes or more in Spark's plan statistics.
_INFLATED_ESTIMATE_PATTERN = re.compile(r"E\+\d{3}")


def start_session() -> SparkSession:
    """Get or create the session for a command-line run, with automatic cleanup of unused checkpoints."""
    builder = SparkSession.builder.appName("tilewise")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. This also affects other threads that share the session."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tilewise-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application ends."""
    return files.create_unique_folder(spark, get_shared_folder(spark))


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a folder on shared storage that is deleted when the ``with`` block exits."""
    return files.temporary_folder(spark, get_shared_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return _reset_inflated_size_estimate(df.checkpoint())


def _reset_inflated_size_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate once it reaches 1e100 bytes.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits that estimate. Each
    iteration of a self-join would double its number of digits, until planning took longer than execution.
    """
    execution = checkpoint_df._jdf.queryExecution()
    if not _INFLATED_ESTIMATE_PATTERN.search(
        execution.analyzed().stats().simpleString()
    ):
        return checkpoint_df
    spark = checkpoint_df.sparkSession
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), checkpoint_df._jdf.schema(), False
        ),
        spark,
    )


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Row]:
    """Run :func:`checkpoint`, collecting ``rows``, ``bytes`` and the named aggregates in the same pass."""
    aggregates = {"rows": "count(*)", "bytes": total_bytes(df), **aggregates}
    observation = Observation()
    checkpoint_df = checkpoint(
        df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
    )
    return checkpoint_df, Row(**observation.get)


def row_bytes(df: DataFrame) -> str:
    """Return a SQL expression for a row's in-memory size, including variable-length strings and arrays."""
    return " + ".join(
        [
            "16L",
            *(_value_bytes(f"`{field.name}`", field.dataType) for field in df.schema),
        ]
    )


def total_bytes(df: DataFrame) -> str:
    """Return a SQL aggregate expression for the DataFrame's total in-memory size."""
    return f"coalesce(sum({row_bytes(df)}), 0)"


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 24L, (so_far, element) -> so_far + {element_bytes}), 8)"
    if isinstance(data_type, (MapType, VariantType, UserDefinedType)):
        return f"8 + coalesce(8L * octet_length(CAST({expr} AS STRING)), 0)"
    return "8"


def measure_bytes(df: DataFrame) -> int:
    """Measure the DataFrame's in-memory size in a single pass."""
    return df.selectExpr(total_bytes(df)).collect()[0][0]


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether a table's measured size, or a known upper bound on it, is within the broadcast limit."""
    return size_bytes <= broadcast_limit(spark)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before an expensive per-row operation.

    Spark sizes scan tasks by bytes, so a few megabytes would go to a single core. Inputs already
    large enough to use every core are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return (
        df.repartition(num_cores) if size_bytes < num_cores * _MIN_SPLIT_BYTES else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallel_tasks(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key for expensive per-row work, since AQE would size the partitions by bytes alone."""
    return df.repartition(parallel_tasks(df.sparkSession), *keys)


def min_shuffle_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Use at least ``min_partitions`` partitions for each shuffle that runs within a ``with`` block.

    Unlike ``repartition``, this preserves map-side partial aggregation. AQE partition coalescing is disabled
    because it uses compressed sizes, and narrow rows are several times larger in memory.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(min_partitions, shuffle_partitions(spark))
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def aggregate(grouped: GroupedData, *expressions: str) -> DataFrame:
    """Call ``agg`` with SQL expression strings, analogous to ``selectExpr``."""
    return grouped.agg(*map(F.expr, expressions))
