"""Table layouts optimized for partition pruning and data skipping."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions import clock
from tilewise.functions.geometry import POINT, Box, z_order
from tilewise.operators.filters import Corners, range_query

_PICKUPS_SCHEMA = (
    "trip_id bigint, ts timestamp_ntz, x double, y double, month string, band int"
)
_PYRAMID_SCHEMA = "x int, y int, n bigint, level int"

# 22 bits at a resolution of 2 ** -13 degrees (about ten metres) cover the globe.
_CURVE_UNIT, _CURVE_BITS = 2.0**-13, 22

# Scans skip data by row group, so use a smaller size than the Parquet default.
_ROW_GROUP_BYTES = 16 << 20


def write_pickup_store(pickups_df: DataFrame, path: str) -> None:
    """Write timestamped pickups to a new Z-ordered table, partitioned by month and longitude band.

    Each file and row group covers a small bounding box, recorded in the Parquet statistics. The bands
    prevent outlier coordinates from inflating those boxes. Timestamp and ID are the last sort keys, so
    even a heavily skewed location is distributed evenly across tasks and files.
    """
    (z_order_expr,) = z_order(dict.fromkeys(POINT, _CURVE_UNIT), _CURVE_BITS)
    keyed_df = pickups_df.selectExpr(
        "trip_id",
        "ts",
        *POINT,
        f"{clock.month('ts')} AS month",
        f"{_band('x')} AS band",
        f"{z_order_expr} AS curve",
    )
    sort_cols = ("month", "band", "curve", "ts", "trip_id")
    sorted_df = (
        keyed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("curve")
    )
    writer = sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "month", "band"
    )
    writer.parquet(path)


def query_pickup_store(
    spark: SparkSession, path: str, rectangle: Corners, start: datetime, end: datetime
) -> DataFrame:
    """Return the stored pickups within a rectangle and the wall-clock interval ``[start, end)``."""
    start_sql, end_sql = (
        f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'" for timestamp in (start, end)
    )
    time_filter = f"month >= {clock.month(start_sql)} AND month <= {clock.month(end_sql)} AND ts >= {start_sql} AND ts < {end_sql}"
    box = Box.between(*rectangle)
    pickups_df = spark.read.schema(_PICKUPS_SCHEMA).parquet(path)
    pruned_df = pickups_df.filter(
        f"{time_filter} AND band >= {_band(box.min_x)} AND band <= {_band(box.max_x)}"
    )
    return range_query(pruned_df, rectangle).drop("month", "band")


def _band(x: str) -> str:
    """Return SQL for the ten-degree longitude band, with an overflow band on each side for out-of-range values."""
    return f"int(greatest(least(floor({x} / 10), 19), -19))"


def write_pyramid(tiles_df: DataFrame, path: str) -> None:
    """Write ``cell_pyramid`` tiles to a new table, partitioned by level so a map can fetch one level at a time."""
    tiles_df.write.partitionBy("level").parquet(path)


def read_pyramid(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_PYRAMID_SCHEMA).parquet(path).select("level", "x", "y", "n")
    )
