"""Raw Parquet source tables for the named queries. Geometry and trip fields are unparsed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The fields of a trip line, in file order.
TRIP_FIELDS = (
    "vendor",
    "pickup_time",
    "dropoff_time",
    "passengers",
    "miles",
    "pickup_point",
    "rate_code",
    "stored_flag",
    "dropoff_point",
    "payment",
    "fare",
    "tip",
)
TRIP_SCHEMA = ", ".join(f"{name} string" for name in TRIP_FIELDS)

SCHEMAS = {
    "trips": f"trip_id bigint, source_file string, {TRIP_SCHEMA}",
    "trip_lines": "line_id bigint, file_name string, received_at timestamp_ntz, line string",
    "zones": "rectangle string",
    "stands": "stand_id bigint, point string",
    "points": "point_id bigint, point string",
    "sites": "site_id bigint, point string",
    "rectangles": "rectangle_id bigint, rectangle string",
    "point_changes": "change_id bigint, point_id bigint, changed_at timestamp_ntz, deleted boolean, point string",
    "query_calls": "call_id bigint, query_name string, params array<string>",
    "events": "event_id bigint, props string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
