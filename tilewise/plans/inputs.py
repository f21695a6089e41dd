"""Typed input DataFrames and analysis parameters shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions.clock import Period
from tilewise.functions.geometry import POINT, Point
from tilewise.operators.grid import Area, Grid
from tilewise.operators.prepare import (
    prepare_dropoffs,
    prepare_pickups,
    prepare_points,
    prepare_rectangles,
)
from tilewise.sources.tables import read_table

QUERY_RECTANGLE = (-93.63173, 33.0183, -93.359203, 33.219456)
QUERY_LOCATION = (-88.331492, 32.324142)
QUERY_DISTANCE = 1.0
JOIN_DISTANCE = 0.1

PERIOD = Period(date(2011, 12, 1), date(2012, 3, 31))
PERIOD_GRID = Grid.by_day(PERIOD)

DROPOFF = Point.columns("dropoff_")

# Number of batches used to replay a stored log.
NUM_BATCHES = 3


def format_coordinates(coordinates: tuple[float, ...]) -> str:
    return ",".join(map(repr, coordinates))


def points(spark: SparkSession, tables: str) -> DataFrame:
    return prepare_points(read_table(spark, tables, "points"))


def sites(spark: SparkSession, tables: str) -> DataFrame:
    return prepare_points(read_table(spark, tables, "sites"))


def stands(spark: SparkSession, tables: str) -> DataFrame:
    return prepare_points(read_table(spark, tables, "stands"))


def rectangles(spark: SparkSession, tables: str) -> DataFrame:
    """Return parsed rectangles keyed by ID, dropping the raw text to keep it out of joins."""
    return prepare_rectangles(read_table(spark, tables, "rectangles")).drop("rectangle")


def zones(spark: SparkSession, tables: str) -> DataFrame:
    return prepare_rectangles(read_table(spark, tables, "zones"))


def pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Return trips with valid pickup coordinates; the timestamp may be null."""
    return prepare_pickups(read_table(spark, tables, "trips")).select(
        "trip_id", "ts", "x", "y"
    )


def timed_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Return trips with valid pickup coordinates and a valid pickup timestamp."""
    return prepare_pickups(
        read_table(spark, tables, "trips"), require_time=True
    ).select("trip_id", "ts", "x", "y")


def rides(spark: SparkSession, tables: str, require_time: bool = False) -> DataFrame:
    """Return trips with valid pickup and drop-off coordinates; drop-off columns are prefixed with ``dropoff_``."""
    pickups_df = prepare_pickups(
        read_table(spark, tables, "trips"), require_time=require_time
    )
    return prepare_dropoffs(pickups_df, "dropoff_", require_time=require_time)


def city_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Return the :func:`rides` that start and end in the city and have a valid pickup timestamp."""
    return rides(spark, tables).filter(
        f"ts IS NOT NULL AND {Area().holds(POINT)} AND {Area().holds(DROPOFF)}"
    )
