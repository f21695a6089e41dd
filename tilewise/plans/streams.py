"""Run each streaming job to completion on a table replayed as a file stream."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions import clock
from tilewise.plans import inputs
from tilewise.runtime import create_scratch_folder, temporary_folder
from tilewise.sources.deliveries import (
    replay_as_stream,
    split_into_batches,
    read_parquet_stream,
)
from tilewise.sources.tables import read_table
from tilewise.streaming.crossings import RectangleCrossings
from tilewise.streaming.demand import (
    BusySpells,
    HotCells,
    StandAlerts,
    ZoneHourlyCounts,
)
from tilewise.streaming.dwells import PointDwells
from tilewise.streaming.final_counts import FinalHourlyCounts
from tilewise.streaming.job import StreamJob
from tilewise.streaming.loading import TripLoader
from tilewise.streaming.pairs import DropoffPickupPairs

logger = logging.getLogger(__name__)

_PICKUP_FIELDS = ("pickup_time", "pickup_point")

# Group points so each state key covers about this many changes, which amortizes the cost of loading its state.
_CHANGES_PER_STATE = 500


def _replay(
    job: StreamJob, tables: str, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    spark = job.store.spark
    with temporary_folder(spark) as folder:
        source_df = read_table(spark, tables, name).select(*columns)
        return job.catch_up(
            replay_as_stream(source_df, f"{folder}/inbox", inputs.NUM_BATCHES)
        )


def stream_load_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Load each valid trip line exactly once, flagging late arrivals."""
    return _replay(
        TripLoader(spark, create_scratch_folder(spark)), tables, "trip_lines"
    )


def stream_zone_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count pickups per zone and hour."""
    job = ZoneHourlyCounts(
        spark, create_scratch_folder(spark), inputs.zones(spark, tables)
    )
    return _replay(job, tables, "trips", _PICKUP_FIELDS)


def stream_hot_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest published ranking of the top 50 hotspot cells."""
    return _replay(
        HotCells(spark, create_scratch_folder(spark)), tables, "trips", _PICKUP_FIELDS
    )


def stream_stand_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Find one-hour sliding windows in which a stand had at least three pickups within 0.002 degrees."""
    job = StandAlerts(
        spark,
        create_scratch_folder(spark),
        inputs.stands(spark, tables),
        distance=0.002,
        threshold=3,
    )
    return _replay(job, tables, "trips", _PICKUP_FIELDS)


def stream_busy_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize pickups per grid cell with a ten-minute inactivity gap."""
    return _replay(
        BusySpells(spark, create_scratch_folder(spark), gap=600),
        tables,
        "trips",
        _PICKUP_FIELDS,
    )


def stream_dropoff_pickup_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Join each drop-off to the pickups within 0.001 degrees in the next five minutes."""
    job = DropoffPickupPairs(
        spark, create_scratch_folder(spark), distance=0.001, wait=300
    )
    return _replay(job, tables, "trip_lines")


def stream_rectangle_crossings(spark: SparkSession, tables: str) -> DataFrame:
    """Return an event for each time a point change entered or left a rectangle."""
    points = inputs.points(spark, tables)
    rectangles = inputs.rectangles(spark, tables)
    job = RectangleCrossings(spark, create_scratch_folder(spark), points, rectangles)
    return _replay(job, tables, "point_changes")


def stream_point_dwells(spark: SparkSession, tables: str) -> DataFrame:
    """Return each period in which a point stayed within 0.01 degrees of a location, with its dwell time."""
    num_groups = (
        read_table(spark, tables, "point_changes").count() // _CHANGES_PER_STATE + 1
    )
    return _replay(
        PointDwells(
            spark, create_scratch_folder(spark), radius=0.01, groups=num_groups
        ),
        tables,
        "point_changes",
    )


def stream_final_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count pickups per grid cell and hour, split by whether they arrived before the hour was finalized."""
    job = FinalHourlyCounts(spark, create_scratch_folder(spark), delay=7200)
    lines = read_table(spark, tables, "trip_lines")
    with temporary_folder(spark) as input_dir:
        for batch_df in split_into_batches(
            lines, clock.seconds("received_at"), inputs.NUM_BATCHES
        ):
            batch_df.write.parquet(input_dir, mode="append")
            job.start(
                read_parquet_stream(spark, input_dir, lines.schema)
            ).awaitTermination()
    logger.info(
        "trip lines: %s", job.reconcile(lines.select("line_id").distinct().count())
    )
    return job.result()
