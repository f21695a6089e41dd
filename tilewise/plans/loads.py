"""Table ingestion, data quality and maintenance queries. Each result is read back from storage."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tilewise.jobs import enrichment, geometry_load, release, trip_load
from tilewise.jobs.daily_cube import DailyCube
from tilewise.jobs.pickup_store import query_pickup_store, write_pickup_store
from tilewise.jobs.point_table import PointTable
from tilewise.jobs.snapshots import Snapshot
from tilewise.operators import quality
from tilewise.operators.json_profile import json_profile
from tilewise.plans import inputs
from tilewise.plans.inputs import NUM_BATCHES
from tilewise.runtime import create_scratch_folder
from tilewise.sources.deliveries import split_into_batches
from tilewise.sources.store import Store
from tilewise.sources.tables import read_table
from tilewise.sources.text_files import write_delimited

logger = logging.getLogger(__name__)


def load_points(spark: SparkSession, tables: str) -> DataFrame:
    """Load the point lines and return the coordinates or rejection reason for each."""
    return _load_geometry(read_table(spark, tables, "points"), geometry_load.POINTS)


def load_rectangles(spark: SparkSession, tables: str) -> DataFrame:
    """Load the rectangle lines and return the normalized bounds or rejection reason for each."""
    return _load_geometry(
        read_table(spark, tables, "rectangles"), geometry_load.RECTANGLES
    )


def load_trip_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load and deduplicate the raw trip lines, and return the pickup or rejection reason for each."""
    store = Store(spark, create_scratch_folder(spark))
    trip_load.load_trip_lines(store, read_table(spark, tables, "trip_lines"))
    valid_df = store.read(trip_load.PICKUPS_TABLE).drop("is_late")
    quarantined_df = store.read(trip_load.QUARANTINE_TABLE).select("line_id", "fault")
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def trip_file_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count the malformed, out-of-city, duplicate and usable rows in each trip file."""
    return quality.trip_file_quality(read_table(spark, tables, "trips"))


def pickup_store_query(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pickups to a table organized by month and location, then query four weeks of midtown pickups."""
    path = f"{create_scratch_folder(spark)}/pickups"
    write_pickup_store(inputs.timed_pickups(spark, tables), path)
    return query_pickup_store(
        spark,
        path,
        (-74.00, 40.73, -73.97, 40.76),
        datetime(2012, 1, 9),
        datetime(2012, 2, 6),
    )


def enrich_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each trip with its zones, stand and hotspot score, and publish the result partitioned by month."""
    zones_df = inputs.zones(spark, tables)
    stands_df = inputs.stands(spark, tables)
    enriched_df = enrichment.enrich_trips(
        read_table(spark, tables, "trips"),
        zones_df,
        stands_df,
        inputs.PERIOD_GRID,
        0.005,
    )
    published_df = enrichment.publish_trips(
        Store(spark, create_scratch_folder(spark)), enriched_df
    )
    return published_df.select(
        "trip_id", "ts", "pickup_zone", "dropoff_zone", "stand_id", "gi_star"
    )


def merge_point_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the change log (inserts, updates and deletes) in batches and return the resulting point table."""
    table = PointTable(spark, create_scratch_folder(spark))
    table.create(read_table(spark, tables, "points"))
    for batch_df in split_into_batches(
        read_table(spark, tables, "point_changes"), "change_id", NUM_BATCHES
    ):
        table.merge(batch_df)
    return table.points()


def refresh_rectangle_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored point count for each rectangle before and after merging the change log."""
    table = PointTable(spark, create_scratch_folder(spark))
    table.create(read_table(spark, tables, "points"), inputs.rectangles(spark, tables))
    table.merge(read_table(spark, tables, "point_changes"))
    return table.rectangle_counts()


def merge_cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the trip lines in batches and return the stored pickup counts per date and grid cell."""
    cube = DailyCube(spark, create_scratch_folder(spark))
    for batch_df in split_into_batches(
        read_table(spark, tables, "trip_lines"), "line_id", NUM_BATCHES
    ):
        cube.merge(batch_df)
    return cube.counts()


def point_snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Diff snapshots of the point table taken before and after merging the change log."""
    folder = create_scratch_folder(spark)
    table = PointTable(spark, f"{folder}/current")
    table.create(read_table(spark, tables, "points"))
    old_snapshot = Snapshot.write(
        table.points().drop("changed_at"), f"{folder}/old", "point_id"
    )
    table.merge(read_table(spark, tables, "point_changes"))
    new_snapshot = Snapshot.write(
        table.points().drop("changed_at"), f"{folder}/new", "point_id"
    )
    return old_snapshot.changes_to(new_snapshot).select("point_id", "side", "point")


def event_props_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the events' JSON properties: counts per path and type, plus missing and malformed counts."""
    return json_profile(read_table(spark, tables, "events"), "props")


def k_anonymous_trip_release(spark: SparkSession, tables: str) -> DataFrame:
    """Publish k-anonymous trip groups (k=5) with generalized locations and times for external use."""
    store = Store(spark, create_scratch_folder(spark))
    logger.info(
        "trips: %s",
        release.publish_release(
            store, read_table(spark, tables, "trips"), k=5, levels=8
        ),
    )
    return store.read(release.RELEASED_TABLE)


def _load_geometry(
    raw_df: DataFrame, loader: geometry_load.GeometryLoader
) -> DataFrame:
    spark = raw_df.sparkSession
    folder = create_scratch_folder(spark)
    loader.run(
        spark,
        write_delimited(raw_df, f"{folder}/lines", raw_df.columns),
        folder,
        encoded=True,
    )
    return loader.outcomes(spark, folder)
