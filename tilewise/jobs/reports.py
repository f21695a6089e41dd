"""The six file-to-file analysis jobs. Each overwrites its ``output`` directory with a headerless CSV report.

Malformed lines are skipped, or fail the job if ``strict`` is set. Use ``encoded`` for input written by
``write_delimited``. Results are materialized before the output directory is modified, so a failed run leaves
the previous report in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.operators.counting import count_distance_pairs, count_range_pairs
from tilewise.operators.filters import (
    Corners,
    Location,
    count_matches,
    distance_query,
    range_query,
)
from tilewise.operators.grid import CELL, Grid
from tilewise.operators.hotspots import hot_cells
from tilewise.operators.zones import zone_counts
from tilewise.runtime import checkpoint
from tilewise.sources.reports import write_count_report, write_ordered_csv
from tilewise.sources.text_files import read_points, read_rectangles, read_trips

HOT_ZONES_SCHEMA = "rectangle string, points bigint"
HOT_CELLS_SCHEMA = "x int, y int, z int"


def range_query_report(
    spark: SparkSession,
    points: str,
    rectangle: Corners,
    output: str,
    name: str = "rangequery",
    **reading: bool,
) -> None:
    """Report ``name`` and the number of points in one rectangle."""
    _checkpoint_and_write_report(
        count_matches(range_query(read_points(spark, points, **reading), rectangle)),
        name,
        output,
    )


def range_join_report(
    spark: SparkSession,
    points: str,
    rectangles: str,
    output: str,
    name: str = "rangejoinquery",
    **reading: bool,
) -> None:
    """Report ``name`` and the number of point-in-rectangle pairs."""
    count_df = count_range_pairs(
        read_points(spark, points, **reading),
        read_rectangles(spark, rectangles, **reading),
    )
    _checkpoint_and_write_report(count_df, name, output)


def distance_query_report(
    spark: SparkSession,
    points: str,
    center: Location,
    distance: float,
    output: str,
    name: str = "distancequery",
    **reading: bool,
) -> None:
    """Report ``name`` and the number of points within ``distance`` of ``center``."""
    _checkpoint_and_write_report(
        count_matches(
            distance_query(read_points(spark, points, **reading), center, distance)
        ),
        name,
        output,
    )


def distance_join_report(
    spark: SparkSession,
    left: str,
    right: str,
    distance: float,
    output: str,
    name: str = "distancejoinquery",
    **reading: bool,
) -> None:
    """Report ``name`` and the number of ordered point pairs within ``distance``. Identical paths are read once."""
    left_df = read_points(spark, left, **reading)
    right_df = left_df if left == right else read_points(spark, right, **reading)
    _checkpoint_and_write_report(
        count_distance_pairs(left_df, right_df, distance), name, output
    )


def hot_zones_report(
    spark: SparkSession, trips: str, zones: str, output: str, **reading: bool
) -> None:
    """Write one file of ``"rectangle",count`` lines, sorted by zone text. Timestamps are not parsed."""
    counts_df = zone_counts(
        read_trips(spark, trips, **reading), read_rectangles(spark, zones, **reading)
    )
    write_ordered_csv(checkpoint(counts_df), output, ["rectangle"])


def hot_cells_report(
    spark: SparkSession,
    trips: str,
    output: str,
    grid: Grid = Grid(),
    k: int = 50,
    **reading: bool,
) -> None:
    """Write one file with the ``x,y,z`` of the top ``k`` hotspot cells, in rank order."""
    top_cells_df = hot_cells(
        read_trips(spark, trips, require_time=True, **reading), grid, k
    )
    write_ordered_csv(top_cells_df, output, ["position"], CELL)


def _checkpoint_and_write_report(count_df: DataFrame, name: str, output: str) -> None:
    write_count_report(checkpoint(count_df), name, output)
