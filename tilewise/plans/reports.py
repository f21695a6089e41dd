"""File-based analyses: export the input tables as text files, run the job and read back its report."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

import tilewise
from tilewise import cli
from tilewise.jobs import archive, reports
from tilewise.plans import inputs
from tilewise.plans.inputs import (
    JOIN_DISTANCE,
    QUERY_DISTANCE,
    QUERY_LOCATION,
    QUERY_RECTANGLE,
)
from tilewise.runtime import create_scratch_folder, temporary_folder
from tilewise.sources.reports import (
    read_count_report,
    read_ordered_csv,
    read_report_lines,
)
from tilewise.sources.tables import TRIP_FIELDS, read_table
from tilewise.sources.text_files import (
    TRIP_SEPARATOR,
    write_delimited,
    write_trip_lines,
)

# Hash the source file name for use in paths, since the name may contain any character and be of any length.
_FILE_DIGEST = "sha2(source_file, 256)"


class _InputFileWriter:
    """Export tables as text files under a folder. Each method returns its output path."""

    def __init__(self, spark: SparkSession, tables: str, folder: str) -> None:
        self._spark = spark
        self._tables = tables
        self._folder = folder

    def geometry(self, table: str) -> str:
        df = read_table(self._spark, self._tables, table)
        return write_delimited(df, f"{self._folder}/{table}", df.columns[-1:])

    def trips(self) -> str:
        df = read_table(self._spark, self._tables, "trips")
        return write_delimited(df, f"{self._folder}/trips", TRIP_FIELDS, TRIP_SEPARATOR)

    def trip_lines(self) -> str:
        return write_trip_lines(
            read_table(self._spark, self._tables, "trip_lines"),
            f"{self._folder}/trip_lines",
        )

    def trip_archive(self) -> str:
        """Write the trips with one ``file=<digest>`` partition per source file."""
        df = read_table(self._spark, self._tables, "trips").selectExpr(
            "*", f"{_FILE_DIGEST} AS file"
        )
        return write_delimited(
            df, f"{self._folder}/archive", TRIP_FIELDS, TRIP_SEPARATOR, folders=["file"]
        )


@contextmanager
def _temporary_job_files(
    spark: SparkSession, tables: str
) -> Iterator[tuple[_InputFileWriter, str]]:
    """Yield an input file writer and an output path. Input files are deleted on exit; the output is retained."""
    with temporary_folder(spark) as folder:
        yield _InputFileWriter(
            spark, tables, folder
        ), f"{create_scratch_folder(spark)}/output"


def read_points(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the valid lines of a point file into coordinates."""
    path = _InputFileWriter(spark, tables, create_scratch_folder(spark)).geometry(
        "points"
    )
    return tilewise.read_points(spark, path, encoded=True)


def read_rectangles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid lines of a rectangle file with their normalized bounds."""
    path = _InputFileWriter(spark, tables, create_scratch_folder(spark)).geometry(
        "rectangles"
    )
    return tilewise.read_rectangles(spark, path, encoded=True)


def read_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Read pickup timestamps and coordinates from a trip file, skipping lines with invalid pickup coordinates."""
    path = _InputFileWriter(spark, tables, create_scratch_folder(spark)).trips()
    return tilewise.read_trips(spark, path, encoded=True).select("ts", "x", "y")


def write_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write a count report for the range query and return its two lines."""
    output = create_scratch_folder(spark)
    matches_df = tilewise.range_query(inputs.points(spark, tables), QUERY_RECTANGLE)
    tilewise.write_count_report(
        tilewise.count_matches(matches_df), "rangequery", output
    )
    return read_report_lines(spark, output)


def write_ordered_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the zone counts as a sorted CSV report and return its lines."""
    output = create_scratch_folder(spark)
    counts_df = tilewise.zone_counts(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )
    tilewise.write_ordered_csv(counts_df, output, ["rectangle"])
    return read_report_lines(spark, output)


def range_query_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many points in a file fall inside the query rectangle."""
    with _temporary_job_files(spark, tables) as (writer, output):
        reports.range_query_report(
            spark, writer.geometry("points"), QUERY_RECTANGLE, output, encoded=True
        )
    return read_count_report(spark, output)


def range_join_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the number of point-in-rectangle matches between a point file and a rectangle file."""
    with _temporary_job_files(spark, tables) as (writer, output):
        reports.range_join_report(
            spark,
            writer.geometry("points"),
            writer.geometry("rectangles"),
            output,
            encoded=True,
        )
    return read_count_report(spark, output)


def distance_query_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many points in a file are within one degree of the query location."""
    with _temporary_job_files(spark, tables) as (writer, output):
        points_path = writer.geometry("points")
        reports.distance_query_report(
            spark, points_path, QUERY_LOCATION, QUERY_DISTANCE, output, encoded=True
        )
    return read_count_report(spark, output)


def distance_join_report(spark: SparkSession, tables: str) -> DataFrame:
    """Self-join a point file and report the number of ordered pairs within 0.1 degrees."""
    with _temporary_job_files(spark, tables) as (writer, output):
        points_path = writer.geometry("points")
        reports.distance_join_report(
            spark, points_path, points_path, JOIN_DISTANCE, output, encoded=True
        )
    return read_count_report(spark, output)


def hot_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Report pickup counts per zone from trip and zone files, sorted by the zone's rectangle string."""
    with _temporary_job_files(spark, tables) as (writer, output):
        reports.hot_zones_report(
            spark, writer.trips(), writer.geometry("zones"), output, encoded=True
        )
    return read_ordered_csv(spark, output, reports.HOT_ZONES_SCHEMA)


def hot_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Report the top 50 cells from trip files, in descending order of Gi* score."""
    with _temporary_job_files(spark, tables) as (writer, output):
        reports.hot_cells_report(spark, writer.trips(), output, encoded=True)
    return read_ordered_csv(spark, output, reports.HOT_CELLS_SCHEMA)


def hot_cells_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Report the top 50 cells by Gi* score for each monthly trip file."""
    with _temporary_job_files(spark, tables) as (writer, output):
        archive.hot_cells_per_file(spark, writer.trip_archive(), output, encoded=True)
    source_files_df = (
        read_table(spark, tables, "trips").select("source_file").distinct()
    )
    file_lookup_df = source_files_df.selectExpr(
        "source_file", f"concat('file=', {_FILE_DIGEST}) AS name"
    )
    return file_lookup_df.join(
        archive.read_hot_cells_per_file(spark, output), "name"
    ).drop("name")


def spatial_queries_entry_point(spark: SparkSession, tables: str) -> DataFrame:
    """Run five range and distance tasks in one CLI invocation and return their reports."""
    with _temporary_job_files(spark, tables) as (writer, prefix):
        points_path, rectangles_path, sites_path = map(
            writer.geometry, ("points", "rectangles", "sites")
        )
        task_args = [
            *("rangequery", points_path, inputs.format_coordinates(QUERY_RECTANGLE)),
            *("RangeJoinQuery", points_path, rectangles_path),
            *(
                "distancequery",
                points_path,
                inputs.format_coordinates(QUERY_LOCATION),
                str(QUERY_DISTANCE),
            ),
            *("DISTANCEJOINQUERY", points_path, points_path, str(JOIN_DISTANCE)),
            *("distancejoinquery", points_path, sites_path, str(JOIN_DISTANCE)),
        ]
        outputs = cli.main(["--encoded", prefix, *task_args], spark)
    return _union_task_results([read_count_report(spark, output) for output in outputs])


def hotspot_entry_point(spark: SparkSession, tables: str) -> DataFrame:
    """Run hot-zone and hot-cell tasks on raw trip lines in one CLI invocation and return their report lines."""
    with _temporary_job_files(spark, tables) as (writer, prefix):
        trips_path = writer.trip_lines()
        task_args = [
            "hotzoneanalysis",
            trips_path,
            writer.geometry("zones"),
            "HotCellAnalysis",
            trips_path,
        ]
        outputs = cli.main(["--encoded", prefix, *task_args], spark)
    return _union_task_results([read_report_lines(spark, output) for output in outputs])


def _union_task_results(results: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"{index} AS task_index", "*")
            for index, df in enumerate(results)
        ),
    )
