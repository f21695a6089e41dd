"""Resumable hot-cell analysis of every trip file in an archive."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tilewise.jobs.reports import HOT_CELLS_SCHEMA
from tilewise.operators.grid import CELL, Grid
from tilewise.operators.hotspots import hot_cells
from tilewise.runtime import checkpoint, create_small_dataframe
from tilewise.sources import files
from tilewise.sources.reports import read_ordered_csv, write_ordered_csv
from tilewise.sources.text_files import read_trips

# Each report is written by a single task, so write this many concurrently.
_REPORTS_AT_ONCE = 8


def hot_cells_per_file(
    spark: SparkSession,
    archive: str,
    output: str,
    grid: Grid = Grid(),
    k: int = 50,
    files_per_job: int = 48,
    **reading: bool,
) -> list[str]:
    """Write a report to ``<output>/<name>`` for each file, or directory of part files, ``<archive>/<name>``.

    Skips outputs completed by an earlier run and returns the names processed by this one. Files are
    ranked in batches to keep the cluster utilized, and an interruption loses only the current batch.
    """
    pending = [
        name
        for name in files.list_folder(spark, archive)
        if not files.is_complete(spark, f"{output}/{name}")
    ]
    for start in range(0, len(pending), files_per_job):
        names = pending[start : start + files_per_job]
        inputs = (
            read_trips(
                spark,
                files.escape_glob(f"{archive}/{name}"),
                require_time=True,
                **reading,
            ).selectExpr("x", "y", "ts", f"{file_index} AS file")
            for file_index, name in enumerate(names)
        )
        ranked_cells = checkpoint(
            hot_cells(reduce(DataFrame.union, inputs), grid, k, by=["file"])
        )
        _write_reports(ranked_cells, [f"{output}/{name}" for name in names])
    return pending


def read_hot_cells_per_file(spark: SparkSession, output: str) -> DataFrame:
    """Read the completed outputs of :func:`hot_cells_per_file` as ``(name, position, x, y, z)``."""
    reports = (
        read_ordered_csv(
            spark, files.escape_glob(f"{output}/{name}"), HOT_CELLS_SCHEMA
        ).select(lit(name), "*")
        for name in files.list_folder(spark, output)
        if files.is_complete(spark, f"{output}/{name}")
    )
    return reduce(
        DataFrame.union,
        reports,
        create_small_dataframe(
            spark, [], f"name string, position int, {HOT_CELLS_SCHEMA}"
        ),
    )


def _write_reports(ranked_cells: DataFrame, folders: list[str]) -> None:
    """Write one report per input file, using the ``file`` column as the index into ``folders``."""

    @inheritable_thread_target(ranked_cells.sparkSession)
    def write_report(file_index: int) -> None:
        write_ordered_csv(
            ranked_cells.filter(f"file = {file_index}"),
            folders[file_index],
            ["position"],
            CELL,
        )

    with ThreadPoolExecutor(_REPORTS_AT_ONCE) as pool:
        list(pool.map(write_report, range(len(folders))))
