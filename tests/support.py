"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tilewise.plans import inputs_sql
from tilewise.runtime import create_small_dataframe
from tilewise.sources.tables import SCHEMAS, TRIP_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write every raw table as Parquet. Tables with no supplied rows are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_trip_fields(
    time: str | None, point: str | None, **overrides: str | None
) -> list[str | None]:
    fields = {"pickup_time": time, "pickup_point": point, **overrides}
    return [fields.get(name, "1") for name in TRIP_FIELDS]


def make_trip_line(time: str | None, point: str | None, **overrides: str | None) -> str:
    return ";".join(field or "" for field in make_trip_fields(time, point, **overrides))


def run_duckdb_query(tables: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def query_parsed_inputs(tables: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the parsed input CTEs (``pickups``, ``timed``, ``zone_list``, etc.)."""
    ctes = ", ".join(
        [inputs_sql.PICKUPS, inputs_sql.ZONES, inputs_sql.STANDS, inputs_sql.POINTS]
    )
    return run_duckdb_query(tables, f"WITH {ctes} {query}").to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to nine digits."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    sorted_dfs = (
        table.sort_by(sort_keys).to_pandas(
            timestamp_as_object=True, integer_object_nulls=True
        )
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(*sorted_dfs, rtol=1e-9, atol=1e-12)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def make_points_df(
    spark: SparkSession, coords: Iterable[Sequence[float]], id_col: str = "point_id"
) -> DataFrame:
    """Build a DataFrame of points, using each point's index as its ID."""
    return create_small_dataframe(
        spark,
        [(index, *point) for index, point in enumerate(coords)],
        f"{id_col} bigint, x double, y double",
    )


def make_rectangles_df(
    spark: SparkSession, boxes: Iterable[Sequence[float]]
) -> DataFrame:
    """Build a DataFrame of rectangles, using each rectangle's index as its ID."""
    schema = (
        "rectangle_id bigint, min_x double, min_y double, max_x double, max_y double"
    )
    return create_small_dataframe(
        spark, [(index, *box) for index, box in enumerate(boxes)], schema
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix of two point arrays, using the same arithmetic as the operators."""
    with np.errstate(over="ignore"):
        dx = left[:, :1] - right[:, 0]
        dy = left[:, 1:] - right[:, 1]
        return np.sqrt(dx * dx + dy * dy)


def reference_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = np.minimum(labels, propagated)
    return labels


def neighborhood_sums(
    values: np.ndarray, axes: Sequence[int] | None = None
) -> np.ndarray:
    """Sum each cell of a dense array with its immediate neighbors along the given axes (all by default)."""
    for axis in range(values.ndim) if axes is None else axes:
        padded = np.pad(
            np.moveaxis(values, axis, 0), [(1, 1)] + [(0, 0)] * (values.ndim - 1)
        )
        values = np.moveaxis(padded[:-2] + padded[1:-1] + padded[2:], 0, axis)
    return values


def dense_gi_star_scores(cube: np.ndarray) -> np.ndarray:
    """Compute the Getis-Ord Gi* score for every cell of a dense array."""
    neighborhood_sizes = neighborhood_sums(np.ones_like(cube))
    std_error = cube.std() * np.sqrt(
        (cube.size * neighborhood_sizes - neighborhood_sizes**2) / (cube.size - 1)
    )
    return (neighborhood_sums(cube) - cube.mean() * neighborhood_sizes) / std_error


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of shuffle records written by its own plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def tasks_per_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage of the jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    ):
        task_counts.extend(
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        )
