"""Tests that streaming jobs match the batch result despite out-of-order rows and mid-batch failures."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, run_duckdb_query
from tilewise.plans import inputs, streams_sql
from tilewise.sources.deliveries import replay_as_stream, read_parquet_stream
from tilewise.sources.tables import SCHEMAS
from tilewise.streaming.crossings import RectangleCrossings
from tilewise.streaming.demand import (
    BusySpells,
    HotCells,
    StandAlerts,
    ZoneHourlyCounts,
)
from tilewise.streaming.dwells import PointDwells
from tilewise.streaming.loading import TripLoader
from tilewise.streaming.pairs import DropoffPickupPairs

# Job class -> (streaming source table, static input readers, parameters, SQL for the expected result).
JOBS = {
    TripLoader: ("trip_lines", [], [], streams_sql.STREAM_LOAD_TRIPS),
    ZoneHourlyCounts: (
        "trips",
        [inputs.zones],
        [],
        streams_sql.STREAM_ZONE_HOURLY_COUNTS,
    ),
    HotCells: ("trips", [], [], streams_sql.STREAM_HOT_CELLS),
    StandAlerts: (
        "trips",
        [inputs.stands],
        [0.002, 3],
        streams_sql.STREAM_STAND_ALERTS,
    ),
    BusySpells: ("trips", [], [600], streams_sql.STREAM_BUSY_SPELLS),
    DropoffPickupPairs: (
        "trip_lines",
        [],
        [0.001, 300],
        streams_sql.STREAM_DROPOFF_PICKUP_PAIRS,
    ),
    PointDwells: ("point_changes", [], [0.01], streams_sql.STREAM_POINT_DWELLS),
    RectangleCrossings: (
        "point_changes",
        [inputs.points, inputs.rectangles],
        [],
        streams_sql.STREAM_RECTANGLE_CROSSINGS,
    ),
}


def run_with_stops(spark, kind, tables: str, folder):
    """Stream the table in three random batches, injecting a failure before one commit and after another."""
    table_name, static_readers, job_args, _ = JOBS[kind]
    source_table = pq.read_table(f"{tables}/{table_name}.parquet")
    row_indices_by_batch = np.array_split(
        np.random.default_rng(1).permutation(source_table.num_rows), 3
    )
    (folder / "inbox").mkdir()
    stream_df = read_parquet_stream(
        spark, str(folder / "inbox"), SCHEMAS[table_name], files_per_batch=1
    )

    def create_job():
        return kind(
            spark,
            str(folder / "job"),
            *(reader(spark, tables) for reader in static_readers),
            *job_args,
        )

    def run_until_failure(commit_first: bool) -> None:
        job = create_job()
        original_commit = job.store.commit

        def failing_commit(*writes, batch_id):
            if commit_first:
                original_commit(*writes, batch_id=batch_id)
            if batch_id == 1 or not commit_first:
                raise RuntimeError("stopped by the test")

        job.store.commit = failing_commit
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(stream_df)

    for batch_index, row_indices in enumerate(row_indices_by_batch):
        pq.write_table(
            source_table.take(row_indices), folder / "inbox" / f"{batch_index}.parquet"
        )
        if batch_index < 2:
            run_until_failure(commit_first=batch_index == 1)
    return create_job().catch_up(stream_df).toArrow()


@pytest.fixture(scope="module")
def results(spark, odd_tables, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            kind: pool.submit(
                run_with_stops,
                spark.newSession(),
                kind,
                odd_tables,
                tmp_path_factory.mktemp("stream"),
            )
            for kind in JOBS
        }


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_job_handles_out_of_order_rows_and_restarts(results, odd_tables, kind):
    expected = run_duckdb_query(odd_tables, JOBS[kind][-1])
    assert expected.num_rows
    assert_same_rows(results[kind].result(), expected)


def test_replay_as_stream_emits_all_rows_in_multiple_batches(spark, tmp_path):
    batch_sizes = []
    writer = replay_as_stream(
        spark.range(1000, numPartitions=1), str(tmp_path / "inbox"), 3
    ).writeStream
    query = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).trigger(availableNow=True)
    query.option(
        "checkpointLocation", str(tmp_path / "stream")
    ).start().awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 1000
