"""Test stateful dwell detection and watermarked hourly counts against reference SQL. Tracks are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_multiset,
    run_duckdb_query,
    make_arrow_table,
    make_trip_line,
    write_tables,
)
from tilewise.operators import dwells
from tilewise.operators.dwells import Move, iter_stays
from tilewise.plans import streams_sql
from tilewise.sources.deliveries import read_parquet_stream
from tilewise.sources.tables import SCHEMAS, read_table
from tilewise.streaming import dwells as streamed_dwells
from tilewise.streaming.dwells import PointDwells, TrackState
from tilewise.streaming.final_counts import (
    CLOSED_COUNTS,
    LATE_LINES,
    QUARANTINE,
    RUNNING_COUNTS,
    FinalHourlyCounts,
)


def make_point_changes() -> list[tuple]:
    """Build a time-ordered change log of small moves, jumps and deletes. One hot key has about half the changes."""
    rng = random.Random(0)
    x_by_point = {}
    changes = []
    for change_id in range(400):
        point_id = rng.choice([2**62 + 1, rng.randrange(12)])
        x_by_point[point_id] = x_by_point.get(point_id, 0) + rng.choice(
            [0, 0.004, 0.004, -0.007, 0.01, 0.015, 0.5]
        )
        changed_at = datetime(2012, 3, 11, 1) + timedelta(seconds=change_id // 3 * 50.7)
        point_text = rng.choice([f"{x_by_point[point_id]},1"] * 15 + ["x"])
        changes.append(
            (2**60 - change_id, point_id, changed_at, rng.random() < 0.05, point_text)
        )
    return changes


def ingest_batch(spark, job, table_name: str, rows, folder):
    """Write a Parquet file to the stream's source directory and run the job on all available input."""
    (folder / "inbox").mkdir(exist_ok=True)
    pq.write_table(rows, folder / "inbox" / f"{job.store.version}.parquet")
    return job.catch_up(
        read_parquet_stream(spark, str(folder / "inbox"), SCHEMAS[table_name])
    )


def test_dwells_match_reference_when_long_track_is_split(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(dwells, "LONGEST_WHOLE_TRACK", 20)
    tables = write_tables(
        tmp_path, point_changes=make_point_changes() + make_point_changes()[::7]
    )
    dwells_df = dwells.compute_dwells(read_table(spark, tables, "point_changes"), 0.01)
    assert_same_rows(
        dwells_df.toArrow(), run_duckdb_query(tables, streams_sql.STREAM_POINT_DWELLS)
    )


def test_track_state_matches_batch_result_unless_flagged_for_recompute():
    rng, num_verified = random.Random(1), 0
    for _ in range(300):
        positions = np.cumsum(rng.choices([0, 0.4, -0.7, 1, 5], k=30))
        moves = [
            Move(index // 2, index, math.nan if rng.random() < 0.1 else x, 0)
            for index, x in enumerate(positions)
        ]
        arrivals = sorted(
            moves + rng.sample(moves, 3),
            key=lambda move: move.change_id + rng.expovariate(0.5),
        )
        state, stored, seen = TrackState(), {}, set()
        for start in range(0, len(arrivals), 2):
            seen.update(arrivals[start : start + 2])
            stored |= {
                stay.change_id: stay
                for stay in state.take(arrivals[start : start + 2], 1)
            }
            expected = {
                stay.change_id: stay for stay in iter_stays(None, sorted(seen), 1)
            }
            assert (
                state.is_doubtful
                or {key: stay for key, stay in stored.items() if stay.changes}
                == expected
            )
            num_verified, stored = num_verified + (not state.is_doubtful), expected
            state.settle(rng.choice([0, 4, 4, 4]), 1)
    assert num_verified > 2000


def test_dwells_with_bursts_late_changes_and_idle_points(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(streamed_dwells, "FLOOD_ROWS", 50)
    monkeypatch.setattr(streamed_dwells, "RECENT_MOVES", 3)
    changes = make_point_changes()
    late = changes[5:330:25]
    in_order = [change for change in changes if change not in changes[5:330:25]]
    new_point_change = (1, 99, datetime(2012, 3, 12), False, "5,5")
    for rows in (
        in_order[:250],
        in_order[250:320] + late + changes[:2],
        in_order[320:],
        [new_point_change],
    ):
        job = PointDwells(spark, str(tmp_path / "job"), radius=0.01, idle_seconds=0.001)
        result_df = ingest_batch(
            spark,
            job,
            "point_changes",
            make_arrow_table("point_changes", rows),
            tmp_path,
        )
    tables = write_tables(tmp_path, point_changes=[*changes, new_point_change])
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(tables, streams_sql.STREAM_POINT_DWELLS)
    )

    state_df = spark.read.format("statestore").load(str(tmp_path / "job" / "stream"))
    buffer_sizes = dict(
        state_df.selectExpr("key.point_id", "size(value.groupState.recent)").collect()
    )
    assert buffer_sizes == {change[1]: 0 for change in changes} | {99: 1}


def test_dwells_match_reference_when_points_share_state_keys(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(streamed_dwells, "FLOOD_ROWS", 50)
    monkeypatch.setattr(streamed_dwells, "RECENT_MOVES", 3)
    changes = make_point_changes()
    late = changes[5:330:25]
    in_order = [change for change in changes if change not in changes[5:330:25]]
    for rows in (
        in_order[:250],
        in_order[250:251],
        in_order[251:] + late + changes[:2],
    ):
        job = PointDwells(
            spark, str(tmp_path / "job"), radius=0.01, idle_seconds=0.001, groups=3
        )
        result_df = ingest_batch(
            spark,
            job,
            "point_changes",
            make_arrow_table("point_changes", rows),
            tmp_path,
        )
    tables = write_tables(tmp_path, point_changes=changes)
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(tables, streams_sql.STREAM_POINT_DWELLS)
    )
    assert (
        spark.read.format("statestore").load(str(tmp_path / "job" / "stream")).count()
        == 3
    )


def test_closed_windows_are_published_once_and_evicted_from_state(
    spark, odd_tables, tmp_path
):
    lines = pq.read_table(f"{odd_tables}/trip_lines.parquet").sort_by("received_at")
    published = {}
    for batch_indices in np.array_split(np.arange(lines.num_rows), 3):
        job = FinalHourlyCounts(spark, str(tmp_path / "job"))
        result_df = ingest_batch(
            spark,
            job,
            "trip_lines",
            lines.take(np.append(batch_indices, [0, 1, batch_indices[0] // 2])),
            tmp_path,
        )
        closed = collect_multiset(job.store.read(CLOSED_COUNTS))
        assert (
            set(published) < set(closed)
            and len({row[:3] for row in closed}) == closed.total()
        )
        assert (
            job.store.read(RUNNING_COUNTS).select("hour_start").distinct().count()
            < 3 * 24
        )
        published = closed
    assert_same_rows(
        result_df.toArrow(),
        run_duckdb_query(odd_tables, streams_sql.STREAM_FINAL_HOURLY_COUNTS),
    )
    assert min(job.reconcile(len(lines["line_id"].unique()))) > 0
    with pytest.raises(ValueError, match="add up"):
        job.reconcile(lines.num_rows)


def test_handles_watermark_boundary_future_and_out_of_order_events(spark, tmp_path):
    def make_batch(*rows):
        records = [
            (
                line_id,
                "",
                datetime(2012, 1, day, 12),
                make_trip_line(time, "(-73.985,40.755)"),
            )
            for line_id, day, time in rows
        ]
        return make_arrow_table("trip_lines", records)

    job = FinalHourlyCounts(spark, str(tmp_path / "job"))
    in_order = [(1, 1, "2012-01-01 11:00:00"), (2, 1, "2032-01-01 00:00:00")]
    in_order += [(3, 2, "2012-01-01 08:59:59"), (4, 2, "2012-01-01 09:00:00")]
    ingest_batch(spark, job, "trip_lines", make_batch(*in_order), tmp_path)
    result_df = ingest_batch(
        spark, job, "trip_lines", make_batch((5, 1, "2012-01-01 08:00:00")), tmp_path
    )
    hourly_df = result_df.selectExpr("hour(hour_start)", "on_time", "late", "closed")
    assert set(collect_multiset(hourly_df)) == {
        (8, 0, 2, True),
        (9, 1, 0, False),
        (11, 1, 0, False),
    }
    assert set(collect_multiset(job.store.read(LATE_LINES), "line_id")) == {(3,), (5,)}
    assert set(collect_multiset(job.store.read(QUARANTINE), "line_id", "fault")) == {
        (2, "after_receipt")
    }
