"""Tests for loads and incremental tables with duplicate, late and interrupted batches. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_multiset,
    get_physical_plan,
    make_points_df,
    make_rectangles_df,
    make_trip_line,
)
from tilewise.jobs import geometry_load, point_table, trip_load
from tilewise.jobs.daily_cube import DailyCube
from tilewise.jobs.point_table import PointTable
from tilewise.runtime import create_small_dataframe
from tilewise.sources import files
from tilewise.sources.deliveries import split_into_batches
from tilewise.sources.store import Store, Table, TableWrite, build_key_range_filter
from tilewise.sources.tables import SCHEMAS
from tilewise.streaming import crossings

TALLY_TABLE = Table("tally", "key int, n bigint", "key DIV 10")


@pytest.fixture
def stopped(monkeypatch):
    """Return a helper that interrupts an update after it writes its data, just before the commit."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def run_interrupted(update_fn, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(files, "publish_text", raise_interrupt)
            update_fn(*args)

    return run_interrupted


def make_trip_lines_df(spark, lines: list[tuple[int, str | None]]):
    return create_small_dataframe(
        spark,
        [(i, "feed.csv", datetime(2012, 2, 2, 9), line) for i, line in lines],
        SCHEMAS["trip_lines"],
    )


JANUARY_LINE = make_trip_line("2012-01-31 23:00:00", "(-73.985,40.755)")
FEBRUARY_LINE = make_trip_line("2012-02-01 09:00:00", "(-73.985,40.755)")


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.commit(
        store.add_counts(
            TALLY_TABLE,
            create_small_dataframe(
                spark, [(1, 5), (2, 5), (11, 5)], TALLY_TABLE.schema
            ),
        )
    )
    snapshot_df = store.read(TALLY_TABLE)
    unaffected_folders = store.current_folders(TALLY_TABLE, [1])
    store.commit(
        store.add_counts(
            TALLY_TABLE,
            create_small_dataframe(spark, [(1, 2), (21, 2)], TALLY_TABLE.schema),
        )
    )
    assert set(collect_multiset(Store(spark, str(tmp_path)).read(TALLY_TABLE))) == {
        (1, 7),
        (2, 5),
        (11, 5),
        (21, 2),
    }
    assert store.current_folders(TALLY_TABLE, [1]) == unaffected_folders
    assert set(collect_multiset(snapshot_df)) == {(1, 5), (2, 5), (11, 5)}
    store.commit(
        TableWrite(
            TALLY_TABLE,
            create_small_dataframe(spark, [], TALLY_TABLE.schema),
            replacing=[0],
        )
    )
    assert store.parts(TALLY_TABLE) == [1, 2]


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_id in range(3):
        store.commit(
            TableWrite(
                TALLY_TABLE, create_small_dataframe(spark, [(1, 5)], TALLY_TABLE.schema)
            ),
            batch_id=batch_id,
        )
    store.compact(TALLY_TABLE, [0])
    assert len(store.current_folders(TALLY_TABLE)) == 1 and collect_multiset(
        store.read(TALLY_TABLE)
    ) == {(1, 5): 3}
    assert store.has_batch(2) and not store.has_batch(3)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_split_into_batches_preserves_all_rows(spark):
    offsets = [-(2**63), -1, 0, 0, 7, 2**63 - 1]
    batches = split_into_batches(
        create_small_dataframe(spark, [(offset,) for offset in offsets], "id bigint"),
        "id",
        3,
    )
    assert [
        row.id for batch_df in batches for row in batch_df.orderBy("id").collect()
    ] == offsets


def test_failed_strict_geometry_load_leaves_table_unchanged(spark, tmp_path):
    source = tmp_path / "lines"
    target = str(tmp_path / "table")
    source.write_text("1\t3,4,1,2\n2\t \n3\t1,2,3\n4\t1,2,3,x\n")
    for _ in range(2):
        geometry_load.RECTANGLES.run(spark, str(source), target)
    source.write_text("8\t0,0,1,1\n9\tbroken\n")
    with pytest.raises(geometry_load.MalformedInputError, match="line 9"):
        geometry_load.RECTANGLES.run(spark, str(source), target, strict=True)
    assert collect_multiset(spark.read.parquet(f"{target}/typed")) == {
        (1, "3,4,1,2", 1, 2, 3, 4): 1
    }
    assert sorted(
        collect_multiset(spark.read.parquet(f"{target}/quarantine")).elements()
    ) == [
        (2, " ", "missing"),
        (3, "1,2,3", "too_few_tokens"),
        (4, "1,2,3,x", "bad_number"),
    ]


def test_trip_load_is_idempotent(spark, tmp_path, stopped):
    first_df = make_trip_lines_df(
        spark, [(1, JANUARY_LINE), (1, JANUARY_LINE), (2, "a;b")]
    )
    second_df = make_trip_lines_df(
        spark,
        [
            (1, JANUARY_LINE),
            (2, "a;b"),
            (3, JANUARY_LINE),
            (4, FEBRUARY_LINE),
            (5, None),
        ],
    )
    store = Store(spark, str(tmp_path))
    stopped(trip_load.load_trip_lines, store, second_df)
    for batch_df in (first_df, second_df, first_df):
        trip_load.load_trip_lines(store, batch_df)
    loaded_rows = collect_multiset(
        store.read(trip_load.PICKUPS_TABLE), "line_id", "is_late"
    )
    assert sorted(loaded_rows.elements()) == [(1, True), (3, True), (4, False)]
    quarantined_rows = collect_multiset(store.read(trip_load.QUARANTINE_TABLE))
    assert quarantined_rows == {
        (2, "feed.csv", "a;b", "too_few_fields"): 1,
        (5, "feed.csv", None, "missing"): 1,
    }
    assert files.list_folder(spark, f"{tmp_path}/pickups") == [
        "month=201201",
        "month=201202",
    ]


def test_cube_counts_each_line_exactly_once_across_replays_and_failures(
    spark, tmp_path, stopped
):
    first_df = make_trip_lines_df(
        spark, [(1, JANUARY_LINE), (2, FEBRUARY_LINE), (2, FEBRUARY_LINE)]
    )
    second_df = make_trip_lines_df(
        spark, [(2, FEBRUARY_LINE), (3, JANUARY_LINE), (4, "broken")]
    )
    DailyCube(spark, str(tmp_path)).merge(first_df)
    stopped(DailyCube(spark, str(tmp_path)).merge, second_df)
    cube = DailyCube(spark, str(tmp_path))
    assert collect_multiset(cube.counts(), "n") == {(1,): 2}
    for batch_df in (second_df, second_df):
        cube.merge(batch_df)
    assert collect_multiset(cube.counts()) == {
        (date(2012, 1, 31), -7399, 4075, 2): 1,
        (date(2012, 2, 1), -7399, 4075, 1): 1,
    }


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)], ids=["repeated", "reversed"])
def test_points_and_counts_do_not_depend_on_batch_order(
    spark, tmp_path, stopped, order
):
    early_ts = datetime(2012, 1, 1)
    late_ts = datetime(2012, 1, 2)
    batches = [
        [
            (1, 1, late_ts, True, "0.5,0.5"),
            (2, 2, late_ts, False, "0.5,0.5"),
            (3, 7, early_ts, False, "5.5,5.5"),
            (4, 8, late_ts, True, None),
        ],
        [
            (5, 1, early_ts, False, "5.5,5.5"),
            (6, 2, late_ts, False, "5.5,5.5"),
            (7, 3, early_ts, False, "bad"),
            (8, 8, early_ts, False, "0,0"),
        ],
    ]
    batches = [
        create_small_dataframe(spark, rows, SCHEMAS["point_changes"])
        for rows in batches
    ]
    points_df = create_small_dataframe(
        spark,
        [(1, "0,0"), (2, "1,1"), (3, "6,6"), (4, "0,1"), (5, None)],
        SCHEMAS["points"],
    )
    PointTable(spark, str(tmp_path)).create(
        points_df, make_rectangles_df(spark, [(0, 0, 1, 1), (5, 5, 6, 6), (8, 8, 9, 9)])
    )

    stopped(PointTable(spark, str(tmp_path)).merge, batches[0])
    table = PointTable(spark, str(tmp_path))
    assert collect_multiset(table.points(), "point_id", "point") == collect_multiset(
        points_df
    )

    for index in order:
        table.merge(batches[index])
    assert sorted(collect_multiset(table.points()).elements()) == [
        (2, "5.5,5.5", late_ts),
        (3, "bad", early_ts),
        (4, "0,1", None),
        (5, None, None),
        (7, "5.5,5.5", early_ts),
    ]
    assert sorted(collect_multiset(table.rectangle_counts()).elements()) == [
        (0, 3, 1),
        (1, 1, 2),
        (2, 0, 0),
    ]
    with pytest.raises(FileExistsError):
        table.create(points_df)


def get_current_folders(store: Store, *tables: Table) -> set[str]:
    return {folder for table in tables for folder in store.current_folders(table)}


def count_stored_rows(paths: set[str]) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for path in paths
        for file in Path(path).glob("*.parquet")
    )


def test_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tilewise.sources.store.FOLDERS_PER_MERGE", 2)
    sums_table = Table(
        "sums",
        "key int, n bigint",
        condense=lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
    )
    store = Store(spark, str(tmp_path))
    folder_counts = []
    for batch_id in range(6):
        store.commit(
            TableWrite(
                sums_table, create_small_dataframe(spark, [(1, 5)], sums_table.schema)
            ),
            batch_id=batch_id,
        )
        folder_counts.append(len(store.current_folders(sums_table)))
    reopened_store = Store(spark, str(tmp_path))
    assert folder_counts == [1, 1, 2, 1, 2, 2] and collect_multiset(
        reopened_store.read(sums_table)
    ) == {(1, 20): 1, (1, 10): 1}
    assert reopened_store.has_batch(5) and not reopened_store.has_batch(6)


def test_key_range_filter_is_pushed_down_to_sorted_files(spark, tmp_path):
    table = Table("keys", "id bigint", sorted_by=("id",))
    store = Store(spark, str(tmp_path))
    store.commit(TableWrite(table, spark.range(10_000, 0, -1, numPartitions=1)))
    (file,) = Path(store.current_folders(table)[0]).glob("*.parquet")
    assert pq.ParquetFile(file).read()["id"].to_pylist() == list(range(1, 10_001))
    filtered_df = store.read(table).filter(
        build_key_range_filter(spark.range(9900, 10_000).union(spark.range(7, 8)), "id")
    )
    assert filtered_df.count() == 101 and "PushedFilters: [Or(" in get_physical_plan(
        filtered_df
    )


def test_single_change_appends_one_latest_record_and_two_count_deltas(spark, tmp_path):
    table = PointTable(spark, str(tmp_path))
    points_df = create_small_dataframe(
        spark, [(index, f"{index},0") for index in range(50)], SCHEMAS["points"]
    )
    table.create(
        points_df, make_rectangles_df(spark, [(x, 0, x, 9) for x in range(50)])
    )
    changes = [
        (index, index, datetime(2012, 1, 1), False, f"{(index + 1) % 50},1")
        for index in range(20)
    ]
    table.merge(create_small_dataframe(spark, changes, SCHEMAS["point_changes"]))
    tables = (
        point_table.INITIAL_POINTS_TABLE,
        point_table.LATEST_CHANGES_TABLE,
        point_table.COUNTS_TABLE,
        point_table.COUNT_DELTAS_TABLE,
    )
    folders_before = get_current_folders(table.store, *tables)
    for _ in range(2):
        table.merge(
            create_small_dataframe(
                spark,
                [(99, 5, datetime(2012, 1, 2), False, "40,2")],
                SCHEMAS["point_changes"],
            )
        )
    folders_after = get_current_folders(table.store, *tables)
    assert (
        folders_before < folders_after
        and count_stored_rows(folders_after - folders_before) == 3
    )
    changed_df = table.rectangle_counts().filter("points_after != 1")
    assert set(collect_multiset(changed_df, "rectangle_id", "points_after")) == {
        (0, 0),
        (20, 2),
        (6, 0),
        (40, 2),
    }


def test_late_change_appends_correction_without_rescanning_points(spark, tmp_path):
    points_df = make_points_df(spark, [(0.5, 0.5), (9.0, 9.0)])
    rectangles_df = make_rectangles_df(spark, [(0, 0, 1, 1), (5, 5, 6, 6)])

    def process_batch(initial_points_df, *changes) -> crossings.RectangleCrossings:
        job = crossings.RectangleCrossings(
            spark, str(tmp_path), initial_points_df, rectangles_df
        )
        job.store.commit(
            *job.update(
                job.prepare(
                    create_small_dataframe(spark, changes, SCHEMAS["point_changes"])
                )
            )
        )
        return job

    first_job = process_batch(
        points_df,
        (1, 0, datetime(2012, 1, 3), False, "5,5"),
        (2, 1, datetime(2012, 1, 3), False, "0,0"),
    )
    folders_before = get_current_folders(
        first_job.store, crossings.MOVES, crossings.CROSSINGS
    )
    job = process_batch(
        points_df.filter("assert_true(x < 0) IS NULL"),
        (3, 0, datetime(2012, 1, 2), True, None),
    )
    folders_after = get_current_folders(job.store, crossings.MOVES, crossings.CROSSINGS)
    assert (
        folders_before < folders_after
        and count_stored_rows(folders_after - folders_before) == 3
    )
    assert sorted(collect_multiset(job.result()).elements()) == [
        (1, 1, 0, "enter"),
        (2, 0, 1, "enter"),
        (3, 0, 0, "leave"),
    ]
