"""Test bag differences against ``exceptAll``, comparing both results and shuffle volume."""

from __future__ import annotations

import pytest

from tests.support import collect_multiset, count_shuffled_rows
from tilewise.jobs.snapshots import Snapshot
from tilewise.operators.differences import bag_difference
from tilewise.plans.loads import merge_point_changes
from tilewise.runtime import checkpoint, create_small_dataframe
from tilewise.sources.tables import read_table


def reference_symmetric_diff(old_df, new_df):
    removed_df = old_df.exceptAll(new_df).selectExpr("*", "'removed' AS side")
    return removed_df.union(new_df.exceptAll(old_df).selectExpr("*", "'added'"))


def test_handles_duplicates_nulls_and_near_identical_rows(spark, each_join):
    common = [
        (key, "a", "b", ["c"]) for key in (None, -(2**63), 2**63 - 1, *range(-50, 50))
    ]
    old = [
        *common,
        *common[:9],
        (1000, None, "a", []),
        (2000, "", "", []),
        (3000, "a", "a", [None, "c"]),
        *common[20:22] * 2,
    ]
    new = [
        *common,
        *common[5:12],
        (1000, "a", None, []),
        (2000, None, "", []),
        (3000, "a", "a", ["c", None]),
    ]
    old, new = (
        create_small_dataframe(
            spark, rows, "id long, a string, `b.c` string, d array<string>"
        )
        for rows in (old, new)
    )
    actual_df = bag_difference(old, new, "id", range_bits=2)
    expected_df = reference_symmetric_diff(old, new)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_handles_heavily_duplicated_row_on_one_side(spark):
    old_df, new_df = (spark.range(size).selectExpr("7 AS id") for size in (200_000, 3))
    assert collect_multiset(
        bag_difference(old_df, new_df, "id").groupBy("id", "side").count()
    ) == {(7, "removed", 199_997): 1}


def test_point_diff_shuffles_fewer_rows_than_except_all(spark, medium_tables):
    old_df = read_table(spark, medium_tables, "points")
    new_df = checkpoint(merge_point_changes(spark, medium_tables).drop("changed_at"))
    actual_df = bag_difference(old_df, new_df, "point_id")
    expected_df = reference_symmetric_diff(old_df, new_df)
    assert collect_multiset(actual_df) == collect_multiset(expected_df) != {}
    assert 0 < count_shuffled_rows(actual_df) <= count_shuffled_rows(expected_df) / 2


def test_snapshot_diff_shuffles_only_changed_key_ranges(spark, tmp_path):
    original_df = spark.range(200_000).selectExpr("id", "string(id) AS text")
    updated_df = original_df.filter("id != 17").selectExpr(
        "id", "IF(id = 150000, NULL, text) AS text"
    )
    old = Snapshot.write(original_df, f"{tmp_path}/old", "id")
    new = Snapshot.write(updated_df, f"{tmp_path}/new[1]", "id")
    diff_df = Snapshot(spark, f"{tmp_path}/old").changes_to(new)
    assert set(collect_multiset(diff_df)) == {
        (17, "17", "removed"),
        (150000, "150000", "removed"),
        (150000, None, "added"),
    }
    assert count_shuffled_rows(diff_df) <= 4 * 256
    assert old.changes_to(old).isEmpty() and old.rows().columns == original_df.columns
    with pytest.raises(ValueError, match="layouts"):
        old.changes_to(
            Snapshot.write(
                original_df.limit(1), f"{tmp_path}/other", "id", range_bits=3
            )
        )
