"""Tests for running aggregates, interval overlaps and the as-of join against brute-force implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.support import collect_multiset, get_physical_plan, count_shuffled_rows
from tilewise.operators.as_of import as_of_join
from tilewise.operators.intervals import interval_join, overlap_counts, slot_loads
from tilewise.operators.ordering import partition_by_range, with_running_aggregates
from tilewise.runtime import create_small_dataframe

INTERVALS_SCHEMA = "id bigint, lane int, start bigint, end bigint"
EVENTS_SCHEMA = "id bigint, place int, second bigint"


@pytest.fixture
def many_pieces(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def random_intervals(seed: int) -> list[tuple]:
    """Generate intervals with many shared endpoints, widely varying lengths and some invalid bounds."""
    rng = random.Random(seed)
    starts = [
        rng.choice([0, rng.randint(-60, 60), rng.randint(-60, 60)]) for _ in range(250)
    ]
    spans = [
        (start, start + rng.choice([-1, 0, 1, 2, 4, 7, 8, 9, 70, 10**9]))
        for start in starts
    ]
    spans += [(None, 5), (5, None), (-(2**63), 2**63 - 1), (2**63 - 2, 2**63 - 1)]
    return [
        (row_id, rng.choice([1, 1, 2, None]), *span)
        for row_id, span in enumerate(spans)
    ]


def filter_valid_intervals(intervals: list[tuple]) -> list[tuple]:
    return [row for row in intervals if None not in row[2:] and row[2] < row[3]]


def test_range_partitions_stay_balanced_with_duplicate_keys(spark, many_pieces):
    skewed_df = spark.range(40_000).selectExpr(
        "IF(id % 3 = 0, id % 50, 7) AS place", "IF(id % 2 = 0, id, 5) AS second"
    )
    partition_sizes = collect_multiset(
        partition_by_range(skewed_df, ["place"], ["second"]), "_piece"
    ).values()
    assert len(partition_sizes) == 40 and max(partition_sizes) < 2000


def test_running_aggregates_carry_across_partitions(spark, many_pieces):
    rng = random.Random(0)
    rows = [
        (rng.choice([None] * 9 + [index]), rng.choice([None, 1, 2, 2, 2]), index)
        for index in range(300)
    ]
    result_df = with_running_aggregates(
        create_small_dataframe(spark, rows, EVENTS_SCHEMA),
        ["place"],
        ["second"],
        n=("sum", "1"),
        top=("max", "id"),
    )
    expected = Counter()
    for row in rows:
        window_values = [
            value
            for value, place, second in rows
            if place == row[1] and second <= row[2]
        ]
        expected[
            *row, len(window_values), max(set(window_values) - {None}, default=None)
        ] += 1
    assert collect_multiset(result_df) == expected


def test_overlap_counts(spark, each_join):
    rows = random_intervals(1) + random_intervals(1)[:20]
    counts_df = overlap_counts(create_small_dataframe(spark, rows, INTERVALS_SCHEMA))
    assert collect_multiset(counts_df) == Counter(
        (
            *a,
            sum(a[2] < b[3] and b[2] < a[3] for b in filter_valid_intervals(rows)) - 1,
            sum(b[2] <= a[2] < b[3] for b in filter_valid_intervals(rows)),
        )
        for a in filter_valid_intervals(rows)
    )


def test_overlap_counts_does_not_materialize_pairs(spark):
    intervals_df = spark.range(300_000).selectExpr(
        "-id AS start", "1 + id % 2 * id AS end"
    )
    extremes = (
        overlap_counts(intervals_df)
        .selectExpr("min(overlapping)", "min(under_way)", "max(under_way)")
        .first()
    )
    assert extremes == (299_999, 1, 300_000)


@pytest.mark.parametrize(
    "by, slots", [([], range(-200, 300, 50)), (["lane"], range(-31, 90, 7))]
)
def test_slot_loads(spark, many_pieces, by, slots):
    rows = random_intervals(5) + [
        (0, 3, -24, -17),
        (0, 3, -17, -10),
        (0, 3, 30, 31),
        (0, 4, 500, 600),
    ]
    expected = {}
    for group_key in {row[1 : 1 + len(by)] for row in rows}:
        group_rows = [
            row
            for row in filter_valid_intervals(rows)
            if row[1 : 1 + len(by)] == group_key
        ]
        for slot_start in slots:
            loads = [
                sum(row[2] <= ts < row[3] for row in group_rows)
                for ts in range(slot_start, slot_start + slots.step)
            ]
            if any(loads):
                expected[
                    *group_key, slot_start, max(loads), sum(loads) / slots.step
                ] = 1
    assert (
        collect_multiset(
            slot_loads(create_small_dataframe(spark, rows, INTERVALS_SCHEMA), slots, by)
        )
        == expected
    )


@pytest.mark.parametrize(
    "by, strategy", [([], "no_broadcast"), (["lane"], "many_tasks")]
)
def test_interval_join(spark, request, by, strategy):
    request.getfixturevalue(strategy)
    left_rows = random_intervals(2)
    right_rows = random_intervals(3) + random_intervals(3)[:20]
    joined_df = interval_join(
        create_small_dataframe(spark, left_rows, INTERVALS_SCHEMA),
        create_small_dataframe(spark, right_rows, INTERVALS_SCHEMA),
        by,
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(joined_df))
    assert collect_multiset(joined_df, "left_id", "right_id") == Counter(
        (a[0], b[0])
        for a in filter_valid_intervals(left_rows)
        for b in filter_valid_intervals(right_rows)
        if a[2] < b[3]
        and b[2] < a[3]
        and (not by or (a[1] is not None and a[1] == b[1]))
    )


@pytest.mark.parametrize(
    "by, tolerance, strict, forward, skip_own_key",
    [
        (["place"], 6, True, False, True),
        (["place"], None, False, True, True),
        ([], 0, False, False, False),
    ],
)
def test_as_of_join(spark, many_pieces, by, tolerance, strict, forward, skip_own_key):
    rng = random.Random(4)

    def make_event(event_id: int) -> tuple:
        return (
            event_id,
            rng.choice([None, 1, 2, 2, 2, 2]),
            rng.choice([None, 20, 20, *range(0, 40, 3)]),
        )

    # Left rows far outnumber right rows and share their ids, so most partitions rely on carried-over candidates.
    left_rows = [make_event(rng.randrange(30)) for _ in range(1500)]
    right_rows = [make_event(event_id) for event_id in range(-2, 28)]

    def find_nearest_match(event_id, place, second):
        gaps = [
            (row[2] - second if forward else second - row[2], row)
            for row in right_rows
            if None not in (second, row[2])
            and (not by or (place is not None and place == row[1]))
            if not (skip_own_key and row[0] == event_id)
        ]
        candidates = [
            (gap, row)
            for gap, row in gaps
            if strict <= gap and (tolerance is None or gap <= tolerance)
        ]
        return min(candidates, default=(0, None))[1]

    input_dfs = (
        create_small_dataframe(spark, rows, EVENTS_SCHEMA)
        for rows in (left_rows, right_rows)
    )
    joined_df = as_of_join(
        *input_dfs, "second", "id", by, tolerance, strict, forward, skip_own_key
    )
    assert collect_multiset(joined_df) == Counter(
        (*row, find_nearest_match(*row)) for row in left_rows
    )


@pytest.mark.parametrize("by", [[], ["lane"]])
def test_self_join_shuffles_fewer_rows_and_returns_same_pairs(spark, no_broadcast, by):
    disjoint_intervals = [
        (index, index, 1000 + 9 * index, 1005 + 9 * index)
        for index in range(1000, 4000)
    ]
    intervals_df = create_small_dataframe(
        spark,
        random_intervals(2) + random_intervals(2)[:20] + disjoint_intervals,
        INTERVALS_SCHEMA,
    )
    self_join_df = interval_join(intervals_df, intervals_df, by)
    baseline_df = interval_join(intervals_df, intervals_df.select("*"), by)
    assert count_shuffled_rows(self_join_df) < (0.5 if by else 1) * count_shuffled_rows(
        baseline_df
    )
    assert self_join_df.dtypes == baseline_df.dtypes and collect_multiset(
        self_join_df
    ) == collect_multiset(baseline_df)
