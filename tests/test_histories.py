"""Test interval set operations and temporal joins against a brute-force evaluation at every timestamp."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from tests.support import collect_multiset, make_points_df, make_rectangles_df
from tilewise.operators.histories import encounters, point_history, vacancies
from tilewise.operators.tiles import assign_tile_levels
from tilewise.operators.timelines import (
    intersect_intervals,
    merge_intervals,
    subtract_intervals,
)
from tilewise.runtime import create_small_dataframe
from tilewise.sources.tables import SCHEMAS

START, END = 5, 60


def spells(instants: set[tuple]) -> Counter:
    """Merge consecutive ``(*key, instant)`` tuples into half-open ``(*key, start, end)`` intervals."""
    intervals = Counter()
    for *key, start in instants:
        if (*key, start - 1) not in instants:
            end = start
            while (*key, end) in instants:
                end += 1
            intervals[*key, start, end] += 1
    return intervals


def make_random_history(spark):
    """Return a point history and the expected snapshot at each timestamp.

    The synthetic change log includes timestamp ties, duplicates, deletes and malformed coordinates.
    """
    rng = random.Random(0)
    initial_points = [
        (float(rng.randint(-3, 3)), float(rng.randint(-3, 3))) for _ in range(10)
    ]
    change_log = []
    for change_id in range(150):
        text = rng.choice(
            [f"{rng.randint(-3, 3)},{rng.randint(-3, 3)}"] * 8 + [None, "broken"]
        )
        change_log.append(
            (
                change_id,
                rng.choice([0, rng.randint(3, 14)]),
                rng.randint(0, 70),
                rng.random() < 0.1,
                text,
            )
        )
    snapshots = {}
    for ts in range(START, END):
        positions = dict(enumerate(initial_points))
        for _, point_id, changed_at, deleted, text in sorted(
            change_log, key=lambda change: change[2]
        ):
            if changed_at <= ts:
                positions[point_id] = (
                    None
                    if deleted or text in (None, "broken")
                    else tuple(map(float, text.split(",")))
                )
        snapshots[ts] = {
            point_id: position for point_id, position in positions.items() if position
        }
    rows = [
        (*row[:2], datetime(1970, 1, 1) + timedelta(microseconds=row[2]), *row[3:])
        for row in change_log + change_log[::5]
    ]
    changes_df = create_small_dataframe(spark, rows[::-1], SCHEMAS["point_changes"])
    return (
        point_history(changes_df, START, END, make_points_df(spark, initial_points)),
        snapshots,
    )


def test_interval_union_difference_and_intersection(spark):
    rng = random.Random(1)
    interval_dfs = []
    covered = []
    for keys in ([None, 1, 1, 1, 2], [None, 1, 1, 3]):
        starts = [(rng.choice(keys), rng.randint(-300, 300)) for _ in range(200)]
        rows = [
            (key, start, start + rng.choice([-1, 0, 1, 2, 3, 20]))
            for key, start in starts
        ]
        covered.append(
            {(key, ts) for key, start, end in rows for ts in range(start, end)}
        )
        rows += [*rows[:9], (1, None, 4), (1, 4, None)]
        interval_dfs.append(
            create_small_dataframe(spark, rows, "lane int, start int, end int")
        )
    assert collect_multiset(merge_intervals(interval_dfs[0], ["lane"])) == spells(
        covered[0]
    )
    assert collect_multiset(merge_intervals(interval_dfs[0])) == spells(
        {(ts,) for _, ts in covered[0]}
    )
    assert collect_multiset(subtract_intervals(*interval_dfs, ["lane"])) == spells(
        covered[0] - covered[1]
    )
    assert collect_multiset(intersect_intervals(*interval_dfs, ["lane"])) == spells(
        covered[0] & covered[1]
    )


def test_history_matches_snapshot_at_every_timestamp(spark):
    history_df, snapshots = make_random_history(spark)
    actual = Counter(
        (ts, row.point_id, row.x, row.y)
        for row in history_df.collect()
        for ts in range(row.start, row.end)
    )
    assert actual == Counter(
        (ts, point_id, *position)
        for ts, snapshot in snapshots.items()
        for point_id, position in snapshot.items()
    )


def test_encounters_match_distance_join_at_every_timestamp(spark, each_join):
    history_df, snapshots = make_random_history(spark)
    nearby_pairs = {
        (a, b, ts)
        for ts, snapshot in snapshots.items()
        for a, b in combinations(sorted(snapshot), 2)
        if math.dist(snapshot[a], snapshot[b]) <= 2
    }
    assert nearby_pairs and collect_multiset(encounters(history_df, 2)) == spells(
        nearby_pairs
    )


def test_vacancies_match_empty_rectangles_at_every_timestamp(spark, each_join):
    history_df, snapshots = make_random_history(spark)
    boxes = [(x, y, x + 1, y + 1) for x in range(-3, 3) for y in range(-3, 3)]
    boxes += [(0, 0, 1, 1), (-0.0, 0, 0, 0), (-9, -9, 9, 9), (50, 50, 51, 51)]
    vacant_instants = {
        (rectangle_id, ts)
        for ts, snapshot in snapshots.items()
        for rectangle_id, (min_x, min_y, max_x, max_y) in enumerate(boxes)
        if not any(
            min_x <= x <= max_x and min_y <= y <= max_y for x, y in snapshot.values()
        )
    }
    vacancies_df = vacancies(history_df, make_rectangles_df(spark, boxes), START, END)
    assert collect_multiset(vacancies_df, "rectangle_id", "start", "end") == spells(
        vacant_instants
    )


def test_short_intervals_get_fine_buckets_when_mixed_with_long_intervals(spark):
    lengths_df = (
        spark.range(300)
        .selectExpr("IF(id < 100, id % 50, 40) AS bits")
        .selectExpr("bits", "bits AS wanted")
    )
    levels = assign_tile_levels(lengths_df, "wanted", finer=True).collect()
    assert all(max(bits - 2, 0) <= level <= bits + 5 for bits, level in levels)
    assert len({level for _, level in levels}) <= 10
