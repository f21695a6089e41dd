"""Interval overlap operators: overlap counts, concurrency per time slot, and interval joins.

Intervals are half-open, ``[start, end)``, so adjacent intervals do not overlap. Intervals with a null bound or with
``end <= start`` are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame

from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.ordering import with_running_aggregates
from tilewise.operators.tiles import assign_tile_levels
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics


def overlap_counts(intervals: DataFrame) -> DataFrame:
    """Add counts of other rows ``overlapping`` each interval and of rows ``under_way`` at its start, including itself.

    No pairs are materialized. The overlap count is the number of intervals that start before this one ends, minus
    those that have ended by its start. Both are running totals over the distinct timestamps, so cost is unaffected by
    interval length or by skew, such as a third of the intervals starting at once. Bounds may have any orderable type.
    """
    valid = checkpoint(intervals.filter("start < end"))
    events = valid.selectExpr(
        "stack(2, start, 1, 0, end, 0, 1) AS (instant, starts, ends)"
    )
    event_counts = aggregate(
        events.groupBy("instant"), "sum(starts) AS starts", "sum(ends) AS ends"
    )
    totals, metrics = checkpoint_with_metrics(
        with_running_aggregates(
            event_counts,
            [],
            ["instant"],
            started=("sum", "starts"),
            ended=("sum", "ends"),
        )
    )
    at_starts = totals.filter("starts > 0").selectExpr(
        "instant AS start", "started AS _started", "ended AS _ended"
    )
    at_ends = totals.filter("ends > 0").selectExpr(
        "instant AS end", "started - starts AS _started_before_end"
    )
    joined = balanced_join(
        balanced_join(valid, at_starts, ["start"], metrics.bytes),
        at_ends,
        ["end"],
        metrics.bytes,
    )
    return joined.selectExpr(
        "* EXCEPT (_started, _ended, _started_before_end)",
        "_started_before_end - _ended - 1 AS overlapping",
        "_started - _ended AS under_way",
    )


def slot_loads(intervals: DataFrame, slots: range, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, slot_start, peak, mean)``: the peak and time-weighted mean number of concurrent intervals.

    ``slots`` contains the start times of equal-length slots, and interval bounds are integers. Each ``by`` group has
    one row per slot that any of its intervals overlaps. Null grouping keys are treated as regular values.

    Intervals are not split at slot boundaries, so long intervals cost no more than short ones. Instead, the running
    total is also evaluated at each slot's start, and each later change is weighted by the time remaining in its slot.
    """
    if not slots or slots.step < 0:
        raise ValueError("there must be at least one slot, and they must run forwards")
    range_start, length, range_end = (
        f"({value}L)" for value in (slots.start, slots.step, slots[-1] + slots.step)
    )

    def floor_to_slot(timestamp: str) -> str:
        return f"{timestamp} - pmod({timestamp} - {range_start}, {length})"

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return aggregate(deltas.groupBy(*by, "_instant"), "sum(_change) AS _change")

    events = intervals.filter(
        f"start < end AND start < {range_end} AND end > {range_start}"
    ).selectExpr(
        *by,
        f"stack(2, greatest(start, {range_start}), 1L, least(end, {range_end}), -1L) AS (_instant, _change)",
    )
    deltas = checkpoint(sum_deltas(events))
    slot_starts = aggregate(
        deltas.groupBy(*by), "min(_instant) AS _first", "max(_instant) AS _last"
    ).selectExpr(
        *by, f"explode(sequence({floor_to_slot('_first')}, _last, {length}))", "0L"
    )
    totals = with_running_aggregates(
        sum_deltas(deltas.union(slot_starts)),
        by,
        ["_instant"],
        _load=("sum", "_change"),
    )
    time_remaining = f"(slot_start + {length} - _instant)"
    return aggregate(
        totals.selectExpr("*", f"{floor_to_slot('_instant')} AS slot_start").groupBy(
            *by, "slot_start"
        ),
        "max(_load) AS peak",
        f"sum(IF(_instant = slot_start, _load, _change) * {time_remaining}) / {length} AS mean",
    ).filter("peak > 0")


def interval_join(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join overlapping intervals that have integer bounds and equal ``by`` keys.

    All columns except ``by`` are prefixed with ``left_`` or ``right_``. Duplicate rows produce duplicate pairs.

    When two intervals overlap, exactly one starts within the other, provided tied starts are assigned to one side.
    Each interval is exploded into a few slots whose power-of-two size suits its length, and each start is looked up
    once per slot size in use. No pair is emitted twice, and long intervals need no more slots than short ones.

    In a self-join (the same DataFrame on both sides), each pair is found once and mirrored, and rows with a unique
    ``by`` key are paired with themselves without being exploded into slots.
    """
    if right is not left or not by:
        return _join_on_slots(left, right, by)
    valid = left.filter(
        " AND ".join(["start < end", *(f"{name} IS NOT NULL" for name in by)])
    )
    # Hash collisions are harmless: they only send a few extra rows through the join.
    hashed = checkpoint(valid).selectExpr("*", f"xxhash64({', '.join(by)}) AS _group")
    duplicate_keys, metrics = checkpoint_with_metrics(
        hashed.groupBy("_group").count().filter("count > 1").drop("count")
    )
    candidates = balanced_join(hashed, duplicate_keys, ["_group"], metrics.bytes).drop(
        "_group"
    )
    singletons = balanced_join(
        hashed, duplicate_keys, ["_group"], metrics.bytes, how="left_anti"
    )
    aliases = (
        f"`{name}` AS `{side}_{name}`"
        for side in ("left", "right")
        for name in left.columns
        if name not in by
    )
    return _join_on_slots(candidates, candidates, by).unionByName(
        singletons.selectExpr(*by, *aliases)
    )


def _join_on_slots(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    def assign_levels(df: DataFrame) -> DataFrame:
        level = "length(bin(coalesce(try_subtract(bigint(end), start), -1))) - 1"
        return assign_tile_levels(
            df.filter("start < end").selectExpr("*", f"{level} AS _wanted"),
            "_wanted",
            finer=True,
        )

    sides = {"left": assign_levels(left)}
    sides["right"] = sides["left"] if right is left else assign_levels(right)
    for name, side in sides.items():
        non_key_cols = set(side.columns) - {*by, "_level"}
        sides[name] = side.withColumnsRenamed(
            {column: f"{name}_{column}" for column in non_key_cols}
        )

    def join_starts_within(inner: str, outer: str, start_op: str) -> DataFrame:
        first, last = (
            f"shiftright(bigint({bound}), _level)"
            for bound in (f"{outer}_start", f"{outer}_end - 1")
        )
        slots = sides[outer].selectExpr(
            "*", f"explode(sequence({first}, {last})) AS _slot"
        )
        slots, metrics = checkpoint_with_metrics(slots, levels="collect_set(_level)")
        levels = ", ".join(map(str, metrics.levels or [0]))
        start_col = f"{inner}_start"
        starts = (
            sides[inner]
            .selectExpr("* EXCEPT (_level)", f"explode(array({levels})) AS _level")
            .selectExpr("*", f"shiftright(bigint({start_col}), _level) AS _slot")
        )
        condition = (
            f"{start_col} {start_op} {outer}_start AND {start_col} < {outer}_end"
        )
        return balanced_join(
            starts, slots, ["_level", "_slot", *by], metrics.bytes, condition
        ).drop("_level", "_slot")

    pairs = join_starts_within("left", "right", ">=")
    if right is not left:
        return pairs.unionByName(join_starts_within("right", "left", ">"))
    swaps = {
        f"{a}_{name}": f"{b}_{name}"
        for a, b in permutations(sides)
        for name in left.columns
        if name not in by
    }
    rows = pairs.selectExpr(
        "*",
        "explode(IF(left_start > right_start, array(false, true), array(false))) AS _mirrored",
    )
    return rows.selectExpr(
        *(
            f"IF(_mirrored, `{swaps.get(name, name)}`, `{name}`) `{name}`"
            for name in pairs.columns
        )
    )
