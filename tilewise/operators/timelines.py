"""Sweep-line set operations on time intervals: union, difference and intersection.

Intervals are defined as in :mod:`tilewise.operators.intervals`. Each becomes a +1 event at its start and a -1 event at
its end, and events are aggregated map-side before any shuffle. Running totals then identify the covered ranges.
Intervals are never joined pairwise, and a skewed key, even with a third of all rows, is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tilewise.operators.ordering import with_running_aggregates
from tilewise.runtime import aggregate


def merge_intervals(intervals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping intervals within each ``by`` group and return ``(*by, start, end)``.

    Adjacent intervals are also merged. Nulls in ``by`` are treated as regular key values, the bounds may have any
    orderable type, and other columns are ignored.
    """
    return _find_maximal_intervals(
        _to_sweep_events(intervals, by, 1, 0), by, "{left} > 0"
    )


def subtract_intervals(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ranges covered by ``left`` but not ``right`` per ``by`` group, merged as in :func:`merge_intervals`."""
    return _find_maximal_intervals(
        _to_sweep_events(left, by, 1, 0).union(_to_sweep_events(right, by, 0, 1)),
        by,
        "{left} > 0 AND {right} = 0",
    )


def intersect_intervals(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ranges covered by both inputs per ``by`` group, merged as in :func:`merge_intervals`."""
    return _find_maximal_intervals(
        _to_sweep_events(left, by, 1, 0).union(_to_sweep_events(right, by, 0, 1)),
        by,
        "{left} > 0 AND {right} > 0",
    )


def _to_sweep_events(
    intervals: DataFrame, by: Sequence[str], left_step: int, right_step: int
) -> DataFrame:
    return intervals.filter("start < end").selectExpr(
        *by,
        f"stack(2, start, {left_step}, {right_step}, end, {-left_step}, {-right_step}) AS (_instant, _left_step, _right_step)",
    )


def _find_maximal_intervals(
    events: DataFrame, by: Sequence[str], predicate: str
) -> DataFrame:
    """Return the maximal intervals satisfying ``predicate``, an SQL template over each side's active interval count."""
    deltas = aggregate(
        events.groupBy(*by, "_instant"),
        "sum(_left_step) _left_step",
        "sum(_right_step) _right_step",
    )
    active_counts = with_running_aggregates(
        deltas.filter("_left_step != 0 OR _right_step != 0"),
        by,
        ["_instant"],
        _left=("sum", "_left_step"),
        _right=("sum", "_right_step"),
    )
    before = predicate.format(left="_left - _left_step", right="_right - _right_step")
    after = predicate.format(left="_left", right="_right")
    boundaries = active_counts.filter(f"({before}) != ({after})").selectExpr(
        *by, "_instant AS end", f"{after} AS _opens"
    )
    paired = with_running_aggregates(
        boundaries, by, ["end"], start=("max", "IF(_opens, end, NULL)")
    )
    return paired.filter("NOT _opens").select(*by, "start", "end")
