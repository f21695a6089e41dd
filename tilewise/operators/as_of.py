"""As-of join: match each row to the nearest earlier or later row of another table.

Both tables are unioned and sorted, so a row's match is the last candidate before it. The sorted rows are split into
equal range partitions regardless of key boundaries, so skewed keys are split like any other. The last candidates of
earlier partitions are carried forward into each partition. The join needs one shuffle and only forms matching pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tilewise.operators.ordering import partition_by_range, top_rows
from tilewise.runtime import parallel_tasks

_ORDER = ("_time", "_side", "_tie")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    key: str,
    by: Sequence[str] = (),
    tolerance: float | None = None,
    strict: bool = False,
    forward: bool = False,
    skip_own_key: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each row of ``left`` with the latest preceding row of ``right``, or null if none.

    ``on`` is a numeric column in both tables, such as a time in seconds. A match has equal ``by`` values and is at
    most ``tolerance`` away. ``strict`` excludes equal ``on`` values, and ``forward`` matches the earliest following
    row instead. Ties are broken by the lowest ``key``, an integer column that is unique in ``right``.
    ``skip_own_key`` excludes matches with the row's own ``key``. Rows with a null in ``on`` or ``by`` never match.
    """
    time_sql = f"{'-' if forward else ''}{on} AS _time"
    left_rows = left.selectExpr(
        *by, time_sql, f"{0 if strict else 2} AS _side", "struct(*) AS _asker"
    )
    candidates = right.dropna(subset=[on, *by]).selectExpr(
        *by, time_sql, "1 AS _side", f"~{key} AS _tie", "struct(*) AS _candidate"
    )
    rows = partition_by_range(
        left_rows.unionByName(candidates, allowMissingColumns=True), by, _ORDER
    )
    partitioned = rows.unionByName(_carry_forward_candidates(rows)).repartitionById(
        parallel_tasks(left.sparkSession), "_piece"
    )

    preceding_window = (
        f"OVER (PARTITION BY _piece, _key ORDER BY {', '.join(_ORDER)}, _row"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    merged = partitioned.selectExpr(
        "*", f"last(_candidate, true) {preceding_window} AS _best"
    )
    if skip_own_key:
        second_best_sql = (
            f"last(IF(_candidate IS NULL, NULL, _best), true) {preceding_window}"
        )
        merged = merged.withColumn(
            "_best", expr(f"IF(_best.{key} = _asker.{key}, {second_best_sql}, _best)")
        )
    within_tolerance = (
        "true" if tolerance is None else f"abs(_asker.{on} - _best.{on}) <= {tolerance}"
    )
    return merged.filter("_side != 1").selectExpr(
        "_asker.*", f"IF({within_tolerance}, _best, NULL) AS match"
    )


def _carry_forward_candidates(rows: DataFrame) -> DataFrame:
    """Copy each partition's last two candidates to later partitions of their key, until superseded by two others."""
    order_cols = [*_ORDER, "_row"]
    candidates_first = [expr("_candidate IS NULL"), *map(desc, order_cols)]
    boundary_rows = top_rows(
        rows.filter("_goes_on"), 2, candidates_first, by=["_piece"]
    )
    candidates = boundary_rows.selectExpr(
        "*", "max(_piece) OVER (PARTITION BY _key) + 1 AS _last"
    ).filter("_candidate IS NOT NULL")
    superseded_at_sql = (
        f"lead(_piece, 2) OVER (PARTITION BY _key ORDER BY {', '.join(order_cols)})"
    )
    carry_ranges = candidates.selectExpr(
        "*", f"coalesce({superseded_at_sql}, _last) AS _until"
    )
    return carry_ranges.withColumn(
        "_piece", expr("explode(sequence(_piece + 1, _until))")
    ).select(*rows.columns)
