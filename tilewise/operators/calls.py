"""Evaluate a batch of range and distance queries with a single join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions import text
from tilewise.functions.geometry import BOUNDS, Box
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.counting import CENTER, count_in_clipped_circles
from tilewise.operators.prepare import with_bounds, with_point
from tilewise.runtime import checkpoint

_REGION = (*BOUNDS, *CENTER, "radius")

_STATUS = """
    CASE WHEN arity IS NULL THEN 'unknown_name'
         WHEN params IS NULL OR size(params) != arity THEN 'wrong_arity'
         WHEN IF(arity = 1, min_x IS NULL, center_x IS NULL OR radius IS NULL) THEN 'bad_parameter'
         ELSE 'ok' END
"""
_ARITY = r"""
    CASE WHEN query_name RLIKE r'(?i)\Arangequery\z' THEN 1
         WHEN query_name RLIKE r'(?i)\Adistancequery\z' THEN 2 END
"""


def evaluate_calls(calls: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``(call_id, status, n)`` for each call ``(call_id, query_name, params)``.

    A ``rangequery`` takes a rectangle and a ``distancequery`` takes a point and a distance, all as strings.
    ``status`` is ``unknown_name``, ``wrong_arity``, ``bad_parameter`` or ``ok``. The point count ``n`` is
    null unless the status is ``ok``. Duplicate queries are evaluated only once.
    """
    with_arity = calls.selectExpr(
        "*", f"{_ARITY} AS arity", f"{text.number('get(params, 1)')} AS radius"
    )
    parsed = with_point(
        with_bounds(with_arity, "get(params, 0)"), "get(params, 0)", "center_"
    )
    with_status = checkpoint(
        parsed.selectExpr("call_id", "arity", *_REGION, f"{_STATUS} AS status")
    )

    valid_calls = with_status.filter("status = 'ok'").selectExpr(
        "call_id",
        "status",
        *(
            f"IF(arity = 1, {name}, {bound}) AS {name}"
            for name, bound in zip(BOUNDS, Box.around(CENTER, "radius"))
        ),
        *CENTER,
        "IF(arity = 1, double('inf'), radius) AS radius",
    )
    counts = count_in_clipped_circles(points, valid_calls.select(*_REGION).distinct())
    results = left_join_lookup(valid_calls, counts, _REGION).selectExpr(
        "call_id", "status", "coalesce(n, 0) AS n"
    )
    return results.unionByName(
        with_status.filter("status != 'ok'").select("call_id", "status"),
        allowMissingColumns=True,
    )
