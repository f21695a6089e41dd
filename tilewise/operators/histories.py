"""Temporal range and distance joins on moving points described by a change log.

The log is converted to a history with one row per point location and validity interval. Joining histories is
equivalent to joining snapshots at every timestamp. Times are wall-clock microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions.geometry import BOUNDS, POINT, Box, double
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.distance_join import LEFT, RIGHT, within_distance
from tilewise.operators.dwells import as_moves
from tilewise.operators.intervals import interval_join
from tilewise.operators.ordering import with_previous
from tilewise.operators.range_join import range_join
from tilewise.operators.tiles import MIN_TILE_EXPONENT, Extent, explode_tiles, tile_key
from tilewise.operators.timelines import merge_intervals, subtract_intervals
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics


def point_history(
    changes: DataFrame, start: int, end: int, initial: DataFrame | None = None
) -> DataFrame:
    """Build the location history ``(point_id, x, y, start, end)`` of each point over ``[start, end)``.

    Changes ``(change_id, point_id, changed_at, deleted, point)`` are applied by time, then id, regardless of late or
    duplicate delivery. A deletion or an unparseable point leaves a gap. Before its first change, a point takes its
    location from ``initial``, a table of ``(point_id, x, y)`` with unique ids, and otherwise has no location.
    """
    moves = as_moves(changes).filter(f"micros < {end}L")
    if initial is not None:
        moves = moves.unionByName(
            initial.select("point_id", *POINT), allowMissingColumns=True
        )
    # Negate the timestamps so that the previous row is the next move, which closes the interval.
    latest_moves = aggregate(
        moves.selectExpr("*", f"-greatest(micros, {start}L) AS _age").groupBy(
            "point_id", "_age"
        ),
        "max(struct(micros, change_id, x, y)) AS _move",
    )
    spans = with_previous(latest_moves, "point_id", ["_age"], "struct(_age)").filter(
        "_move.x IS NOT NULL"
    )
    return spans.selectExpr(
        "point_id",
        "_move.x",
        "_move.y",
        "-_age start",
        f"coalesce(-previous._age, {end}L) AS end",
    )


def encounters(history: DataFrame, distance: float) -> DataFrame:
    """Return ``(left_id, right_id, start, end)`` for each maximal interval with two points within ``distance``.

    ``left_id`` is the lower id. An interval continues across moves as long as the points stay in range. Only rows that
    share a tile and a time slot are compared, so a frequently moving point is not compared with its entire history.
    """
    history = checkpoint(
        history.select("point_id", *POINT, "start", "end").filter(is_finite(*POINT))
    )
    tile_size = double(max(4 * distance, 2.0**MIN_TILE_EXPONENT))
    bbox = Box.around(POINT, double(max(distance, 0)))
    tiled = history.selectExpr(
        "*", f"{tile_key(POINT, [tile_size, tile_size])} AS _tile"
    )
    replicated = explode_tiles(
        history, [Extent(low, high, tile_size) for low, high in zip(bbox[:2], bbox[2:])]
    )
    pairs = interval_join(tiled, replicated, by=["_tile"])
    matches = pairs.filter(
        f"left_point_id < right_point_id AND {within_distance(LEFT, RIGHT, distance)}"
    ).selectExpr(
        "left_point_id AS left_id",
        "right_point_id AS right_id",
        "greatest(left_start, right_start) AS start",
        "least(left_end, right_end) AS end",
    )
    return merge_intervals(matches, by=["left_id", "right_id"])


def vacancies(
    history: DataFrame, rectangles: DataFrame, start: int, end: int
) -> DataFrame:
    """Return each rectangle's columns with the ``start`` and ``end`` of every interval in which it has no points.

    Intervals lie within ``[start, end)``, and rectangles that are never empty are omitted. Before the join, intervals
    at the same location are merged and rectangles are deduplicated, so duplicates add no join cost.
    """
    rectangles = checkpoint(rectangles.drop("start", "end"))
    boxes = checkpoint(rectangles.select(*BOUNDS).distinct())
    occupied = range_join(checkpoint(merge_intervals(history, by=POINT)), boxes)
    full_period = boxes.selectExpr("*", f"{start}L AS start", f"{end}L AS end")
    vacant, metrics = checkpoint_with_metrics(
        subtract_intervals(full_period, occupied, by=BOUNDS)
    )
    return balanced_join(rectangles, vacant, BOUNDS, metrics.bytes)
