"""Point-in-rectangle, overlap and similarity queries on a large rectangle table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions.geometry import (
    BOUNDS,
    POINT,
    Box,
    area,
    contains,
    double,
    finite,
    intersection,
    intersects,
)
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.box_tree import COORDINATE_UNIT, BoxTree
from tilewise.operators.chains import LinkRule, assign_connected_groups
from tilewise.operators.counting import is_crowded
from tilewise.operators.range_join import TiledRectangles
from tilewise.operators.tiles import Extent, explode_tiles, join_on_tiles, tile_key
from tilewise.runtime import aggregate, checkpoint, measure_bytes

# Rectangles are indexed as 4D points. Every rectangle under a tree node lies within the node's
# outer box and contains its inner box, if that is non-empty.
_CORNER_AXES = dict.fromkeys(BOUNDS, COORDINATE_UNIT)
_OUTER = Box("_low_min_x", "_low_min_y", "_high_max_x", "_high_max_y")
_INNER_BOX = Box("_high_min_x", "_high_min_y", "_low_max_x", "_low_max_y")


def find_smallest_containing_rectangle(
    points: DataFrame, rectangles: DataFrame
) -> DataFrame:
    """Return each point's smallest containing rectangle as ``(point_id, rectangle_id, covering)``.

    ``covering`` is the number of rectangles that contain the point. Ties on area are broken by lowest id.
    An unmatched point has a null ``rectangle_id`` and ``covering`` 0.
    """
    points = points.select("point_id", *POINT)
    boxes = checkpoint(
        aggregate(
            rectangles.groupBy(*BOUNDS),
            "count(*) AS copies",
            "min(rectangle_id) AS first_id",
        )
    )
    sort_key = f"struct({area(BOUNDS)} AS area, first_id) AS best"
    tiled = TiledRectangles(boxes)
    if is_crowded(tiled):
        tree = BoxTree(
            tiled.rectangles.selectExpr(*BOUNDS, "copies", sort_key),
            _CORNER_AXES,
            {"copies": "sum(copies)", "best": "min(best)"},
        )
        matches = tree.cover(
            points, contains(_OUTER, POINT), contains(_INNER_BOX, POINT)
        )
    else:
        matches = tiled.join(points).selectExpr("*", sort_key)
    all_points = matches.select("point_id", "copies", "best").unionByName(
        points.selectExpr("point_id", "0L AS copies"), allowMissingColumns=True
    )
    return aggregate(
        all_points.groupBy("point_id"),
        "min(best).first_id AS rectangle_id",
        "sum(copies) AS covering",
    )


def find_rectangle_overlaps(rectangles: DataFrame) -> DataFrame:
    """Return ``(left_id, right_id, shared_area)`` for each overlapping or touching pair, lower id first."""
    pairs = TiledRectangles(
        rectangles.select("rectangle_id", *BOUNDS)
    ).intersecting_pairs("rectangle_id")
    return pairs.selectExpr(
        "least(left_rectangle_id, right_rectangle_id) AS left_id",
        "greatest(left_rectangle_id, right_rectangle_id) AS right_id",
        f"{area(intersection(Box.columns('left_'), Box.columns('right_')))} AS shared_area",
    )


def group_similar_rectangles(rectangles: DataFrame, min_iou: float = 0.8) -> DataFrame:
    """Group near-duplicate rectangles and return ``(rectangle_id, group_id, group_size)``.

    Two rectangles are linked if their bounds are equal or their intersection over union (IoU) is at least
    ``min_iou``. Each group is a connected component, identified by its lowest rectangle id.
    """
    if not 0 < min_iou <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, got {min_iou}")
    rectangles = rectangles.filter(is_finite(*BOUNDS)).select("rectangle_id", *BOUNDS)
    boxes = checkpoint(
        aggregate(
            rectangles.groupBy(*BOUNDS),
            "min(rectangle_id) AS node",
            "count(*) AS weight",
        )
    )
    rule = LinkRule(
        find=lambda left, right: _find_similar_pairs(left, right, min_iou),
        bucket=[
            f"coalesce(rint(8 * {bound}_{axis} / pow(2, {_size_class(axis)})), {bound}_{axis})"
            for bound in ("min", "max")
            for axis in POINT
        ],
        axes=_CORNER_AXES,
        may_link=_may_be_similar(BOUNDS, _OUTER, _INNER_BOX, min_iou),
    )
    groups = assign_connected_groups(boxes, rule).select(
        *BOUNDS, "group_id", "group_size"
    )
    return left_join_lookup(rectangles, groups, BOUNDS).drop(*BOUNDS)


def _may_be_similar(box: Box, outer: Box, inner: Box, min_iou: float) -> str:
    """Build a predicate for whether a rectangle between ``inner`` and ``outer`` can reach ``min_iou`` with ``box``.

    The predicate is exact when ``inner`` equals ``outer``.
    """
    max_overlap = area(intersection(box, outer))
    min_area = f"IF({inner.min_x} < {inner.max_x} AND {inner.min_y} < {inner.max_y}, {area(inner)}, 0D)"
    min_union = f"({area(box)} + {min_area} - {max_overlap})"
    return (
        f"{intersects(box, outer)} AND {max_overlap} > 0"
        f" AND ({min_union} <= 0 OR try_divide({max_overlap}, {min_union}) >= {double(min_iou)})"
    )


def _size_class(axis: str, factor: float = 1.0) -> str:
    """Return SQL for the binary exponent of the side length times ``factor``, or null if the length is 0."""
    return f"floor(log2(least((max_{axis} - min_{axis}) * {double(factor)}, 1e300D)))"


def _find_similar_pairs(left: DataFrame, right: DataFrame, min_iou: float) -> DataFrame:
    """Return the edges ``(a, b)`` between similar rectangles in ``left`` and ``right``.

    On each axis, similar rectangles have a side length ratio of at least ``min_iou`` and nearly the same
    lower bound. Joining on both avoids comparing a large rectangle with the many small ones it contains.
    """
    ratio = min_iou * (1 - 1e-6)
    sides = [f"pow(2, _size_{axis})" for axis in POINT]
    layer = "(256 * (_size_x & 255) + (_size_y & 255))"
    left, right = (
        df.filter(f"{area(BOUNDS)} > 0").select("node", *BOUNDS) for df in (left, right)
    )
    extents = []
    for axis, side in zip(POINT, sides):
        size_classes = (
            f"sequence({_size_class(axis, ratio)}, {_size_class(axis, 1 / ratio)})"
        )
        left = left.selectExpr("*", f"explode({size_classes}) AS _size_{axis}")
        max_offset = (
            f"least((max_{axis} - min_{axis}) * {double(1 / ratio - 1)}, 1e300D)"
        )
        extents.append(
            Extent(
                finite(f"min_{axis} - {max_offset}"),
                finite(f"min_{axis} + {max_offset}"),
                side,
            )
        )
    right_box = Box.columns("other_")
    keyed_right = right.selectExpr(
        "*", *(f"{_size_class(axis)} AS _size_{axis}" for axis in POINT)
    ).selectExpr(
        "node AS b",
        *(f"{name} AS other_{name}" for name in BOUNDS),
        f"{tile_key(BOUNDS[:2], sides, layer)} AS _tile",
    )
    join_condition = _may_be_similar(BOUNDS, right_box, right_box, min_iou)
    pairs = join_on_tiles(
        explode_tiles(left, extents, layer),
        keyed_right,
        measure_bytes(keyed_right),
        join_condition,
    )
    return pairs.selectExpr("node AS a", "b")
