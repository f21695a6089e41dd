"""Overlay two polygon tables to compute pairwise intersection areas and apportion values by area.

By Green's theorem, an area is a sum over its boundary edges, and the boundary of an intersection consists of each
polygon's edges inside the other. Every vertex inside the other polygon therefore contributes a term, as does every
edge crossing (Franklin et al., 1994). Both come from tiled joins, and terms are pre-aggregated in each task. The
intersection geometry is never built, and no task needs both polygons in full.

Polygons use the format of :mod:`tilewise.operators.polygons`. They may be concave and have holes, islands and multiple
parts, in any order and orientation. Rings may touch, but must not cross themselves or the polygon's other rings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tilewise.functions.geometry import (
    POINT,
    Point,
    Segment,
    distance,
    is_left_when_nudged,
    turn,
)
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.intervals import interval_join
from tilewise.operators.polygons import polygon_edges, polygon_join, ring_area
from tilewise.operators.segments import ENDS, SEGMENT, segment_join
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics

# A sum below this fraction of its terms' total magnitude is rounding error, e.g. where two polygons only touch.
_ROUNDING_TOLERANCE = 1e-14

# Terms are triangles from the minimum corner of the bounding boxes' intersection, so they stay small at any location.
_APEX = Point(*(f"greatest(left_shape.{axis}, right_shape.{axis})" for axis in POINT))


def polygon_overlay(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return each overlapping pair's keys, prefixed ``left_`` and ``right_``, and its intersection ``area``.

    ``left_share`` and ``right_share`` give that area as a fraction of each polygon's area. Pairs that only touch and
    zero-area polygons produce no rows. Keys must be unique in each table, and other columns are ignored.
    """
    left_df = _orient_and_measure(left.select(left_key, "rings"))
    right_df = (
        left_df
        if right is left and right_key == left_key
        else _orient_and_measure(right.select(right_key, "rings"))
    )
    pairs = _shared_areas(left_df, right_df)
    for side, key, polygons in (
        ("left", left_key, left_df),
        ("right", right_key, right_df),
    ):
        lookup = polygons.select("_shape.number", key, "_area").toDF(
            f"_{side}", f"{side}_{key}", f"_{side}_area"
        )
        pairs = left_join_lookup(pairs, lookup, [f"_{side}"])
    shares = (
        f"least(_shared / _{side}_area, 1D) AS {side}_share"
        for side in ("left", "right")
    )
    return pairs.selectExpr(
        f"left_{left_key}", f"right_{right_key}", "_shared AS area", *shares
    )


def apportion(
    sources: DataFrame, targets: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Return ``(key, area, covered, *values)`` for each target by area-weighted interpolation of source totals.

    Each source's ``values`` are assumed to be uniformly distributed over it, so totals are preserved when the targets
    tile the sources. ``covered`` sums the target's intersection areas with all sources. Null values count as 0, and
    targets that overlap no source get 0.
    """
    sources = _orient_and_measure(sources.select(*values, "rings"))
    targets = _orient_and_measure(targets.select(key, "rings"))
    densities = sources.selectExpr(
        "_shape.number AS _left",
        *(f"try_divide({name}, _area) {name}" for name in values),
    )
    totals = aggregate(
        left_join_lookup(_shared_areas(sources, targets), densities, ["_left"]).groupBy(
            "_right"
        ),
        "sum(_shared) AS covered",
        *(f"sum(_shared * {name}) AS {name}" for name in values),
    )
    target_areas = targets.selectExpr("_shape.number AS _right", key, "_area AS area")
    return (
        target_areas.join(totals.hint("merge"), "_right", "left")
        .drop("_right")
        .fillna(0, ["covered", *values])
    )


def polygon_measures(polygons: DataFrame, key: str) -> DataFrame:
    """Return ``(key, area, perimeter, x, y)`` for each polygon, where ``(x, y)`` is the centroid.

    The perimeter includes holes. Zero-area polygons have a null centroid, and polygons without vertices are omitted.
    """
    measured = _orient_and_measure(polygons.select(key, "rings")).selectExpr(
        f"struct({key}, _shape, _area) AS own", "rings"
    )
    apex = Point.columns("own._shape.")
    triangle = f"double({turn(SEGMENT, apex)})"
    moments = (
        f"sum({triangle} * ({a} + {b} - 2 * {origin})) AS {axis}"
        for axis, a, b, origin in zip(POINT, *SEGMENT, apex)
    )
    sums = aggregate(
        polygon_edges(measured, "own").groupBy("own"),
        f"sum({distance(*SEGMENT)}) AS perimeter",
        *moments,
    )
    centroid = (
        f"{origin} + try_divide({axis}, 6 * own._area) AS {axis}"
        for axis, origin in zip(POINT, apex)
    )
    return sums.selectExpr(f"own.{key}", "own._area AS area", "perimeter", *centroid)


def _orient_and_measure(polygons: DataFrame) -> DataFrame:
    """Orient all ``rings`` with the interior on the left. Add ``_area`` and ``_shape`` (an ID and minimum x, y)."""
    counterclockwise = f"transform(rings, ring -> IF({ring_area('ring')} < 0, reverse(ring), ring)) AS rings"
    with_ids, metrics = checkpoint_with_metrics(
        polygons.selectExpr(
            "* EXCEPT (rings)",
            counterclockwise,
            "monotonically_increasing_id() AS _number",
        ),
        compound="count_if(size(rings) > 1)",
    )
    if metrics.compound:
        with_holes = with_ids.join(
            _find_holes(with_ids.filter("size(rings) > 1")).hint("merge"),
            "_number",
            "left",
        )
        oriented_rings = "transform(rings, (ring, i) -> IF(array_contains(_holes, i), reverse(ring), ring)) AS rings"
        with_ids = with_holes.selectExpr("* EXCEPT (rings, _holes)", oriented_rings)
    min_xy = ", ".join(
        f"bigint(array_min(flatten(rings).{axis})) AS {axis}" for axis in POINT
    )
    area = f"coalesce(aggregate(rings, 0D, (so_far, ring) -> so_far + {ring_area('ring')}), 0D) AS _area"
    return checkpoint(
        with_ids.selectExpr(
            "* EXCEPT (_number)", f"struct(_number AS number, {min_xy}) _shape", area
        )
    )


def _find_holes(polygons: DataFrame) -> DataFrame:
    """Return ``(_number, _holes)``: the indices of a polygon's rings that lie inside an odd number of its other rings.

    Rings must be counterclockwise, so a ring's interior is just above any of its eastward edges. A ray is cast
    downward from there through the larger rings.
    """
    rings = polygons.selectExpr(
        "_number", "posexplode(rings) AS (place, ring)"
    ).selectExpr(
        f"struct(_number, {ring_area('ring')} AS area, place) AS own",
        "array(ring) AS rings",
    )
    edges = polygon_edges(rings, "own").filter("own.area > 0")
    probes = aggregate(
        edges.filter("x1 < x2").groupBy("own"),
        f"min(struct({', '.join(ENDS)})) AS edge",
    )
    eastward = "inline(array(IF(x1 < x2, struct(x1, y1, x2, y2), struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2))))"
    pairs = interval_join(
        probes.selectExpr(
            "own._number", "own", "edge.*", "edge.x1 AS start", "edge.x1 + 1 AS end"
        ),
        edges.selectExpr("own._number", "own", eastward).selectExpr(
            "*", "x1 AS start", "x2 AS end"
        ),
        by=["_number"],
    )
    start_side, end_side = (
        turn(Segment.columns("right_"), endpoint)
        for endpoint in Segment.columns("left_")
    )
    crossings = pairs.filter(
        f"right_own > left_own AND ({start_side} > 0 OR {start_side} = 0 AND {end_side} >= 0)"
    )
    holes = (
        crossings.groupBy("left_own")
        .count()
        .filter("count % 2 = 1")
        .select("left_own.*")
    )
    return aggregate(holes.groupBy("_number"), "collect_list(place) AS _holes")


def _shared_areas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(_left, _right, _shared)``: the polygon IDs and intersection area of each overlapping pair.

    The left polygons are symbolically perturbed, so boundaries meet only at proper crossings. Perturbing the right
    polygons in the opposite direction is equivalent to negating all coordinates, which preserves areas.
    """
    left = left.selectExpr("_shape AS shape", "rings")
    right = right.selectExpr("_shape AS shape", "rings")
    terms = (
        _corner_terms(left, right, "left_shape", "right_shape")
        .union(
            _corner_terms(
                _negate_coordinates(right),
                _negate_coordinates(left),
                "right_shape",
                "left_shape",
                sign="-",
            )
        )
        .union(_crossing_terms(left, right))
    )
    sums = aggregate(
        terms.groupBy("_left", "_right"),
        "sum(term) / 2 AS _shared",
        "sum(size) AS size",
    )
    return checkpoint(
        sums.filter(f"_shared > {_ROUNDING_TOLERANCE} * size").drop("size")
    )


def _corner_terms(
    inner: DataFrame, outer: DataFrame, inner_name: str, outer_name: str, sign: str = ""
) -> DataFrame:
    """Return the full area term of each edge starting inside the other polygon. Crossing terms subtract any excess."""
    vertices = polygon_edges(inner.toDF(inner_name, "rings"), inner_name).selectExpr(
        "*", "x1 AS x", "y1 AS y"
    )
    contained = polygon_join(
        vertices, outer.toDF(outer_name, "rings"), outer_name, closed=False
    )
    triangle = (
        f"double({turn(SEGMENT, Point(*(f'({sign}{coord})' for coord in _APEX)))})"
    )
    return contained.selectExpr(
        "left_shape.number AS _left",
        "right_shape.number AS _right",
        f"{triangle} AS term",
        f"abs({triangle}) AS size",
    )


def _crossing_terms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return an area term per edge crossing: add the entering edge's remainder and subtract the exiting edge's."""
    left_edge = Segment.columns("left_")
    right_edge = Segment.columns("right_")
    fields = []
    for name, edge, other_edge, reverse in (
        ("one", left_edge, right_edge, False),
        ("other", right_edge, left_edge, True),
    ):
        start_side, end_side = (
            f"double({turn(other_edge, endpoint)})" for endpoint in edge
        )
        fields += [
            f"{is_left_when_nudged(other_edge, edge.a, reverse)} AS {name}_was_in",
            f"{is_left_when_nudged(other_edge, edge.b, reverse)} AS {name}_is_in",
            f"try_divide({end_side}, {end_side} - {start_side}) AS {name}_rest",
            f"double({turn(edge, _APEX)}) AS {name}_triangle",
        ]
    # The generator blocks predicate pushdown into the join, which would make its generated method too large to compile.
    edge_pairs = segment_join(
        polygon_edges(left, "shape"), polygon_edges(right, "shape")
    ).selectExpr(
        "left_shape.number AS _left",
        "right_shape.number AS _right",
        f"inline(array(struct({', '.join(fields)})))",
    )
    return edge_pairs.filter(
        "one_was_in != one_is_in AND other_was_in != other_is_in"
    ).selectExpr(
        "_left",
        "_right",
        "IF(one_is_in, 1, -1) * (one_rest * one_triangle - other_rest * other_triangle) AS term",
        "abs(one_rest * one_triangle) + abs(other_rest * other_triangle) AS size",
    )


def _negate_coordinates(polygons: DataFrame) -> DataFrame:
    return polygons.selectExpr(
        "shape",
        "transform(rings, ring -> transform(ring, at -> struct(-at.x x, -at.y y)))",
    )
