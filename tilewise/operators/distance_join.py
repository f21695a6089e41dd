"""Proximity joins on planar, great-circle or spatiotemporal distance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tilewise.functions import geometry
from tilewise.functions.geometry import (
    EARTH_RADIUS_KM,
    POINT,
    Point,
    double,
    finite,
    is_valid_lon_lat,
    pad_radius,
    unit_vector,
)
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import JoinType, prefix_conflicting_columns
from tilewise.operators.tiles import (
    MIN_TILE_EXPONENT,
    Extent,
    replication_budget_bytes,
    explode_tiles,
    join_on_tiles,
    tile_key,
)
from tilewise.runtime import measure_bytes

LEFT = Point.columns("left_")
RIGHT = Point.columns("right_")

# If tiles as small as the search radius exceed the replication budget, size them for this mean replication factor.
_MEAN_COPIES = 4


class Axis(NamedTuple):
    """A join dimension: the left and right coordinates, and their maximum difference in a matching pair."""

    left: str
    right: str
    reach: float


def proximity_join(
    left: DataFrame,
    right: DataFrame,
    axes: Sequence[Axis],
    condition: str,
    how: JoinType = "inner",
    right_bytes: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join on an SQL ``condition``, which must only match rows within ``reach`` on every axis.

    Each right row is replicated to every tile in range, so pass the smaller table as ``right``.
    Its size is measured unless ``right_bytes`` is given. ``by`` lists additional equi-join keys.
    """
    right = right.filter(is_finite(*(axis.right for axis in axes)))
    if right_bytes is None:
        right_bytes = measure_bytes(right)
    dimensions = len(axes)
    if right_bytes * 3**dimensions <= replication_budget_bytes(right.sparkSession):
        tile_scale, max_replication = 1, 3**dimensions
    else:
        tile_scale = 2 / (_MEAN_COPIES ** (1 / dimensions) - 1)
        max_replication = 2**dimensions
    extents = []
    for axis in axes:
        radius = pad_radius(double(max(axis.reach, 0.0)))
        side = f"greatest({radius} * {double(tile_scale)}, pow(2, {MIN_TILE_EXPONENT}))"
        extents.append(
            Extent(
                finite(f"{axis.right} - {radius}"),
                finite(f"{axis.right} + {radius}"),
                side,
            )
        )
    join_key = tile_key(
        [axis.left for axis in axes], [extent.side for extent in extents]
    )
    left = left.selectExpr("*", f"{join_key} AS _tile")
    return join_on_tiles(
        left,
        explode_tiles(right, extents),
        right_bytes * max_replication,
        condition,
        how,
        by,
    )


def planar_axes(left: Point, right: Point, distance: float) -> list[Axis]:
    return [Axis(left.x, right.x, distance), Axis(left.y, right.y, distance)]


def within_distance(a: Point, b: Point, distance: float) -> str:
    return f"{geometry.distance(a, b)} <= {double(distance)}"


def distance_join(left: DataFrame, right: DataFrame, distance: float) -> DataFrame:
    """Return every ordered pair of points at most ``distance`` apart, with a ``distance`` column.

    Duplicate rows produce duplicate pairs, and in a self-join each row also matches itself. Columns present
    on both sides, such as ``x`` and ``y``, are prefixed with ``left_`` and ``right_``.
    """
    left, right = prefix_conflicting_columns(left, right, "left_", "right_")
    pairs = proximity_join(
        left,
        right,
        planar_axes(LEFT, RIGHT, distance),
        within_distance(LEFT, RIGHT, distance),
    )
    return pairs.selectExpr("*", f"{geometry.distance(LEFT, RIGHT)} AS distance")


def points_without_neighbor(
    points: DataFrame, sites: DataFrame, distance: float
) -> DataFrame:
    """Return the points with no site within ``distance``. The anti join stops at each point's first match."""
    distinct_sites = sites.selectExpr("x AS _site_x", "y AS _site_y").distinct()
    site = Point.columns("_site_")
    return proximity_join(
        points,
        distinct_sites,
        planar_axes(POINT, site, distance),
        within_distance(POINT, site, distance),
        "left_anti",
    )


def great_circle_join(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """Return all valid (longitude, latitude) point pairs within ``km``, with their great-circle distance as ``km``.

    The join uses chord distance between unit vectors, so the poles and the antimeridian need no
    special handling. Columns are prefixed as in :func:`distance_join`.
    """
    components = ("_u", "_v", "_w")
    vector_exprs = [
        f"{expr} AS {name}" for expr, name in zip(unit_vector(POINT), components)
    ]
    left, right = prefix_conflicting_columns(
        left.filter(is_valid_lon_lat(POINT)).selectExpr("*", *vector_exprs),
        right.filter(is_valid_lon_lat(POINT)).selectExpr("*", *vector_exprs),
        "left_",
        "right_",
    )
    max_chord = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-12
    chord = (
        "sqrt("
        + " + ".join(f"pow(left_{name} - right_{name}, 2)" for name in components)
        + ")"
    )
    axes = [Axis(f"left_{name}", f"right_{name}", max_chord) for name in components]
    condition = " AND ".join(
        f"abs({axis.left} - {axis.right}) <= {double(axis.reach)}" for axis in axes
    )
    pairs = proximity_join(left, right, axes, condition)
    vector_cols = ", ".join(f"{axis.left}, {axis.right}" for axis in axes)
    arc_km = f"{double(2 * EARTH_RADIUS_KM)} * asin(least({chord} / 2, 1D))"
    return pairs.selectExpr(f"* EXCEPT ({vector_cols})", f"{arc_km} AS km").filter(
        f"km <= {double(km)}"
    )
