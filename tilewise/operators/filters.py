"""Spatial queries on a point table against a single rectangle or location. None of them shuffles the points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions import geometry
from tilewise.functions.geometry import POINT, Box, Point, contains, double
from tilewise.functions.text import is_finite
from tilewise.operators.ordering import top_rows

Corners = tuple[float, float, float, float]
Location = tuple[float, float]


def range_query(points: DataFrame, rectangle: Corners) -> DataFrame:
    """Return the points in or on the rectangle ``(x1, y1, x2, y2)``, whose corners may be in any order."""
    return points.filter(contains(Box.between(*rectangle), POINT))


def distance_query(points: DataFrame, center: Location, distance: float) -> DataFrame:
    """Return the points at most ``distance`` from ``center``, with a ``distance`` column added.

    The redundant bounding-box filter can be pushed down to the Parquet scan for data skipping.
    """
    origin = Point.at(*center)
    radius = double(distance)
    in_bbox = points.filter(contains(Box.around(origin, radius), POINT))
    return in_bbox.selectExpr(
        "*", f"{geometry.distance(POINT, origin)} AS distance"
    ).filter(f"distance <= {radius}")


def nearest_points(
    points: DataFrame, center: Location, k: int, key: str = "point_id"
) -> DataFrame:
    """Return the ``k`` points nearest to ``center``, with ``position`` and ``distance``, breaking ties by ``key``."""
    with_distance = points.filter(is_finite(*POINT)).selectExpr(
        "*", f"{geometry.distance(POINT, Point.at(*center))} AS distance"
    )
    return top_rows(with_distance, k, ["distance", key])


def count_matches(matches: DataFrame) -> DataFrame:
    """Return the row count as a single row ``(n)``. To count a join without materializing it, see ``counting``."""
    return matches.selectExpr("count(*) AS n")
