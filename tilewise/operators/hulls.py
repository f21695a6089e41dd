"""Convex hulls for groups of any size, exact on the integer coordinates of :mod:`tilewise.operators.polygons`.

A group's hull is the hull of its partial hulls. Each task reduces its points to hull vertices before the shuffle,
so even a skewed group with a third of all rows shuffles only a few dozen points per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions.geometry import POINT, double
from tilewise.operators.clipping import polygon_traffic
from tilewise.operators.grid import Area
from tilewise.operators.overlay import apportion, polygon_overlay
from tilewise.operators.polygons import (
    COORDINATE_LIMIT,
    UNITS_PER_DEGREE,
    intersecting_polygons,
    polygon_join,
    ring_area,
    ring_to_wkt,
    snap,
)
from tilewise.operators.range_join import range_join
from tilewise.operators.segments import ENDS
from tilewise.operators.zones import deduplicate_zones
from tilewise.runtime import aggregate, checkpoint, register_pickle_by_value

# Approximate number of points a task buffers in memory at a time.
POINTS_PER_CHUNK = 1_000_000

_WEIGHTED = ("group", "x", "y", "n")

register_pickle_by_value(__name__)


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n, corners)``: the point count and convex hull for each value of the integer ``key``.

    Vertices are ordered counterclockwise from the lowest x, then y. Points interior to an edge are excluded, so
    collinear points yield two vertices and identical points yield one. Rows containing nulls are dropped.
    """
    rows = (
        points.selectExpr(f"bigint({key})", "bigint(x)", "bigint(y)", "1L")
        .toDF(*_WEIGHTED)
        .dropna()
    )
    candidates = rows.mapInArrow(
        partial(_compute_partial_hulls, chunk_points=POINTS_PER_CHUNK), rows.schema
    )
    hulls = candidates.groupBy("group").applyInArrow(
        _merge_hulls, "group long, n long, x array<long>, y array<long>"
    )
    return hulls.selectExpr(f"group AS {key}", "n", "arrays_zip(x, y) AS corners")


def zone_pickup_hulls(
    pickups: DataFrame, dropoffs: DataFrame, zones: DataFrame, city: Area = Area()
) -> DataFrame:
    """Return ``(rectangle, pickups, outline, area, dropoffs)`` for each zone with a pickup in the city.

    A zone's rectangle includes water and parks; the hull of its pickups represents the actual service area.
    ``outline`` is in millionths of a degree and ``area`` in square degrees. ``dropoffs`` counts the city's
    drop-offs inside the hull or on its boundary.
    """
    hulls = _zone_hulls(pickups, zones, city)
    matches = polygon_join(
        snap(dropoffs.filter(city.holds(POINT)).select(*POINT)), hulls, "zone"
    )
    return hulls.join(
        aggregate(matches.groupBy("zone"), "count(*) AS dropoffs"), "zone", "left"
    ).selectExpr(
        "rectangle",
        "n AS pickups",
        f"{ring_to_wkt('corners')} AS outline",
        f"{ring_area('corners')} / {double(UNITS_PER_DEGREE**2)} AS area",
        "coalesce(dropoffs, 0) AS dropoffs",
    )


def zone_hull_overlaps(
    pickups: DataFrame, zones: DataFrame, city: Area = Area()
) -> DataFrame:
    """Return ``(zone_a, zone_b, kind)`` for each pair of zones whose :func:`zone_pickup_hulls` hulls intersect.

    Each pair is in lexicographic order. Hulls are compared because rectangles often overlap where there are no pickups.
    ``kind`` is ``border`` if the boundaries cross or touch, and ``nested`` if one hull lies strictly inside the other.
    """
    hulls = _zone_hulls(pickups, zones, city).select("rectangle", "rings")
    return intersecting_polygons(hulls, "rectangle").toDF("zone_a", "zone_b", "kind")


def zone_hull_mileage(
    pickups: DataFrame, routes: DataFrame, zones: DataFrame, city: Area = Area()
) -> DataFrame:
    """Return traffic statistics ``(rectangle, rides, passing, length)`` for each :func:`zone_pickup_hulls` hull.

    ``routes`` are segments ``(x1, y1, x2, y2)`` in degrees. ``rides`` counts the routes with a portion in the hull,
    ``passing`` counts the subset that start and end outside it, and ``length`` is the total clipped length in degrees.
    """
    hulls = _zone_hulls(pickups, zones, city)
    return hulls.join(
        polygon_traffic(snap(routes, axes=ENDS), hulls, "zone"), "zone"
    ).selectExpr(
        "rectangle",
        "segments AS rides",
        "passing",
        f"length / {double(UNITS_PER_DEGREE)} AS length",
    )


def zone_hull_shared_areas(
    pickups: DataFrame, zones: DataFrame, city: Area = Area()
) -> DataFrame:
    """Return ``(zone_a, zone_b, area, share_a, share_b)`` for each pair of zones whose hulls overlap.

    Each pair is in lexicographic order. ``area`` is the intersection area in square degrees, and each share is its
    fraction of that zone's :func:`zone_pickup_hulls` hull. If both shares are high, the zones serve the same streets
    even when their rectangles differ.
    """
    hulls = _zone_hulls(pickups, zones, city)
    pairs = polygon_overlay(hulls, hulls, "rectangle", "rectangle").filter(
        "left_rectangle < right_rectangle"
    )
    return pairs.selectExpr(
        "left_rectangle AS zone_a",
        "right_rectangle AS zone_b",
        f"area / {double(UNITS_PER_DEGREE**2)} AS area",
        "left_share AS share_a",
        "right_share AS share_b",
    )


def zone_hotspot_coverage(
    pickups: DataFrame, hotspots: DataFrame, zones: DataFrame, city: Area = Area()
) -> DataFrame:
    """Return ``(rectangle, area, hot_area, hot_pickups)`` for each :func:`zone_pickup_hulls` hull.

    ``hotspots`` are disjoint polygons with a ``points`` count. ``hot_area`` is the hull area they cover, and
    ``hot_pickups`` is the hull's share of their points, assuming a uniform distribution within each hotspot.
    Areas are in square degrees.
    """
    coverage = apportion(
        hotspots, _zone_hulls(pickups, zones, city), "rectangle", ["points"]
    )
    scale = double(UNITS_PER_DEGREE**2)
    return coverage.selectExpr(
        "rectangle",
        f"area / {scale} area",
        f"covered / {scale} hot_area",
        "points hot_pickups",
    )


def _zone_hulls(pickups: DataFrame, zones: DataFrame, city: Area) -> DataFrame:
    """Return ``(zone, n, corners, rectangle, rings)``, where ``zone`` is a surrogate key for the rectangle string."""
    keyed_zones = checkpoint(
        deduplicate_zones(zones).selectExpr(
            "*", "monotonically_increasing_id() AS zone"
        )
    )
    zone_pickups = range_join(
        pickups.filter(city.holds(POINT)).select(*POINT),
        keyed_zones.drop("rectangle", "listings"),
    )
    hulls = convex_hulls(snap(zone_pickups), "zone").join(
        keyed_zones.select("zone", "rectangle"), "zone"
    )
    return checkpoint(hulls.selectExpr("*", "array(corners) AS rings"))


def _compute_partial_hulls(
    batches: Iterator[pa.RecordBatch], chunk_points: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's points to hull vertices, carrying them into the next chunk if they fill under half of it."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(np.array(batch.columns))
        buffer_size += len(batch)
        if buffer_size >= chunk_points:
            buffer = [_compute_hull_vertices(np.hstack(buffer))]
            buffer_size = buffer[0].shape[1]
            if 2 * buffer_size >= chunk_points:
                yield pa.record_batch(list(buffer.pop()), names=_WEIGHTED)
                buffer_size = 0
    if buffer_size:
        yield pa.record_batch(
            list(_compute_hull_vertices(np.hstack(buffer))), names=_WEIGHTED
        )


def _merge_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hull = np.empty((len(_WEIGHTED), 0), np.int64)
    for batch in batches:
        hull = _compute_hull_vertices(np.hstack([hull, np.array(batch.columns)]))
    group, x, y, n = hull
    yield pa.record_batch({"group": group[:1], "n": n[:1], "x": [x], "y": [y]})


def _compute_hull_vertices(points: np.ndarray) -> np.ndarray:
    """Return each group's ordered hull vertices from ``_WEIGHTED`` columns, with its total weight on the first."""
    points = points[:, np.lexsort(points[2::-1])]
    if np.abs(points[1:3]).max() >= COORDINATE_LIMIT:
        raise ValueError(f"coordinates must be below {COORDINATE_LIMIT} in size")
    totals = np.add.reduceat(
        points[3], np.flatnonzero(_differs_from_previous(points[:1]))
    )
    points = points[:, _differs_from_previous(points[:3])]
    is_first = _differs_from_previous(points[:1])
    points[3] = 0
    points[3, is_first] = totals

    is_endpoint = is_first | np.roll(is_first, -1)
    lower, upper = (
        _quickhull_chain(points[1], sign * points[2], is_endpoint) for sign in (-1, 1)
    )
    vertex_indices = np.append(lower, upper[~is_endpoint[upper]][::-1])
    return points[
        :, vertex_indices[np.argsort(points[0, vertex_indices], kind="stable")]
    ]


def _differs_from_previous(columns: np.ndarray) -> np.ndarray:
    return np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))


def _quickhull_chain(
    x: np.ndarray, y: np.ndarray, is_endpoint: np.ndarray
) -> np.ndarray:
    """Return the row indices of each group's upper hull, using Quickhull vectorized across all groups.

    Each iteration drops the points that are not above their edge and splits every edge at its first farthest point.
    """
    rows = np.arange(len(x))
    is_vertex = is_endpoint.copy()
    while not is_vertex.all():
        edges = np.cumsum(is_vertex) - 1
        a = rows[is_vertex][edges]
        b = np.roll(rows[is_vertex], -1)[edges]
        heights = (x[b] - x[a]) * (y[rows] - y[a]) - (y[b] - y[a]) * (x[rows] - x[a])
        is_above = heights > 0
        highest = np.flatnonzero(
            is_above
            & (
                heights
                == np.maximum.reduceat(heights, np.flatnonzero(is_vertex))[edges]
            )
        )
        is_vertex[highest[np.diff(edges[highest], prepend=-1) > 0]] = True
        rows = rows[is_vertex | is_above]
        is_vertex = is_vertex[is_vertex | is_above]
    return rows
