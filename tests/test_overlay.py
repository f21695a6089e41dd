"""Test polygon overlay areas against a sweep-line reference that uses exact rational arithmetic."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.test_clipping import TILING
from tests.test_polygons import make_polygons_df
from tilewise.operators.outlines import hot_areas
from tilewise.operators.overlay import apportion, polygon_measures, polygon_overlay
from tilewise.operators.polygons import prepare_polygons
from tilewise.plans import inputs, zones
from tilewise.plans.demand import BLOCK_RASTER


def box(min_x: int, min_y: int, max_x: int, max_y: int) -> list[tuple[int, int]]:
    return [(min_x, min_y), (max_x, min_y), (max_x, max_y), (min_x, max_y)]


EDGE_CASE_POLYGONS = [
    [
        box(4, 4, 6, 6),
        box(0, 0, 12, 12)[::-1],
        box(2, 2, 9, 9),
    ],  # An island in a hole, listed first.
    [box(0, 0, 9, 9), [(0, 0), (5, 2), (2, 5)]],  # A hole that touches a vertex.
    [box(0, 0, 4, 3), box(0, 0, 9, 9)],  # A hole along two edges.
    [box(0, 0, 6, 4), box(0, 4, 6, 7), box(8, 8, 11, 11)],  # Parts that share an edge.
    [box(1, 1, 5, 5), box(1, 1, 5, 5)],  # A hole that covers the entire polygon.
    [
        [(0, 0), (4, 0), (4, 0), (8, 0), (8, 8), (4, 2), (0, 8)]
    ],  # Duplicate and collinear vertices.
    [[(1, 1), (9, 9)]],
    [[(4, 4)]],
    [],
]


def random_star_polygon(rng: np.random.Generator) -> list[list[tuple[int, int]]]:
    directions = np.array(
        [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]
    )
    vertices = rng.integers(0, 12, 2) + directions * rng.integers(1, 6, (8, 1))
    return [vertices[:: rng.choice([1, -1])].tolist()]


def sweep_line_intersection_area(rings_a: list[list], rings_b: list[list]) -> Fraction:
    """Return the exact intersection area of two polygons by summing vertical strips.

    The overlap height is linear between consecutive vertices or edge crossings, so the midpoint rule is exact.
    """
    edges = [
        (*min(a, b), *max(a, b), side)
        for side, rings in enumerate((rings_a, rings_b))
        for ring in rings
        for a, b in zip(ring, [*ring[1:], *ring[:1]])
        if a[0] != b[0]
    ]
    event_xs = {edge[x_index] for edge in edges for x_index in (0, 2)}
    for (ax, ay, bx, by, side_ab), (cx, cy, dx, dy, side_cd) in combinations(edges, 2):
        if side_ab != side_cd and (
            cross_product := (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
        ):
            x = ax + (bx - ax) * Fraction(
                (cx - ax) * (dy - cy) - (cy - ay) * (dx - cx), cross_product
            )
            if max(ax, cx) < x < min(bx, dx):
                event_xs.add(x)
    area = Fraction(0)
    for left_x, right_x in pairwise(sorted(event_xs)):
        x, is_inside = Fraction(left_x + right_x, 2), [False, False]
        crossings = sorted(
            (ay + (by - ay) * (x - ax) / (bx - ax), side)
            for ax, ay, bx, by, side in edges
            if ax < x < bx
        )
        for (lower_y, side), (upper_y, _) in pairwise(crossings):
            is_inside[side] = not is_inside[side]
            area += all(is_inside) * (upper_y - lower_y) * (right_x - left_x)
    return area


def intersection_area_sq_degrees(rings_a: list[list], rings_b: list[list]) -> float:
    a = np.concatenate(rings_a)
    b = np.concatenate(rings_b)
    bboxes_disjoint = (a.min(axis=0) >= b.max(axis=0)).any() or (
        b.min(axis=0) >= a.max(axis=0)
    ).any()
    return (
        0.0
        if bboxes_disjoint
        else float(sweep_line_intersection_area(rings_a, rings_b) / 10**12)
    )


@pytest.fixture(scope="module")
def zone_outlines(spark, small_tables) -> dict[str, list[list]]:
    return {
        hull.rectangle: [
            [tuple(map(int, vertex.split())) for vertex in hull.outline.split(",")]
        ]
        for hull in zones.zone_pickup_hulls(spark, small_tables).collect()
    }


def test_overlay_handles_concave_holed_and_touching_polygons_far_from_origin(
    spark, each_join
):
    rng = np.random.default_rng(0)
    shapes = [
        *TILING,
        *EDGE_CASE_POLYGONS,
        *(random_star_polygon(rng) for _ in range(14)),
    ]
    translated = [
        [[(x - 10**9, y + 10**9) for x, y in ring] for ring in rings]
        for rings in shapes
    ]
    polygons = make_polygons_df(spark, translated)
    areas = [sweep_line_intersection_area(rings, rings) for rings in shapes]
    assert sorted(
        map(tuple, polygon_overlay(polygons, polygons, "shape", "shape").collect())
    ) == [
        pytest.approx(
            (
                a,
                b,
                float(overlap),
                float(overlap / areas[a]),
                float(overlap / areas[b]),
            ),
            rel=1e-11,
        )
        for a, b in product(range(len(shapes)), repeat=2)
        if (overlap := sweep_line_intersection_area(shapes[a], shapes[b]))
    ]


def test_apportion_to_tiling_preserves_totals(spark):
    sources = make_polygons_df(
        spark, [[box(0, 0, 10, 10)], [box(9, 0, 12, 1)], [[(4, 4)]]]
    )
    sources = sources.selectExpr(
        "rings", "array(200, 7, 5)[shape] AS people", "IF(shape = 1, 3D, NULL) AS cabs"
    )
    targets = make_polygons_df(spark, [*TILING, [box(50, 50, 52, 52)], []])
    assert sorted(
        map(tuple, apportion(sources, targets, "shape", ["people", "cabs"]).collect())
    ) == [
        pytest.approx(row)
        for row in [
            (0, 94, 48, 96, 0),
            (1, 16, 16, 32, 0),
            (2, 16, 16, 32, 0),
            (3, 70, 23, 47, 3),
        ]
        + [(4, 4, 0, 0, 0), (5, 0, 0, 0, 0)]
    ]


def test_polygon_measures_match_hand_computed_values(spark):
    shapes = [
        [box(1, 1, 3, 3), box(0, 0, 8, 4)[::-1]],
        [[(0, 0), (3, 0), (0, 3)]],
        [[(0, 0), (3, 4)]],
        [],
    ]
    assert sorted(
        map(tuple, polygon_measures(make_polygons_df(spark, shapes), "shape").collect())
    ) == [
        pytest.approx((0, 28, 32, (32 * 4 - 4 * 2) / 28, 2)),
        pytest.approx((1, 4.5, 6 + math.sqrt(18), 1, 1)),
        (2, 0, 10, None, None),
    ]


def test_zone_hull_shared_areas_match_reference(spark, small_tables, zone_outlines):
    actual = {
        (row.zone_a, row.zone_b): row.area
        for row in zones.zone_hull_shared_areas(spark, small_tables).collect()
    }
    pairs = combinations(sorted(zone_outlines), 2)
    expected = {
        (a, b): area
        for a, b in pairs
        if (area := intersection_area_sq_degrees(zone_outlines[a], zone_outlines[b]))
    }
    assert expected and actual == pytest.approx(expected, rel=1e-9, abs=1e-18)


def test_zone_hotspot_coverage_matches_reference(spark, small_tables, zone_outlines):
    hotspots = prepare_polygons(
        hot_areas(inputs.pickups(spark, small_tables), BLOCK_RASTER)
    ).collect()
    actual = zones.zone_hot_ground(spark, small_tables).collect()
    assert sorted(row.rectangle for row in actual) == sorted(zone_outlines) and any(
        row.hot_area for row in actual
    )
    for row in actual:
        overlaps = [
            intersection_area_sq_degrees(zone_outlines[row.rectangle], hotspot.rings)
            for hotspot in hotspots
        ]
        pickups = sum(
            overlap * hotspot.points / (hotspot.squares * BLOCK_RASTER.step**2)
            for overlap, hotspot in zip(overlaps, hotspots)
        )
        assert (row.hot_area, row.hot_pickups) == pytest.approx(
            (sum(overlaps), pickups), rel=1e-9, abs=1e-18
        )
