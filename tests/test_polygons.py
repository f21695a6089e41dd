"""Test convex hulls and polygon joins against exact integer references: gift wrapping and brute-force edge checks."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import collect_multiset, get_physical_plan, query_parsed_inputs
from tilewise.operators import hulls
from tilewise.operators.polygons import (
    intersecting_polygons,
    polygon_join,
    polygon_tiles,
    prepare_polygons,
)
from tilewise.plans.inputs_sql import IN_CITY
from tilewise.plans.zones import zone_hull_overlaps, zone_pickup_hulls
from tilewise.runtime import create_small_dataframe


def turns(a, b, coords: np.ndarray) -> np.ndarray:
    return (b[0] - a[0]) * (coords[:, 1] - a[1]) - (b[1] - a[1]) * (coords[:, 0] - a[0])


def reference_convex_hull(coords: np.ndarray) -> list[tuple[int, int]]:
    coords = np.unique(coords, axis=0)
    vertices = [tuple(coords[0])]
    while True:
        distances = np.abs(coords - vertices[-1]).sum(axis=1)
        candidate = distances.argmax()
        while (
            orientations := turns(vertices[-1], coords[candidate], coords)
        ).min() < 0:
            candidate = orientations.argmin()
        next_vertex = tuple(coords[np.where(orientations == 0, distances, -1).argmax()])
        if next_vertex == vertices[0]:
            return vertices
        vertices.append(next_vertex)


def ray_cast_contains(rings: list[list], coords: np.ndarray) -> np.ndarray:
    is_inside, is_on_edge = np.zeros((2, len(coords)), bool)
    for ring in rings:
        for a, b in zip(ring, [*ring[1:], *ring[:1]]):
            orientations = turns(a, b, coords)
            is_on_edge |= (orientations == 0) & (
                (np.minimum(a, b) <= coords) & (coords <= np.maximum(a, b))
            ).all(axis=1)
            is_inside ^= ((a[1] > coords[:, 1]) != (b[1] > coords[:, 1])) & (
                (orientations > 0) == (b[1] > a[1])
            )
    return is_inside | is_on_edge


def reference_spatial_relation(rings_a: list[list], rings_b: list[list]) -> str | None:
    """Classify two polygons as "border", "nested" or None (disjoint) by brute-force vertex and edge-pair checks."""
    boundaries = [
        [(a, b) for ring in rings for a, b in zip(ring, [*ring[1:], *ring[:1]])]
        for rings in (rings_a, rings_b)
    ]
    if not all(boundaries):
        return None
    boundaries = [np.array(edges) for edges in boundaries]
    if any(
        (a.min(axis=(0, 1)) > b.max(axis=(0, 1))).any()
        for a, b in (boundaries, boundaries[::-1])
    ):
        return None
    straddles = []
    for boundary, other_boundary in (boundaries, boundaries[::-1]):
        if any(
            ray_cast_contains([edge], other_boundary[:, 0]).any() for edge in boundary
        ):
            return "border"
        signs = np.sign(
            [
                [turns(*edge, other_boundary[:, endpoint]) for edge in boundary]
                for endpoint in (0, 1)
            ]
        )
        straddles.append(signs[0] * signs[1] < 0)
    if (straddles[0] & straddles[1].T).any():
        return "border"
    return (
        "nested"
        if ray_cast_contains(rings_a, boundaries[1][:, 0]).any()
        or ray_cast_contains(rings_b, boundaries[0][:, 0]).any()
        else None
    )


def reference_spatial_relations(polygons: dict) -> Counter:
    pairs = (
        (a, b, reference_spatial_relation(polygons[a], polygons[b]))
        for a, b in combinations(sorted(polygons), 2)
    )
    return Counter(pair for pair in pairs if pair[2])


def make_polygons_df(spark, polygons):
    rows = [
        (shape_id, [list(map(tuple, ring)) for ring in rings])
        for shape_id, rings in enumerate(polygons)
    ]
    return create_small_dataframe(
        spark, rows, "shape bigint, rings array<array<struct<x: bigint, y: bigint>>>"
    )


def test_convex_hulls_merge_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(hulls, "POINTS_PER_CHUNK", 500)
    rng = np.random.default_rng(0)
    steps = rng.integers(-9, 9, (40, 1))
    angles = rng.random(12_000) * 7
    groups = [
        *(rng.integers(-3, 3, (size, 2)) for size in [*range(1, 60), 5000]),
        *(steps * direction for direction in ([0, 0], [1, 0], [0, 1], [2, -3])),
        np.column_stack([np.cos(angles), np.sin(angles)]) * 1e5 // 1,
        rng.integers(1 - 2**30, 2**30, (300, 2)),
    ]
    groups = [coords.astype(np.int64) for coords in groups]
    rows = [
        (shape_id, *point) for shape_id, coords in enumerate(groups) for point in coords
    ] + [(0, None, 9), (None, 1, 1)]
    points = create_small_dataframe(
        spark, rows, "shape bigint, x bigint, y bigint"
    ).repartition(3)
    actual = {
        row.shape: (row.n, row.corners)
        for row in hulls.convex_hulls(points, "shape").collect()
    }
    assert actual == {
        shape_id: (len(coords), reference_convex_hull(coords))
        for shape_id, coords in enumerate(groups)
    }


def test_polygon_join_handles_edges_vertices_holes_and_tile_boundaries(
    spark, each_join
):
    rng = np.random.default_rng(1)
    square = np.array([(-1, -1), (1, -1), (1, 1), (-1, 1)])
    polygons = [
        *(
            [rng.integers(-30, 31, (num_vertices, 2))]
            for num_vertices in (1, 2, 2, 3, 3, 4, 5, 8, 13)
        ),
        *(
            [rng.integers(-7, 8, (num_vertices, 2)) * 4]
            for num_vertices in (2, 3, 4, 6, 9, 20)
        ),
        [square * 28, square * 12, square * 3],
        [square * (2**30 - 1)],
        [[(1 - 2**30, 1 - 2**30), (2**30 - 1, 2**30 - 1), (1 - 2**30, 2**30 - 1)]],
        [[(-4000, -1), (4000, 1), (0, 900)]],
        [[]],
        [],
    ]
    coords = np.mgrid[-33:34, -33:34].reshape(2, -1).T
    points = create_small_dataframe(
        spark, [*coords.tolist(), (0, 0), (None, 0)], "x bigint, y bigint"
    )
    coords = np.vstack([coords, (0, 0)])
    joined = polygon_join(points, make_polygons_df(spark, polygons), "shape")
    assert not re.search("NestedLoop|Cartesian|Python", get_physical_plan(joined))
    assert collect_multiset(joined) == Counter(
        (*point, shape_id)
        for shape_id, rings in enumerate(polygons)
        for point in coords[ray_cast_contains(rings, coords)]
    )


def test_detailed_polygon_has_mostly_interior_tiles_and_few_edges_per_boundary_tile(
    spark,
):
    angles = np.linspace(0, 2 * np.pi, 10_000, endpoint=False)
    circle = (np.column_stack([np.cos(angles), np.sin(angles)]) * 1e7).astype(np.int64)
    tiles = polygon_tiles(make_polygons_df(spark, [[circle]]), "shape")
    interior_fraction, max_edges = tiles.selectExpr(
        "avg(int(size(_edges) = 0))", "max(size(_edges))"
    ).first()
    assert interior_fraction > 0.9 and max_edges < 100


def test_prepare_polygons_parses_valid_wkt_and_rejects_malformed_wkt(spark):
    triangle = [(0, 0), (2_000_000, 0), (0, -1_500_000)]
    large_ring = [(n * 1000, n % 2 * 1000) for n in range(20_000)]
    rings_by_wkt = {
        "POLYGON ((0 0, 2 0, 0 -1.5, 0 0))": [triangle],
        " polygon(( 0\t0,+2. 0 ,.0000004 -15e-1 ),(1 1)) ": [
            triangle,
            [(1_000_000, 1_000_000)],
        ],
        "MultiPolygon (((0 0, 2 0, 0 -1.5)), ((0 0, 2 0, 0 -1.5), (0 0, 0 0)))": [
            triangle,
            triangle,
            [(0, 0)],
        ],
        "POLYGON EMPTY": [],
        f"POLYGON (({', '.join(f'{x / 1e6} {y / 1e6}' for x, y in large_ring)}))": [
            large_ring
        ],
    }
    # The malformed WKT strings are synthetic.
    invalid_coords = [
        "",
        "0",
        "0 0 0",
        "0-1",
        "0 0,",
        "0 NaN",
        "0 1e999",
        "-1e999 0",
        "-73985000 40",
        "0 0), 1 1, (2 2",
    ]
    malformed_wkt = [
        None,
        "",
        "POINT (1 1)",
        "POLYGON (0 0)",
        "MULTIPOLYGON ((0 0))",
        *(f"POLYGON (({c}))" for c in invalid_coords),
    ]
    wkt_df = create_small_dataframe(
        spark, list(zip([*rings_by_wkt, *malformed_wkt])), "polygon string"
    )
    assert dict(prepare_polygons(wkt_df).collect()) == rings_by_wkt
    with pytest.raises(PySparkException, match="Unreadable polygon"):
        prepare_polygons(wkt_df, strict=True).collect()


def test_intersecting_polygons_handles_crossing_touching_nesting_and_holes(
    spark, each_join
):
    rng = np.random.default_rng(2)
    square = np.array([(-1, -1), (1, -1), (1, 1), (-1, 1)])
    polygons = [
        [square * 40, square * 20],
        [square * 5],
        [square + 500, square + 30],
        [square * (2**30 - 1)],
        [[]],
        *(
            [rng.integers(-4, 5, (num_vertices, 2)) + rng.integers(-25, 26, 2)]
            for num_vertices in [1, 2, 3, 4, 6] * 16
        ),
    ]
    expected = reference_spatial_relations(dict(enumerate(polygons)))
    assert [
        reference_spatial_relation(polygons[0], other) for other in polygons[:4]
    ] == ["border", None, "nested", "nested"]
    actual = intersecting_polygons(make_polygons_df(spark, polygons), "shape")
    assert not re.search("NestedLoop|Cartesian|Python", get_physical_plan(actual))
    assert collect_multiset(actual) == expected


def test_zone_hulls_and_overlaps_match_reference(spark, odd_tables):
    pickups, dropoffs = (
        query_parsed_inputs(
            odd_tables,
            f"FROM (SELECT {prefix}x AS x, {prefix}y AS y FROM rides) WHERE {IN_CITY}",
        ).to_numpy()
        for prefix in ("", "end_")
    )
    pickups_microdeg, dropoffs_microdeg = (
        np.floor(coords * 1e6 + 0.5).astype(np.int64) for coords in (pickups, dropoffs)
    )
    expected, outlines = {}, {}
    for zone in query_parsed_inputs(odd_tables, "FROM zone_list").itertuples():
        in_zone = (
            (pickups >= (zone.min_x, zone.min_y))
            & (pickups <= (zone.max_x, zone.max_y))
        ).all(axis=1)
        if in_zone.any():
            ring = reference_convex_hull(pickups_microdeg[in_zone])
            outlines[zone.rectangle] = [ring]
            area = (
                sum(
                    a[0] * b[1] - a[1] * b[0] for a, b in zip(ring, ring[1:] + ring[:1])
                )
                / 2e12
            )
            outline = ",".join(f"{x} {y}" for x, y in ring)
            expected[zone.rectangle] = (
                in_zone.sum(),
                outline,
                pytest.approx(area),
                ray_cast_contains([ring], dropoffs_microdeg).sum(),
            )
    assert (
        {row[0]: row[1:] for row in zone_pickup_hulls(spark, odd_tables).collect()}
        == expected
        != {}
    )
    assert (
        collect_multiset(zone_hull_overlaps(spark, odd_tables))
        == reference_spatial_relations(outlines)
        != {}
    )
