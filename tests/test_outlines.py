"""Test traced outlines against grid cell edges, and hot areas against a dense array reference."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.support import dense_gi_star_scores, query_parsed_inputs
from tests.test_polygons import ray_cast_contains
from tilewise.operators.outlines import trace_outlines
from tilewise.plans.demand import BLOCK_RASTER, hot_area_outlines
from tilewise.runtime import create_small_dataframe

CELLS_SCHEMA = "shape bigint, x int, y int"


def find_connected_regions(mask: np.ndarray) -> list[set]:
    """Return the 4-connected components of the mask as sets of cells, using flood fill."""
    unvisited = set(map(tuple, np.argwhere(mask).tolist()))
    regions = []
    while unvisited:
        region = [unvisited.pop()]
        for x, y in region:
            neighbors = unvisited & {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)}
            unvisited -= neighbors
            region += neighbors
        regions.append(set(region))
    return regions


def count_unit_edges(rings: list[list]) -> Counter:
    edges = Counter()
    for ring in map(np.array, rings):
        for a, b in zip(ring, np.roll(ring, -1, axis=0)):
            direction = np.sign(b - a)
            edges.update(
                (*a + n * direction, *a + (n + 1) * direction)
                for n in range(np.abs(b - a).sum())
            )
    return edges


def assert_outlines(rings: list[list], cells: set) -> None:
    edges = count_unit_edges(
        [[(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1)] for x, y in cells]
    )
    assert count_unit_edges(rings) == Counter(
        edge for edge in edges if edge[2:] + edge[:2] not in edges
    )
    assert rings == sorted(rings) and rings[0][0] == min(cells)
    for ring in rings:
        assert ring[0] == min(ring) and len(set(ring)) == len(ring)
        assert (np.roll(ring, 2, axis=0) != ring).all()


def test_traces_hole_touching_exterior_at_vertex(spark):
    cells = [(0, 0), (1, 0), (2, 0), (2, 1), (0, 1), (0, 2), (1, 2)]
    rows = [
        *((1, *cell) for cell in cells * 2),
        (2, 5, 5),
        (2, -3, 2**31 - 1),
        (3, None, 1),
        (None, 1, 1),
    ]
    assert dict(
        trace_outlines(
            create_small_dataframe(spark, rows, CELLS_SCHEMA), "shape"
        ).collect()
    ) == {
        1: [
            [(0, 0), (3, 0), (3, 2), (2, 2), (2, 3), (0, 3)],
            [(1, 1), (1, 2), (2, 2), (2, 1)],
        ],
        2: [
            [(-3, 2**31 - 1), (-2, 2**31 - 1), (-2, 2**31), (-3, 2**31)],
            [(5, 5), (6, 5), (6, 6), (5, 6)],
        ],
    }


def test_traces_irregular_regions_with_holes_and_islands(spark, many_tasks):
    regions = find_connected_regions(np.random.default_rng(0).random((40, 40)) < 0.62)
    rows = [
        (region_id, *cell) for region_id, cells in enumerate(regions) for cell in cells
    ]
    outlines = dict(
        trace_outlines(
            create_small_dataframe(spark, rows, CELLS_SCHEMA), "shape"
        ).collect()
    )
    assert len(outlines) == len(regions) and max(map(len, outlines.values())) > 10
    for region_id, cells in enumerate(regions):
        assert_outlines(outlines[region_id], cells)


def test_hot_area_outlines_match_dense_reference(spark, odd_tables):
    pickups, dropoffs = (
        query_parsed_inputs(
            odd_tables,
            f"SELECT {x}, {y} FROM rides WHERE abs({x}) < 99 AND abs({y}) < 99",
        ).to_numpy()
        for x, y in (("x", "y"), ("end_x", "end_y"))
    )
    origin = np.array([BLOCK_RASTER.x[0], BLOCK_RASTER.y[0]])
    bin_edges = [
        np.arange(low, high + 2) - 0.5 for low, high in (BLOCK_RASTER.x, BLOCK_RASTER.y)
    ]
    counts, _ = np.histogramdd(np.floor(pickups / BLOCK_RASTER.step), bin_edges)
    scores = dense_gi_star_scores(counts)
    dropoff_microdegrees = np.floor(dropoffs * 1e6 + 0.5).astype(np.int64)
    regions = {
        tuple(origin + min(cells)): cells
        for cells in find_connected_regions(scores >= 1.96)
    }

    actual = hot_area_outlines(spark, odd_tables).collect()
    assert sorted((row.x, row.y) for row in actual) == sorted(regions) != []
    for row in actual:
        wkt_rings = re.findall(r"\(([^()]+)\)", row.polygon)
        closed_rings = [
            np.array([vertex.split() for vertex in wkt_ring.split(",")], float)
            for wkt_ring in wkt_rings
        ]
        assert all((ring[0] == ring[-1]).all() for ring in closed_rings)
        rings = [
            np.rint(ring[:-1] / BLOCK_RASTER.step).astype(np.int64)
            for ring in closed_rings
        ]
        assert_outlines(
            [list(map(tuple, ring - origin)) for ring in rings], regions[row.x, row.y]
        )
        cell_indices = tuple(zip(*regions[row.x, row.y]))
        assert (row.squares, row.holes, row.pickups) == (
            len(cell_indices[0]),
            len(rings) - 1,
            counts[cell_indices].sum(),
        )
        assert row.peak_gi_star == pytest.approx(scores[cell_indices].max())
        assert (
            row.dropoffs
            == ray_cast_contains(
                [ring * 2000 for ring in rings], dropoff_microdegrees
            ).sum()
        )
