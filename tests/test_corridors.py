"""Test point-to-line and point-to-polygon distances against a brute-force NumPy reference."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.support import collect_multiset, query_parsed_inputs
from tests.test_polygons import ray_cast_contains
from tilewise.operators.outlines import hot_areas
from tilewise.operators.polygons import prepare_polygons
from tilewise.plans import demand, inputs
from tilewise.plans.inputs_sql import IN_CITY


def segment_distances(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    (x, y), (ax, ay, bx, by) = points.T[:, :, None].astype(float), segments.T.astype(
        float
    )
    seg_dx = bx - ax
    seg_dy = by - ay
    dx = x - ax
    dy = y - ay
    with np.errstate(invalid="ignore"):
        projection = np.nan_to_num(
            (dx * seg_dx + dy * seg_dy) / (seg_dx * seg_dx + seg_dy * seg_dy)
        ).clip(0, 1)
    return np.sqrt(
        np.square(dx - projection * seg_dx) + np.square(dy - projection * seg_dy)
    )


def polygon_distances(points: np.ndarray, rings: list[list]) -> np.ndarray:
    edges = np.array(
        [(*a, *b) for ring in rings for a, b in zip(ring, [*ring[1:], *ring[:1]])]
    )
    return np.where(
        ray_cast_contains(rings, points),
        0,
        segment_distances(points, edges).min(axis=1),
    )


def make_edge_case_points() -> np.ndarray:
    rng = np.random.default_rng(1)
    return np.vstack(
        [rng.integers(-1, 7, (120, 2)) * 0.01, rng.random((80, 2)) * 0.05]
    ) + [-74, 40.7]


def test_matches_each_city_dropoff_to_nearest_hot_area(spark, odd_tables):
    areas = (
        prepare_polygons(
            hot_areas(inputs.pickups(spark, odd_tables), demand.BLOCK_RASTER)
        )
        .sort("x", "y")
        .collect()
    )
    dropoffs = query_parsed_inputs(
        odd_tables,
        f"FROM (SELECT trip_id, end_x AS x, end_y AS y FROM rides) WHERE {IN_CITY}",
    )
    points = np.floor(dropoffs[["x", "y"]].to_numpy() * 1e6 + 0.5).astype(int)
    distances = np.column_stack(
        [polygon_distances(points, area.rings) for area in areas]
    )
    expected = Counter(
        (
            (trip_id, *areas[row.argmin()][:2], row.min() / 1e6)
            if row.min() <= 10_000
            else (trip_id, None, None, None)
        )
        for trip_id, row in zip(dropoffs.trip_id, distances)
    )
    assert {0, None} < {row[3] for row in expected}
    assert (
        collect_multiset(demand.dropoffs_near_hot_areas(spark, odd_tables)) == expected
    )
