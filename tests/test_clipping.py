"""Test segment clipping against an exact reference that splits segments at edges and ray casts from each midpoint."""

from __future__ import annotations

import math
import re
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from tests.support import collect_multiset, count_shuffled_rows
from tests.test_polygons import make_polygons_df
from tilewise.operators import clipping
from tilewise.operators.clipping import clip_segments, polygon_traffic
from tilewise.operators.polygons import polygon_join
from tilewise.runtime import create_small_dataframe

# Four polygons that tile a square: a rectangle with a hole, two triangles that fill the hole, and an adjacent strip.
TILING = [
    [[(-1, -1), (8, -1), (8, 13), (-1, 13)], [(2, 2), (6, 2), (6, 10), (2, 10)]],
    [[(2, 2), (6, 2), (6, 10)]],
    [[(2, 2), (2, 10), (6, 10)]],
    [[(8, -1), (13, -1), (13, 13), (8, 13)]],
]


def make_lines_df(spark, lines):
    rows = [(line_id, *endpoints) for line_id, endpoints in enumerate(lines)]
    return create_small_dataframe(
        spark, rows, "id bigint, x1 bigint, y1 bigint, x2 bigint, y2 bigint"
    )


def reference_clip_intervals(
    line: list[int], rings: list[list]
) -> list[tuple[float, float]]:
    x1, y1, x2, y2 = line
    edges = [(*a, *b) for ring in rings for a, b in zip(ring, [*ring[1:], *ring[:1]])]
    breakpoints = {Fraction(0), Fraction(1)}
    for ax, ay, bx, by in edges:
        if cross_product := (x2 - x1) * (by - ay) - (y2 - y1) * (bx - ax):
            breakpoints.add(
                min(
                    max(
                        Fraction(
                            (ax - x1) * (by - ay) - (ay - y1) * (bx - ax), cross_product
                        ),
                        0,
                    ),
                    1,
                )
            )
    intervals = []
    for start, stop in pairwise(sorted(breakpoints)):
        midpoint = Fraction(start + stop, 2)
        x, y = x1 + (x2 - x1) * midpoint + Fraction(1, 10**12), y1 + (
            y2 - y1
        ) * midpoint + Fraction(1, 10**24)
        if (
            sum(
                (ay > y) != (by > y) and ax + (bx - ax) * (y - ay) / (by - ay) > x
                for ax, ay, bx, by in edges
            )
            % 2
        ):
            intervals.append(
                (
                    (
                        intervals.pop()[0]
                        if intervals and intervals[-1][1] == start
                        else start
                    ),
                    stop,
                )
            )
    return [(float(start), float(stop)) for start, stop in intervals]


def test_clip_intervals_match_reference_for_concave_holed_and_self_intersecting_polygons(
    spark, each_join
):
    rng = np.random.default_rng(0)
    polygons = [
        *TILING,
        *rng.integers(0, 12, (5, 2, 7, 2)).tolist(),
        [[(1, 1), (9, 9)]],
        [[(4, 4)]],
        [],
    ]
    boundary_lines = [[2, 2, 6, 10]] * 40 + [[2, 2, 2, 2], [4, 4, 4, 4], [8, 20, 8, -9]]
    lines = rng.integers(0, 12, (400, 4)).tolist() + boundary_lines
    clipped_df = clip_segments(
        make_lines_df(spark, [*lines, (None, 1, 5, 5)]),
        make_polygons_df(spark, polygons),
        "shape",
    )
    actual = sorted(
        (row.id, row.shape, list(map(tuple, row.stretches)), row.share)
        for row in clipped_df.collect()
    )
    assert actual == [
        (
            line_id,
            polygon_id,
            intervals,
            pytest.approx(sum(stop - start for start, stop in intervals)),
        )
        for line_id, line in enumerate(lines)
        for polygon_id, rings in enumerate(polygons)
        if (intervals := reference_clip_intervals(line, rings))
    ]


def test_tiling_covers_each_segment_and_point_exactly_once(spark):
    lines = np.random.default_rng(1).integers(0, 7, (500, 4)) * 2
    polygons_df = make_polygons_df(spark, TILING)
    total = (
        polygon_traffic(make_lines_df(spark, lines.tolist()), polygons_df, "shape")
        .selectExpr("sum(length)")
        .first()[0]
    )
    assert total == pytest.approx(sum(math.dist(line[:2], line[2:]) for line in lines))
    points_df = spark.range(169).selectExpr("id", "id % 13 AS x", "id DIV 13 AS y")
    assert collect_multiset(
        polygon_join(points_df, polygons_df, "shape", closed=False), "id"
    ) == {(i,): 1 for i in range(169)}


def test_broadcasting_few_polygons_avoids_shuffling_intersections(spark, request):
    lines_df = make_lines_df(
        spark, np.random.default_rng(2).integers(-5, 18, (5000, 4)).tolist()
    )
    broadcast_df = polygon_traffic(lines_df, make_polygons_df(spark, TILING), "shape")
    assert count_shuffled_rows(broadcast_df) < 1000
    request.getfixturevalue("no_broadcast")
    tiled_df = polygon_traffic(lines_df, make_polygons_df(spark, TILING), "shape")
    np.testing.assert_allclose(
        sorted(broadcast_df.collect()), sorted(tiled_df.collect()), rtol=1e-12
    )


def test_codegen_for_many_polygons_stays_within_jit_limit(spark, monkeypatch):
    monkeypatch.setattr(clipping, "MAX_SENT_POLYGONS", 0)
    test_traffic_worked_by_hand(spark)


def test_traffic_worked_by_hand(spark):
    square = [[(0, 0), (10, 0), (10, 10), (0, 10)]]
    distant_triangle = [[(50, 50), (60, 50), (60, 60)]]
    crossing = (-5, 5, 15, 5)
    exiting = (6, 5, 20, 5)
    within = (1, 1, 4, 5)
    touching = (-5, 5, 5, 15)
    lines_df = make_lines_df(spark, [crossing, crossing, exiting, within, touching])
    traffic_df = polygon_traffic(
        lines_df, make_polygons_df(spark, [square, distant_triangle]), "shape"
    )
    assert sorted(traffic_df.collect()) == [
        (0, 4, 2, pytest.approx(10 + 10 + 4 + 5)),
        (1, 0, 0, 0),
    ]

    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    codegen_output = spark._jvm.PythonSQLUtils.explainString(
        traffic_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) <= 8000
