"""Convert sets of grid squares to polygons with holes, so that hot spots can be drawn on a map or used as zones.

The four squares around a grid point determine whether an outline turns there. Along a grid line, each turn onto the
line is followed by the turn off it (O'Rourke, 1988), which links the vertices into rings. Pointer jumping then ranks
each ring's vertices in a logarithmic number of passes, so no single task needs all the squares of an area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions import wkt
from tilewise.functions.geometry import double
from tilewise.functions.stats import CRITICAL_SCORE
from tilewise.operators.components import connected_components
from tilewise.operators.grid import SQUARE, Area, Grid, square_counts
from tilewise.operators.hotspots import getis_ord_of_all_cells
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics


def trace_outlines(squares: DataFrame, key: str) -> DataFrame:
    """Return ``(key, rings)``, the outline of each key's squares. Square ``(x, y)`` extends to ``(x + 1, y + 1)``.

    Outer rings run counterclockwise and holes clockwise. Each ring starts at its minimum vertex by x, then y, and
    rings are sorted the same way. Edge-connected squares produce a valid polygon: the outer ring comes first, and no
    ring touches itself. Duplicate squares count once, and rows containing nulls are dropped.
    """
    vertices = _rank_ring_vertices(
        _link_turns(
            _find_turns(squares.select(key, *SQUARE).dropna().toDF("shape", *SQUARE))
        )
    )
    ring_expr = "sort_array(collect_list(struct(steps > 0, -steps, struct(corner.x, corner.y) AS place))).place"
    rings = aggregate(vertices.groupBy("lowest"), f"{ring_expr} AS ring").selectExpr(
        f"lowest.shape AS `{key}`", "ring"
    )
    return aggregate(rings.groupBy(key), "sort_array(collect_list(ring)) AS rings")


def hot_areas(
    points: DataFrame, raster: Area, threshold: float = CRITICAL_SCORE
) -> DataFrame:
    """Return ``(x, y, squares, points, peak_gi_star, holes, polygon)`` for each edge-connected area of hot squares.

    A square is hot if the Gi* of its 3x3 block, over all time, is at least ``threshold``. An area is identified by
    its minimum square by x, then y, and ``polygon`` is its outline as well-known text (WKT).
    """
    grid = Grid(raster, z=(0, 0), layer="0")
    scores = getis_ord_of_all_cells(
        square_counts(points, raster).selectExpr("*", "0 AS z"), grid
    )
    hot = checkpoint(
        scores.filter(f"gi_star >= {double(threshold)}").selectExpr(
            "*", f"{grid.cell_number()} AS node"
        )
    )
    neighbors = hot.selectExpr(
        "node AS a", "stack(3, x, y, x + 1, y, x, y + 1) AS (x, y)"
    )
    edges = neighbors.join(hot.selectExpr("node AS b", *SQUARE), list(SQUARE))
    squares = checkpoint(hot.join(connected_components(edges), "node"))
    totals = aggregate(
        squares.groupBy("component"),
        *(f"min_by({axis}, node) AS {axis}" for axis in SQUARE),
        "count(*) AS squares",
        "sum(n) AS points",
        "max(gi_star) AS peak_gi_star",
    )
    return totals.join(
        trace_outlines(squares, "component").hint("merge"), "component"
    ).selectExpr(
        "* EXCEPT (component, rings)",
        "size(rings) - 1 AS holes",
        f"{wkt.polygon_to_wkt('rings', 1 / raster.step)} AS polygon",
    )


def _find_turns(squares: DataFrame) -> DataFrame:
    """Return ``(shape, x, y, arrives, leaves)``: the incoming and outgoing headings at each outline vertex.

    Headings are numbered in quarter turns from east, and the squares around a grid point from north-east. An outline
    keeps its squares on the left. Where two squares touch only diagonally, it turns right around the empty square.
    """
    square_corners = squares.selectExpr(
        "shape",
        "stack(4, x + 0L, y + 0L, 1, x + 1L, y + 0L, 2, x + 1L, y + 1L, 4, x + 0L, y + 1L, 8) AS (x, y, bit)",
    )
    grid_points = aggregate(
        square_corners.groupBy("shape", *SQUARE), "bit_or(bit) AS filled"
    )
    ahead_left, behind_left, behind_right, ahead_right = (
        f"(getbit(filled, (arrives + {quadrant}) % 4) = 1)" for quadrant in range(4)
    )
    candidates = grid_points.selectExpr("*", "explode(array(0, 1, 2, 3)) AS arrives")
    turns = candidates.filter(
        f"{behind_left} AND NOT {behind_right} AND ({ahead_right} OR NOT {ahead_left})"
    )
    return turns.selectExpr(
        "* EXCEPT (filled)", f"(arrives + IF({ahead_right}, 3, 1)) % 4 AS leaves"
    )


def _link_turns(turns: DataFrame) -> DataFrame:
    """Link each vertex to its successor, returning ``(corner, ahead)`` for each outline edge."""
    endpoints = turns.selectExpr(
        "*",
        "struct(shape, x, y, leaves) AS corner",
        "stack(2, arrives, false, leaves, true) AS (heading, is_start)",
    )
    window_spec = "PARTITION BY shape, heading, IF(heading % 2 = 0, y, x) ORDER BY array(x, y, -x, -y)[heading]"
    linked = endpoints.selectExpr(
        "corner", "is_start", f"lead(corner) OVER ({window_spec}) AS ahead"
    )
    return linked.filter("is_start").drop("is_start")


def _rank_ring_vertices(edges: DataFrame) -> DataFrame:
    """Return ``(corner, lowest, steps)``: each vertex, its ring's minimum vertex, and the forward edge count to it.

    Each vertex tracks the minimum of the ``span`` vertices starting at itself, and each pass doubles the span. The
    iteration has converged when a pass finds no new minimum.
    """
    vertices = checkpoint(
        edges.selectExpr("corner", "ahead", "corner AS lowest", "0L AS steps")
    )
    span = 1
    while True:
        successors = vertices.toDF("ahead", "further", "their_lowest", "their_steps")
        updated = vertices.join(successors.hint("merge"), "ahead").selectExpr(
            "corner",
            "further AS ahead",
            "least(lowest, their_lowest) AS lowest",
            f"IF(their_lowest < lowest, {span}L + their_steps, steps) AS steps",
        )
        vertices, metrics = checkpoint_with_metrics(
            updated, lowered=f"count_if(steps >= {span}L)"
        )
        if not metrics.lowered:
            return vertices.drop("ahead")
        span *= 2
