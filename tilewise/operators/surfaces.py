"""Pickup density surfaces: kernel density, tile pyramids, adaptive grids and peak basins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tilewise.functions.geometry import (
    POINT,
    Point,
    neighbor_offsets,
    double,
    is_valid_lon_lat,
    squared_distance,
)
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.grid import SQUARE, Area, square_counts, tile_counts
from tilewise.runtime import aggregate, checkpoint_with_metrics

# Extra hops per pointer-jumping pass. Three hops multiply the resolved path length by four.
_HOPS_PER_PASS = 3


def kernel_density(
    points: DataFrame, raster: Area, bandwidth: float, threshold: float = 0.001
) -> DataFrame:
    """Return ``(x, y, intensity)`` for the raster nodes whose sum of quartic kernels is at least ``threshold``.

    Node ``(x, y)`` lies at ``(x * step, y * step)``. Each point updates a whole row of nodes at once, and
    map-side aggregation keeps the shuffle bounded by the raster size.
    """
    step = double(raster.step)
    radius = math.ceil(bandwidth / raster.step - 0.5)
    padded_raster = Area(
        raster.step,
        *((low - radius, high + radius) for low, high in (raster.x, raster.y)),
    )
    nearest_node = Point(f"rint(x / {step})", f"rint(y / {step})")
    rows = points.filter(padded_raster.has_square(*nearest_node)).selectExpr(
        *POINT, f"explode(sequence({-radius}, {radius})) AS up"
    )
    rows = rows.selectExpr(
        *POINT,
        f"int({nearest_node.x}) AS node_x",
        f"int({nearest_node.y}) + up AS node_y",
    )

    def kernel_sum(offset: int) -> str:
        node = Point(f"(node_x + {offset}) * {step}", f"node_y * {step}")
        kernel_base = f"greatest(1 - {squared_distance(POINT, node)} / {double(bandwidth**2)}, 0D)"
        return f"sum({kernel_base} * {kernel_base})"

    sum_exprs = ", ".join(map(kernel_sum, range(-radius, radius + 1)))
    strips = aggregate(rows.groupBy("node_x", "node_y"), f"array({sum_exprs}) AS sums")
    nodes = strips.selectExpr("*", "posexplode(sums)").selectExpr(
        f"node_x + pos - {radius} AS x", "node_y AS y", "col"
    )
    totals = aggregate(
        nodes.filter(raster.has_square()).groupBy(*SQUARE), "sum(col) AS intensity"
    )
    return totals.filter(f"intensity >= {double(threshold)}")


def cell_pyramid(points: DataFrame, side: float, levels: int) -> DataFrame:
    """Count valid lon/lat points per non-empty tile as ``(level, x, y, n)``, doubling the tile side at each level."""
    base_counts = tile_counts(points.filter(is_valid_lon_lat(POINT)), side)
    ancestors = base_counts.selectExpr(
        "*", f"explode(sequence(0, {levels - 1})) AS level"
    ).selectExpr("level", "shiftright(x, level) AS x", "shiftright(y, level) AS y", "n")
    return aggregate(ancestors.groupBy("level", *SQUARE), "sum(n) AS n")


def adaptive_grid(
    points: DataFrame, origin: tuple[int, int], side: float, depth: int, capacity: int
) -> DataFrame:
    """Return the non-empty leaves ``(depth, x, y, n)`` of a quadtree that splits tiles above ``capacity`` points.

    The root starts at square ``origin`` and spans ``2 ** depth`` squares of size ``side`` on each axis. A child
    tile exists if and only if its parent is over capacity, so all depths are computed in one aggregation.
    """
    root = Area(side, *((start, start + 2**depth - 1) for start in origin))
    base_counts = square_counts(points, root).selectExpr(
        f"x - {origin[0]} AS x", f"y - {origin[1]} AS y", "n"
    )
    tiles = base_counts.selectExpr(
        "*", f"explode(sequence(0, {depth})) AS depth"
    ).selectExpr(
        "depth",
        *(f"shiftright({axis}, {depth} - depth) AS {axis}" for axis in SQUARE),
        "n",
    )
    children = tiles.selectExpr(
        "depth",
        "shiftright(x, 1) AS x",
        "shiftright(y, 1) AS y",
        "2 * (x & 1) + (y & 1) AS quarter",
        "n",
    )
    quadrant_sums = ", ".join(
        f"sum(IF(quarter = {quadrant}, n, 0))" for quadrant in range(4)
    )
    parents = aggregate(
        children.groupBy("depth", *SQUARE),
        "sum(n) AS total",
        f"array({quadrant_sums}) AS quarters",
    )
    nodes = parents.filter(f"total > {capacity} OR depth = 0").selectExpr(
        "*", "posexplode(quarters) AS (quarter, n)"
    )
    return nodes.filter(f"n > 0 AND (n <= {capacity} OR depth = {depth})").selectExpr(
        "depth",
        "2 * x + shiftright(quarter, 1) AS x",
        "2 * y + (quarter & 1) AS y",
        "n",
    )


def assign_peak_basins(tiles: DataFrame) -> DataFrame:
    """Add ``peak_x``, ``peak_y`` and ``moves`` to the counts ``(x, y, n)`` by hill climbing from each tile.

    Each move goes to the tile with the highest count in the 3x3 block. Ties are broken by lowest x, then y.
    """
    # Packing the count and the direction into one number lets a plain max find the best move.
    candidate_moves = tiles.selectExpr("*", neighbor_offsets("dx", "dy")).selectExpr(
        "x + dx AS x",
        "y + dy AS y",
        "IF(dx = 0 AND dy = 0, n, NULL) AS own",
        "9 * n + 3 * dx + dy + 4 AS offer",
    )
    best_moves = aggregate(
        candidate_moves.groupBy(*SQUARE),
        "max(own) AS n",
        "int(pmod(max(offer), 9)) AS way",
    )
    return resolve_pointer_roots(
        best_moves.filter("n IS NOT NULL").selectExpr(
            *SQUARE,
            "n",
            "x + 1 - int(way / 3) AS peak_x",
            "y + 1 - pmod(way, 3) AS peak_y",
            "int(way != 4) AS moves",
        )
    )


def resolve_pointer_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each tile's ``(peak_x, peak_y)`` to its root by pointer jumping, summing ``moves`` along the path.

    The pointers must be acyclic, except that a root points to itself with 0 moves. The number of passes is
    logarithmic in the length of the longest path.
    """
    columns = pointers.columns
    pointers, metrics = checkpoint_with_metrics(pointers, moving="count_if(moves > 0)")
    while metrics.moving:
        hops = pointers.selectExpr(
            "x AS peak_x",
            "y AS peak_y",
            "peak_x AS _next_x",
            "peak_y AS _next_y",
            "moves AS _further",
        )
        for _ in range(_HOPS_PER_PASS):
            pointers = balanced_join(
                pointers.select(*columns), hops, ["peak_x", "peak_y"], metrics.bytes
            ).selectExpr(
                "* EXCEPT (peak_x, peak_y, moves, _next_x, _next_y)",
                "_next_x AS peak_x",
                "_next_y AS peak_y",
                "moves + _further AS moves",
            )
        pointers, metrics = checkpoint_with_metrics(
            pointers, moving="count_if(_further > 0)"
        )
    return pointers.select(*columns)
