"""Compute the area covered by a table of rectangles without double-counting overlaps."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions.geometry import BOUNDS, POINT, Box, covers, double, intersection
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.ordering import with_previous, with_running_aggregates
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# A cell is split into 4 x 4 subcells if more than this many distinct rectangle pieces have a corner in it.
MAX_PIECES = 128

_GLOBE = Box.between(-180, -90, 180, 90)
_HAS_AREA = "min_x < max_x AND min_y < max_y"
_CELL = ("cell_x", "cell_y")

register_pickle_by_value(__name__)


def rectangle_coverage(rectangles: DataFrame) -> DataFrame:
    """Return ``(x, y, n, covered_area, overlap_area)`` for each one-degree tile of the globe that a rectangle overlaps.

    ``n`` counts the rows that overlap the tile with positive area. ``covered_area`` is the area covered by at least
    one row, and ``overlap_area`` by at least two.

    Rectangles are clipped to cells and identical pieces are aggregated. A cell is resolved immediately if it is fully
    covered twice, subdivided if it has many corners, and measured otherwise. Pieces that span a whole cell never force
    a split, which would only multiply them; they are compacted instead. No task ever holds a whole skewed tile.
    """
    clipped = rectangles.selectExpr(
        *_alias_bounds(intersection(BOUNDS, _GLOBE))
    ).filter(_HAS_AREA)
    side = 1.0
    pieces = _clip_to_cells(
        aggregate(clipped.groupBy(*BOUNDS), "count(*) AS copies"), side
    )
    partial_sums = [
        pieces.selectExpr(*_CELL, "copies AS n", "0D AS covered", "0D AS overlap")
    ]
    sparse_pieces, pieces_to_pack = [], []
    while True:
        cell_stats = aggregate(
            pieces.groupBy(*_CELL),
            f"count(*) > {MAX_PIECES} AS is_crowded",
            f"count_if(axis IS NULL) > {MAX_PIECES} AS has_many_corners",
            f"sum(IF({covers(BOUNDS, _cell_box(side))}, copies, 0)) > 1 AS is_full",
        )
        cell_actions = cell_stats.filter("is_full OR is_crowded").selectExpr(
            *_CELL,
            "CASE WHEN is_full THEN 'full' WHEN has_many_corners THEN 'cut' ELSE 'packed' END AS fate",
        )
        cell_actions, metrics = checkpoint_with_metrics(
            cell_actions,
            cut="count_if(fate = 'cut')",
            packed="count_if(fate = 'packed')",
        )
        classified = balanced_join(
            pieces, cell_actions, _CELL, metrics.bytes, how="left"
        )
        sparse_pieces.append(
            classified.filter("fate IS NULL").select(*_CELL, *BOUNDS, "copies")
        )
        if metrics.packed:
            pieces_to_pack.append(classified.filter("fate = 'packed'"))
        partial_sums.append(
            cell_actions.filter("fate = 'full'").selectExpr(
                *_CELL, "0L", double(side * side), double(side * side)
            )
        )
        if not metrics.cut:
            break
        side /= 4
        pieces = _clip_to_cells(classified.filter("fate = 'cut'"), side)
    if pieces_to_pack:
        sparse_pieces.append(
            _pack_strips(checkpoint(reduce(DataFrame.union, pieces_to_pack)))
        )
    boxes_expr = f"collect_list(array({', '.join(BOUNDS)}, copies)) AS boxes"
    cells = aggregate(
        reduce(DataFrame.union, sparse_pieces).groupBy(*_CELL), boxes_expr
    )
    partial_sums.append(
        cells.mapInArrow(_compute_cell_coverage, partial_sums[0].schema.toNullable())
    )
    tiled = reduce(DataFrame.union, partial_sums).selectExpr(
        "*", *(f"int(floor(cell_{axis})) AS {axis}" for axis in POINT)
    )
    return aggregate(
        tiled.groupBy(*POINT),
        "sum(n) AS n",
        "sum(covered) AS covered_area",
        "sum(overlap) AS overlap_area",
    )


def _pack_strips(pieces: DataFrame) -> DataFrame:
    """Compact strips to at most two between consecutive edges of non-strip pieces, preserving both coverage areas.

    Between those edges, the other pieces' coverage is constant along a strip's axis, so the strips can be made
    contiguous. A single sweep along the axis gives the widths covered at least once and at least twice.
    """
    corner_pieces = pieces.filter("axis IS NULL").select(*_CELL, *BOUNDS, "copies")
    edges = corner_pieces.selectExpr(
        *_CELL,
        "stack(4, 'x', min_x, 'x', max_x, 'y', min_y, 'y', max_y) AS (axis, place)",
    )
    low, high = (f"IF(axis = 'x', {bound}_x, {bound}_y)" for bound in ("min", "max"))
    depth_deltas = pieces.filter("axis IS NOT NULL").selectExpr(
        *_CELL, "axis", f"stack(2, {low}, copies, {high}, -copies) AS (place, step)"
    )
    sweep_events = aggregate(
        depth_deltas.unionByName(edges, allowMissingColumns=True).groupBy(
            *_CELL, "axis", "place"
        ),
        f"struct({', '.join(_CELL)}, axis) AS line",
        "sum(step) AS step",
        "max(IF(step IS NULL, place, NULL)) AS edge",
    )
    depths = checkpoint(
        with_running_aggregates(
            sweep_events,
            ["line"],
            ["place"],
            depth=("sum", "step"),
            gap=("max", "edge"),
        )
    )
    intervals = with_previous(
        depths, "line", ["place"], "struct(place AS start, depth, gap)"
    ).selectExpr("line.*", "previous.*", "place - previous.start AS width")
    gaps = aggregate(
        intervals.filter("depth > 0").groupBy(*_CELL, "axis", "gap"),
        "min(start) AS start",
        "array(sum(width), sum(IF(depth > 1, width, 0))) AS widths",
    )
    strip_extents = pieces.filter("axis IS NOT NULL").groupBy(*_CELL, "axis")
    strip_extents = aggregate(
        strip_extents, *(f"{name[:3]}({name}) AS {name}" for name in BOUNDS)
    )
    packed = gaps.join(strip_extents, [*_CELL, "axis"]).selectExpr(
        "*", "explode(widths) AS width"
    )
    bounds = (
        f"IF(axis = '{name[-1]}', start + {'width' if 'max' in name else 0}, {name})"
        for name in BOUNDS
    )
    return corner_pieces.union(
        packed.filter("width > 0").selectExpr(*_CELL, *bounds, "1L")
    )


def _clip_to_cells(pieces: DataFrame, side: float) -> DataFrame:
    """Clip pieces to cells and aggregate duplicates. Cells are keyed by their minimum corner; ``side`` is a power of 2.

    A piece that spans its cell in one direction is a strip, fully described by an interval on the other ``axis``.
    """
    side_expr = double(side)
    exploded = pieces.select(*BOUNDS, "copies")
    for axis in POINT:
        cell_indices = f"sequence(floor(min_{axis} / {side_expr}), ceil(max_{axis} / {side_expr}) - 1)"
        exploded = exploded.selectExpr(
            "*",
            f"explode(transform({cell_indices}, step -> step * {side_expr})) AS cell_{axis}",
        )
    clipped = exploded.selectExpr(
        *_CELL, *_alias_bounds(intersection(BOUNDS, _cell_box(side))), "copies"
    ).filter(_HAS_AREA)
    spans_x, spans_y = (
        f"min_{axis} = cell_{axis} AND max_{axis} = cell_{axis} + {side_expr}"
        for axis in POINT
    )
    strip_axis = f"CASE WHEN {spans_y} THEN 'x' WHEN {spans_x} THEN 'y' END AS axis"
    return checkpoint(
        aggregate(clipped.groupBy(*_CELL, *BOUNDS), "sum(copies) AS copies", strip_axis)
    )


def _cell_box(side: float) -> Box:
    return Box(*_CELL, *(f"({corner} + {double(side)})" for corner in _CELL))


def _alias_bounds(box: Box) -> list[str]:
    return [f"{bound} AS {name}" for bound, name in zip(box, BOUNDS)]


def _compute_cell_coverage(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered, overlap = np.array(
            [
                _compute_coverage_areas(np.array(boxes.as_py()))
                for boxes in batch["boxes"]
            ]
        ).T
        zero_counts = np.zeros(len(batch), np.int64)
        yield pa.record_batch(
            [*batch.columns[:2], zero_counts, covered, overlap],
            [*_CELL, "n", "covered", "overlap"],
        )


def _compute_coverage_areas(boxes: np.ndarray) -> tuple[float, float]:
    """Return the areas covered by at least one and at least two boxes, using a 2D difference array over their edges."""
    (xs, x_indices), (ys, y_indices) = (
        np.unique(boxes[:, bound_cols], return_inverse=True)
        for bound_cols in ([0, 2], [1, 3])
    )
    deltas = np.zeros((len(xs), len(ys)))
    np.add.at(
        deltas,
        (x_indices[:, :, None], y_indices[:, None, :]),
        boxes[:, 4, None, None] * [[1, -1], [-1, 1]],
    )
    depth = deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    areas = np.outer(np.diff(xs), np.diff(ys))
    return areas[depth > 0].sum(), areas[depth > 1].sum()
