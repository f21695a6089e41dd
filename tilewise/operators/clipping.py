"""Clip line segments to the polygons they intersect, using the polygons' integer coordinates.

A segment switches between outside and inside at each edge it crosses; starting inside also counts as a crossing.
Both cases use tiled joins, so a segment is only compared with edges along its path. The sorted crossings of each
segment and polygon delimit the inside intervals. Crossing detection is exact; only the positions are rounded.

If the polygons are few and small, they are sent to every task instead, which finds the same crossings without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions.geometry import Segment, distance, is_left_when_nudged, turn
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.chunks import PAIRS_AT_ONCE, in_chunks
from tilewise.operators.polygons import COORDINATE_LIMIT, polygon_edges, polygon_join
from tilewise.operators.segments import ENDS, SEGMENT, segment_join
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    fits_broadcast,
    register_pickle_by_value,
    spread,
)

# Above this many polygons, or vertices per polygon, tiling is cheaper than testing every bounding box and its edges.
MAX_SENT_POLYGONS, MAX_SENT_CORNERS = 2000, 256

_SEGMENTS_PER_CHUNK = 100_000

register_pickle_by_value(__name__)


def clip_segments(segments: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """Join each segment ``(x1, y1, x2, y2)``, keeping its columns, to the ``key`` of every polygon it overlaps.

    ``stretches`` lists the ``(enters, leaves)`` intervals, from 0 at the segment's start to 1 at its end, and ``share``
    is their total length. Merely touching a polygon produces no interval. An interval along an edge is assigned to
    the east side, or the north side if the edge is horizontal, so polygons that tile the plane cover each segment
    exactly once. A zero-length segment is assigned by the same rule, with a share of 1. Segments with a null
    coordinate match no polygon, and duplicate rows are preserved.
    """
    segments = checkpoint(segments.drop("stretches", "share"))
    clipped, metrics = checkpoint_with_metrics(
        _clip_distinct(segments, polygons, key).drop("copies")
    )
    return balanced_join(segments, clipped, ENDS, metrics.bytes)


def polygon_traffic(segments: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """Return ``(key, segments, passing, length)`` per polygon, with zeros if :func:`clip_segments` finds no overlap.

    ``passing`` counts segments that are outside the polygon both before their first interval and after their last.
    ``length`` is the total length of all intervals. Duplicate segments are clipped once but counted individually.
    """
    totals = aggregate(
        _clip_distinct(segments, polygons, key).groupBy(key),
        "sum(copies) AS segments",
        "sum(IF(stretches[0].enters > 0 AND element_at(stretches, -1).leaves < 1, copies, 0)) AS passing",
        f"sum(copies * share * {distance(*SEGMENT)}) AS length",
    )
    return (
        polygons.select(key)
        .join(totals, key, "left")
        .fillna(0, ["segments", "passing", "length"])
    )


def _clip_distinct(segments: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """Deduplicate and clip the segments, returning ``(*ENDS, copies, key, stretches, share)``."""
    deduped = spread(
        aggregate(segments.select(*ENDS).dropna().groupBy(*ENDS), "count(*) AS copies")
    )
    is_unsupported = " OR ".join(
        f"{c} IS NULL OR abs(double({c})) >= {COORDINATE_LIMIT} OR {c} % 1 != 0"
        for c in ENDS
    )
    lines, line_metrics = checkpoint_with_metrics(
        deduped, unusual=f"count_if({is_unsupported})"
    )
    max_vertices = "coalesce(max(size(flatten(rings))), 0)"
    polygons, polygon_metrics = checkpoint_with_metrics(
        polygons.select(key, "rings"), corners=max_vertices
    )
    within_limits = (
        polygon_metrics.rows <= MAX_SENT_POLYGONS
        and polygon_metrics.corners <= MAX_SENT_CORNERS
    )
    if (
        within_limits
        and fits_broadcast(segments.sparkSession, polygon_metrics.bytes)
        and not line_metrics.unusual
    ):
        outlines = aggregate(
            polygon_edges(polygons, key).groupBy(key),
            f"collect_list(array({', '.join(ENDS)})) AS _edges",
            f"bool_or({is_unsupported}) AS _is_unusual",
        ).toArrow()
        if not any(outlines["_is_unusual"].to_pylist()):
            edges = [
                np.array(edge_list, np.int64).T.copy()
                for edge_list in outlines["_edges"].to_pylist()
            ]
            clip_fields = (
                "stretches array<struct<enters: double, leaves: double>>, share double"
            )
            schema = f"{lines.schema.toDDL()}, {polygons.select(key).schema.toDDL()}, {clip_fields}"
            return lines.mapInArrow(
                partial(_clip_chunks, keys=outlines.select([key]), outlines=edges),
                schema,
            )
    return _clip_on_tiles(lines, polygons, key)


def _clip_chunks(
    batches: Iterator[pa.RecordBatch], keys: pa.Table, outlines: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(batches, _SEGMENTS_PER_CHUNK):
        lines = np.array([chunk[name].to_numpy(False) for name in ENDS], np.int64)
        (west, south), (east, north) = (
            op(lines[:2], lines[2:]).astype(np.int32) for op in (np.minimum, np.maximum)
        )
        for i, edges in enumerate(outlines):
            x, y = edges[:2]
            candidates = np.flatnonzero(
                (west <= x.max())
                & (east >= x.min())
                & (south <= y.max())
                & (north >= y.min())
            )
            rows, bounds = _find_entry_exit_positions(
                lines.take(candidates, axis=1), edges
            )
            if not len(rows):
                continue
            rows = rows[::2]
            entries = bounds[::2]
            exits = bounds[1::2]
            offsets = np.flatnonzero(np.diff(rows, prepend=-1))
            intervals = pa.StructArray.from_arrays(
                [entries, exits], ["enters", "leaves"]
            )
            interval_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(rows)).astype(np.int32), intervals
            )
            new_cols = [
                pa.repeat(keys[0][i], len(offsets)),
                interval_lists,
                np.add.reduceat(exits - entries, offsets),
            ]
            names = [*chunk.schema.names, *keys.schema.names, "stretches", "share"]
            yield pa.record_batch(
                [*chunk.take(candidates[rows[offsets]]).columns, *new_cols], names=names
            )


def _find_entry_exit_positions(
    lines: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment row indices and their alternating entry and exit positions for one polygon.

    Each segment is extended to an infinite line, which starts and ends outside the polygon. Crossing positions are
    clamped to [0, 1], and coincident crossings cancel in pairs. Zero-length segments are extended horizontally.
    """
    (x1, y1, x2, y2), (ax, ay, bx, by) = lines, edges
    dx = x2 - x1 + ((x1 == x2) & (y1 == y2))
    dy = y2 - y1
    # A vertex is left of the perturbed line if dx * y - dy * x is at least this threshold.
    threshold = dx * y1 - dy * x1 + ((dy < 0) | (dy == 0) & (dx > 0))
    (x, y), vertex_idx = np.unique(
        np.hstack([edges[:2], edges[2:]]), axis=1, return_inverse=True
    )
    hits = [np.empty(0, np.int64)]
    batch_size = PAIRS_AT_ONCE // len(ax) + 1
    for start in range(0, len(x1), batch_size):
        batch = slice(start, start + batch_size)
        is_left = y[:, None] * dx[batch] - x[:, None] * dy[batch] >= threshold[batch]
        hits.append(
            np.flatnonzero(
                (is_left[vertex_idx[: len(ax)]] != is_left[vertex_idx[len(ax) :]]).T
            )
            + start * len(ax)
        )
    rows, edge_idx = np.divmod(np.concatenate(hits), len(ax))
    run = (bx - ax)[edge_idx]
    rise = (by - ay)[edge_idx]
    cross1, cross2 = (
        run * (y[rows] - ay[edge_idx]) - rise * (x[rows] - ax[edge_idx])
        for x, y in ((x1, y1), (x2, y2))
    )
    heads_left = run * dy[rows] > rise * dx[rows]
    min_cross = (rise > 0) | (rise == 0) & (run < 0)
    starts_past_edge, ends_past_edge = (
        (cross >= min_cross) == heads_left for cross in (cross1, cross2)
    )
    positions = np.where(starts_past_edge, 0.0, 1.0)
    np.divide(
        cross1,
        cross1.astype(float) - cross2,
        out=positions,
        where=ends_past_edge & ~starts_past_edge,
    )
    # Sort by (row, position): complex numbers sort by real part, then by imaginary part.
    crossings = np.sort(rows + 1j * abs(positions), kind="stable")
    offsets = np.flatnonzero(np.diff(crossings, prepend=-1))
    bounds = crossings[offsets[np.diff(offsets, append=len(crossings)) & 1 == 1]]
    return bounds.real.astype(np.int64), bounds.imag


def _clip_on_tiles(lines: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    line = Segment.columns("left_")
    edge = Segment.columns("right_")
    # Perturbing the line in one direction is equivalent to perturbing the edge in the opposite direction.
    straddles = (
        " != ".join(
            is_left_when_nudged(segment, endpoint, reverse) for endpoint in other
        )
        for segment, other, reverse in ((edge, line, False), (line, edge, True))
    )
    cross1, cross2 = (f"double({turn(edge, endpoint)})" for endpoint in line)
    fields = ", ".join(
        [
            *line.a,
            *line.b,
            "left_copies",
            f"right_{key}",
            f"abs({cross1} / ({cross1} - {cross2}))",
        ]
    )
    # A filter would be pushed into the join, making its generated method too large to compile.
    edge_crossings = segment_join(lines, polygon_edges(polygons, key)).selectExpr(
        f"inline(IF({' AND '.join(straddles)}, array(struct({fields})), NULL))"
    )
    starts_inside = polygon_join(
        lines.selectExpr("*", "x1 AS x", "y1 AS y"), polygons, key, closed=False
    )
    crossings = aggregate(
        starts_inside.selectExpr(*ENDS, "copies", key, "0D AS _at")
        .union(edge_crossings)
        .groupBy(*ENDS, "copies", key),
        "sort_array(collect_list(_at)) AS _changes",
    )
    # Coincident crossings, such as at a vertex, cancel in pairs. If the count is odd, keep the last one.
    parity_filter = "(at, i) -> NOT at <=> get(_changes, i + 1) AND (i + 1 - array_position(_changes, at)) % 2 = 0"
    bounds = crossings.selectExpr(
        "* EXCEPT (_changes)",
        f"filter(_changes, {parity_filter} AND at < 1) AS _bounds",
    )
    interval_struct = (
        "struct(_bounds[i] AS enters, coalesce(get(_bounds, i + 1), 1D) AS leaves)"
    )
    intervals_expr = f"transform(sequence(0, size(_bounds) - 1, 2), i -> {interval_struct}) AS stretches"
    return (
        bounds.filter("size(_bounds) > 0")
        .selectExpr("* EXCEPT (_bounds)", intervals_expr)
        .selectExpr(
            "*",
            "aggregate(stretches, 0D, (total, part) -> total + (part.leaves - part.enters)) AS share",
        )
    )
