"""Point-in-rectangle and rectangle intersection joins.

Rectangles are indexed on tiles about the size of a typical rectangle. Much larger rectangles are assigned to
coarser layers, chosen independently per axis, so even one that is millions of degrees wide and very thin covers
few tiles and is compared only with nearby points. Each point is looked up once per layer in use.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, combinations_with_replacement

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tilewise.functions.geometry import (
    BOUNDS,
    POINT,
    Box,
    Point,
    contains,
    intersection,
    intersects,
)
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import (
    SAMPLED_PER_BLOCK,
    JoinType,
    left_join_lookup,
    prefix_conflicting_columns,
)
from tilewise.operators.tiles import (
    MIN_TILE_EXPONENT,
    Extent,
    replication_budget_bytes,
    explode_tiles,
    join_on_tiles,
    tile_key,
)
from tilewise.runtime import aggregate, checkpoint, fits_broadcast, total_bytes

# Tile size grows by a factor of 2 ** 6 per layer, and no rectangle side spans more than 2 ** 6 tiles.
_LAYER_BITS = 6

# Sides longer than 2 ** 40 share a size class with infinite tiles, so there are at most 62 * 62 classes.
_MAX_EXPONENT = 40
_INFINITE_EXPONENT = 1100

# Unless replication is cheap, tiles are enlarged until a rectangle covers at most this many on average.
_MEAN_TILES = 8

_SIDES = ("_side_x", "_side_y")
_EXTENTS = (Extent("min_x", "max_x", "_side_x"), Extent("min_y", "max_y", "_side_y"))

# A layer is a resolution step per axis, where 0 is the finest.
Layer = tuple[int, int]


def range_join(
    points: DataFrame, rectangles: DataFrame, tile_size: float | None = None
) -> DataFrame:
    """Join each point to every rectangle that contains it, boundary included.

    Duplicate rows produce duplicate pairs. Columns present on both sides are prefixed ``point_`` and ``rectangle_``.
    ``tile_size`` overrides the tile side length derived from the data; it only affects performance.
    """
    point = Point(
        *(f"point_{axis}" if axis in rectangles.columns else axis for axis in POINT)
    )
    points, rectangles = prefix_conflicting_columns(
        points, rectangles, "point_", "rectangle_"
    )
    tiled = TiledRectangles(rectangles, tile_size)
    # A shuffle join scans the points several times, so checkpoint them to avoid recomputation.
    return tiled.join(points if tiled.is_small else checkpoint(points), point)


class TiledRectangles:
    """A rectangle table whose size statistics are collected in one pass and reused across joins."""

    def __init__(self, rectangles: DataFrame, tile_size: float | None = None) -> None:
        self.rectangles = rectangles.filter(
            f"{is_finite(*BOUNDS)} AND min_x <= max_x AND min_y <= max_y"
        )
        classified = self.rectangles.selectExpr(
            "*", *(f"{_size_class(axis)} AS _size_{axis}" for axis in POINT)
        )
        size_classes = aggregate(
            classified.groupBy("_size_x", "_size_y"),
            "count(*) AS rows",
            f"{total_bytes(rectangles)} AS bytes",
        ).collect()
        self.rows = sum(group.rows for group in size_classes)
        if tile_size:
            self._base = [max(math.ceil(math.log2(tile_size)), MIN_TILE_EXPONENT)] * 2
        else:
            self._base = _base_exponents(
                size_classes, replication_budget_bytes(rectangles.sparkSession)
            )
        # Estimated bytes per layer after tiling. An empty table has one empty layer.
        self._bytes: Counter[Layer] = Counter({} if size_classes else {(0, 0): 0})
        for group in size_classes:
            self._bytes[
                tuple(map(_layer_step, group[:2], self._base))
            ] += _estimate_tiled_bytes([group], self._base)

    @property
    def is_small(self) -> bool:
        """Whether the tiled rectangles can be broadcast, which avoids shuffling the points."""
        return fits_broadcast(self.rectangles.sparkSession, sum(self._bytes.values()))

    def join(
        self, points: DataFrame, point: Point = POINT, condition: str = "true"
    ) -> DataFrame:
        """Return the pairs where the rectangle contains ``point`` and the additional ``condition`` holds.

        As many layers as fit are broadcast, to avoid reshuffling the points for a few outlier rectangles.
        """
        layers_by_size = sorted(self._bytes, key=self._bytes.get)
        num_broadcast = sum(
            fits_broadcast(points.sparkSession, size)
            for size in accumulate(sorted(self._bytes.values()))
        )
        predicate = f"{contains(BOUNDS, point)} AND ({condition})"
        groups = filter(
            None, (layers_by_size[:num_broadcast], layers_by_size[num_broadcast:])
        )
        return reduce(
            DataFrame.unionByName,
            (self._join_layers(points, point, layers, predicate) for layers in groups),
        )

    def uncovered(self, points: DataFrame) -> DataFrame:
        """Return the points that are not contained in any rectangle."""
        for layer in sorted(self._bytes):
            points = self._join_layers(
                points, POINT, [layer], contains(BOUNDS, POINT), "left_anti"
            )
        return points

    def with_least(
        self, rows: DataFrame, point: Point, value_expr: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the minimum ``value_expr`` of the rectangles containing each row's point, or null.

        Each row joins to one sorted list of rectangles per layer, so no aggregation is needed afterwards. The caller
        must ensure that no tile has too many rectangles.
        """
        first_match = f"get(filter(_listed, box -> {contains(Box.columns('box.'), point)}), 0).value"
        for index, layer in enumerate(sorted(self._bytes)):
            collect_expr = f"sort_array(collect_list(struct({value_expr} AS value, {', '.join(BOUNDS)}))) AS _listed"
            lookup = aggregate(self._tiles([layer]).groupBy("_tile"), collect_expr)
            keyed = rows.selectExpr(
                "*",
                f"{tile_key(point, self._sides(layer), _layer_number(layer))} AS _tile",
            )
            min_value = expr(
                f"least({output_col}, {first_match})" if index else first_match
            )
            rows = (
                left_join_lookup(keyed, lookup, ["_tile"])
                .withColumn(output_col, min_value)
                .drop("_tile", "_listed")
            )
        return rows

    def has_tile_above(self, rows: int) -> bool:
        """Estimate from a sample whether any tile has more than ``rows`` rectangles."""
        if self.rows <= rows:
            return False
        fraction = SAMPLED_PER_BLOCK / max(rows, SAMPLED_PER_BLOCK)
        sample_counts = (
            self._tiles(list(self._bytes))
            .sample(fraction, seed=0)
            .groupBy("_tile")
            .count()
        )
        return not sample_counts.filter(f"count > {rows * fraction}").isEmpty()

    def intersecting_pairs(self, key: str) -> DataFrame:
        """Return each unordered pair of intersecting rectangles once, with columns prefixed ``left_`` and ``right_``.

        Each pair of layers is joined on its own grid, using the larger tile size on each axis. To deduplicate, a
        match is kept only on the tile with the lower-left corner of its intersection. ``key`` must be a unique column.
        """
        layer_pairs = list(combinations_with_replacement(sorted(self._bytes), 2))

        def build_join_side(side: int, prefix: str, *extra_cols: str) -> DataFrame:
            pair_structs = ", ".join(
                f"struct({pair_id}, {_layer_number(layers[side])}, {layers[0] == layers[1]},"
                f" {', '.join(self._sides(tuple(map(max, *layers))))})"
                for pair_id, layers in enumerate(layer_pairs)
            )
            replicated = self.rectangles.selectExpr(
                "*",
                f"inline(array({pair_structs})) AS (_meeting, _invited, _same_layer, _side_x, _side_y)",
            )
            layer_rows = replicated.filter(
                f"_invited = {_layer_number(self._own_layer())}"
            )
            return explode_tiles(layer_rows, _EXTENTS, "_meeting").selectExpr(
                "_tile",
                *extra_cols,
                *(f"{name} AS {prefix}{name}" for name in self.rectangles.columns),
            )

        left = Box.columns("left_")
        right = Box.columns("right_")
        predicate = (
            f"{intersects(left, right)} AND (left_{key} < right_{key} OR NOT _same_layer)"
            f" AND {tile_key(intersection(left, right)[:2], _SIDES, '_meeting')} = _tile"
        )
        helper_cols = ("_meeting", "_same_layer", *_SIDES)
        size = sum(self._bytes[layer] for _, layer in layer_pairs)
        return join_on_tiles(
            build_join_side(0, "left_", *helper_cols),
            build_join_side(1, "right_"),
            size,
            predicate,
        ).drop(*helper_cols)

    def _own_layer(self) -> list[str]:
        """Return SQL expressions that compute each row's :func:`_layer_step`, one per axis."""
        return [
            f"(greatest({_size_class(axis)} - {base} - 1, 0) DIV {_LAYER_BITS})"
            for axis, base in zip(POINT, self._base)
        ]

    def _sides(self, layer: Sequence[int | str]) -> list[str]:
        return [
            f"pow(2, {base} + {_LAYER_BITS} * {step})"
            for base, step in zip(self._base, layer)
        ]

    def _tiles(self, layers: Sequence[Layer]) -> DataFrame:
        """Explode the rectangles in the given layers into one row per tile they touch."""
        row_layer = self._own_layer()
        side_exprs = (
            f"{side} AS {name}" for name, side in zip(_SIDES, self._sides(row_layer))
        )
        with_layer = self.rectangles.selectExpr(
            "*", f"{_layer_number(row_layer)} AS _layer", *side_exprs
        )
        if len(layers) < len(self._bytes):
            with_layer = with_layer.filter(
                f"_layer IN ({', '.join(map(_layer_number, layers))})"
            )
        return explode_tiles(with_layer, _EXTENTS, "_layer").drop("_layer", *_SIDES)

    def _join_layers(
        self,
        points: DataFrame,
        point: Point,
        layers: Sequence[Layer],
        condition: str,
        how: JoinType = "inner",
    ) -> DataFrame:
        keys = [
            tile_key(point, self._sides(layer), _layer_number(layer))
            for layer in layers
        ]
        key_expr = keys[0] if len(keys) == 1 else f"explode(array({', '.join(keys)}))"
        size = sum(self._bytes[layer] for layer in layers)
        return join_on_tiles(
            points.selectExpr("*", f"{key_expr} AS _tile"),
            self._tiles(layers),
            size,
            condition,
            how,
        )


def _size_class(axis: str) -> str:
    """Return SQL for the exponent of the smallest power of two that is at least the rectangle's side length."""
    side = f"greatest(max_{axis} - min_{axis}, pow(2, {MIN_TILE_EXPONENT}))"
    return f"IF({side} > pow(2, {_MAX_EXPONENT}), {_INFINITE_EXPONENT}, ceil(log2({side})))"


def _layer_step(size: int, base: int) -> int:
    return max(size - base - 1, 0) // _LAYER_BITS


def _layer_number(layer: Sequence[int | str]) -> str:
    return f"(256 * {layer[0]} + {layer[1]})"


def _estimate_tiled_bytes(size_classes: Sequence[Row], base: Sequence[int]) -> int:
    """Return an upper bound on the size in bytes of the rectangles after replication across tiles."""

    def max_tiles_per_axis(size: int, base_exponent: int) -> int:
        return (
            2
            ** max(
                size - base_exponent - _LAYER_BITS * _layer_step(size, base_exponent), 0
            )
            + 1
        )

    return sum(
        group.bytes * math.prod(map(max_tiles_per_axis, group[:2], base))
        for group in size_classes
    )


def _base_exponents(size_classes: Sequence[Row], min_budget_bytes: float) -> list[int]:
    """Choose the size exponents of the finest tiles.

    Tiles start at a quarter of the median side length and grow until replication fits the budget.
    """
    if not size_classes:
        return [0, 0]
    total_rows = sum(group.rows for group in size_classes)
    base = []
    for axis in range(2):
        ordered = sorted(size_classes, key=lambda group: group[axis])
        cumulative_rows = accumulate(group.rows for group in ordered)
        base.append(
            next(
                group[axis]
                for group, count in zip(ordered, cumulative_rows)
                if 2 * count >= total_rows
            )
            - 2
        )
    budget = max(
        _MEAN_TILES * sum(group.bytes for group in size_classes), min_budget_bytes
    )
    while _estimate_tiled_bytes(size_classes, base) > budget:
        base = [exponent + 1 for exponent in base]
    return base
