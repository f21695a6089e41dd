"""Spatial SQL functions that operate on raw text.

Catalyst inlines SQL functions, so they work in select lists, filters and join conditions without a
Python worker. A join on ``ST_Contains`` or ``ST_Within`` alone compares every pair of rows. For large
tables, use the ``RANGE_JOIN`` or ``DISTANCE_JOIN`` templates, which join on tile keys and salt skewed
tiles to spread them across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import SparkSession

from tilewise.functions import text
from tilewise.functions.geometry import (
    Box,
    Point,
    contains,
    distance,
    pad_radius,
    tile_index,
)

_POINT_TYPE = "STRUCT<x DOUBLE, y DOUBLE>"
_RECTANGLE_TYPE = "STRUCT<min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE>"

# The tile size ratio between consecutive layers, and the maximum length of a rectangle's side in tiles.
_LAYER_GROWTH, _MOST_TILES = 64, 8

# Tile sizes overflow to infinity from about layer 170.
_MAX_LAYER = 255

# The salted tile join shared by both templates. A tile with over 500 rows on one side is split into blocks. Each row is
# assigned to one block on its own side and replicated for every block on the other, so each pair still matches once
# but the work is spread across tasks. Salting by row position spreads duplicate rows too, and sorting first keeps
# the assignment deterministic across task retries.
_TILE_PAIRS_SQL = """\
busy_tiles AS (
  SELECT tile, greatest(least(ceil(count_if(is_left) / 500), 1000), 1) AS left_blocks,
         greatest(least(ceil(count_if(NOT is_left) / 500), 1000), 1) AS right_blocks
  FROM (SELECT tile, true AS is_left FROM left_tiles UNION ALL SELECT tile, false FROM right_tiles)
  GROUP BY tile HAVING count(*) > 500 ORDER BY left_blocks * right_blocks DESC, tile LIMIT 10000),
left_rows AS (
  SELECT *, pmod(xxhash64(monotonically_increasing_id()), coalesce(left_blocks, 1)) AS own
  FROM (SELECT /*+ BROADCAST(busy_tiles) */ * FROM left_tiles LEFT JOIN busy_tiles USING (tile)
        SORT BY IF(left_blocks > 1, string(item), NULL))),
right_rows AS (
  SELECT *, pmod(xxhash64(monotonically_increasing_id()), coalesce(right_blocks, 1)) AS own
  FROM (SELECT /*+ BROADCAST(busy_tiles) */ * FROM right_tiles LEFT JOIN busy_tiles USING (tile)
        SORT BY IF(right_blocks > 1, string(item), NULL)))
SELECT a.item.*, b.item.*
FROM (SELECT *, explode(sequence(0, coalesce(right_blocks, 1) - 1)) AS other FROM left_rows) a
JOIN (SELECT *, explode(sequence(0, coalesce(left_blocks, 1) - 1)) AS other FROM right_rows) b
  ON a.tile = b.tile AND a.own = b.other AND a.other = b.own"""

# Join each rectangle to the points it contains. Any positive :side gives the same result; a typical rectangle's side
# length is fastest. Each row is wrapped in the struct `item` to avoid column name collisions.
# inline_outer gives the same pairs as inline, but avoids an inferred filter that would compute the tiles twice.
RANGE_JOIN = f"""
WITH tile_layers AS (SELECT collect_set(layer) FROM (SELECT ST_Layer(rectangle, :side) AS layer FROM {{rectangles}})),
left_tiles AS (
  SELECT item, inline_outer(tiles)
  FROM (SELECT struct(*) AS item, ST_RectangleTiles(rectangle, :side) AS tiles FROM {{rectangles}})),
right_tiles AS (
  SELECT item, inline_outer(tiles)
  FROM (SELECT item, ST_PointTiles(item.point, :side, layers) AS tiles
        FROM (SELECT struct(*) AS item, (SELECT * FROM tile_layers) AS layers FROM {{points}}))),
{_TILE_PAIRS_SQL} AND rectangle_contains(a.box, b.place)
"""

# Join each left point to the right points at most :distance away. Self-joins are supported.
DISTANCE_JOIN = f"""
WITH left_tiles AS (
  SELECT item, inline_outer(tiles)
  FROM (SELECT struct(*) AS item, ST_HomeTile(point, :distance) AS tiles FROM {{left}})),
right_tiles AS (
  SELECT item, inline_outer(tiles)
  FROM (SELECT struct(*) AS item, ST_NearbyTiles(point, :distance) AS tiles FROM {{right}})),
{_TILE_PAIRS_SQL} AND point_distance(a.place, b.place) <= :distance
"""


def register_functions(
    spark: SparkSession, strict: bool = False, step: float = 0.01
) -> None:
    """Register these temporary SQL functions in the session:

    ``ST_Contains(rectangle, point)``
        Whether the point ``x,y`` lies inside the rectangle ``x1,y1,x2,y2`` or on its boundary.
    ``ST_Within(point1, point2, distance)``
        Whether two points are at most ``distance`` apart.
    ``CalculateX(point)``, ``CalculateY(point)``, ``CalculateZ(time)``
        A trip's cell indices: its ``(x,y)`` in units of ``step``, and the day of the month.

    Null arguments return null. Malformed text also returns null, or raises an error if ``strict`` is set.

    The underlying typed helpers are registered too: ``parse_point``, ``parse_rectangle``,
    ``parse_time``, ``rectangle_contains``, ``point_distance`` and ``cell_index``.
    """
    register = partial(_create_temp_function, spark)

    def on_parse_error(kind: str) -> str:
        error_expr = (
            f"IF(raw IS NULL, NULL, raise_error(concat('Unreadable {kind}: ', raw)))"
        )
        return error_expr if strict else "NULL"

    x1, y1, x2, y2 = (text.token_as_double("raw", index) for index in range(4))
    register(
        f"parse_point(raw STRING) RETURNS {_POINT_TYPE}",
        f"IF({text.starts_with_numbers('raw', [x1, y1])}, struct({x1}, {y1}), {on_parse_error('point')})",
    )
    register(
        f"parse_rectangle(raw STRING) RETURNS {_RECTANGLE_TYPE}",
        f"IF({text.starts_with_numbers('raw', [x1, y1, x2, y2])},"
        f" struct(least({x1}, {x2}), least({y1}, {y2}), greatest({x1}, {x2}), greatest({y1}, {y2})),"
        f" {on_parse_error('rectangle')})",
    )
    register(
        "parse_time(raw STRING) RETURNS TIMESTAMP_NTZ",
        f"coalesce({text.time('raw')}, {on_parse_error('time')})",
    )
    register(
        f"rectangle_contains(box {_RECTANGLE_TYPE}, place {_POINT_TYPE}) RETURNS BOOLEAN",
        contains(Box.columns("box."), Point.columns("place.")),
    )
    register(
        f"point_distance(a {_POINT_TYPE}, b {_POINT_TYPE}) RETURNS DOUBLE",
        distance(Point.columns("a."), Point.columns("b.")),
    )
    register(
        "cell_index(coordinate DOUBLE) RETURNS INT", tile_index("coordinate", step)
    )

    register(
        "ST_Contains(rectangle STRING, point STRING) RETURNS BOOLEAN",
        "rectangle_contains(parse_rectangle(rectangle), parse_point(point))",
    )
    register(
        "ST_Within(point1 STRING, point2 STRING, distance DOUBLE) RETURNS BOOLEAN",
        "point_distance(parse_point(point1), parse_point(point2)) <= distance",
    )
    trip_point = f"parse_point({text.strip_parentheses('point')})"
    register("CalculateX(point STRING) RETURNS INT", f"cell_index({trip_point}.x)")
    register("CalculateY(point STRING) RETURNS INT", f"cell_index({trip_point}.y)")
    register("CalculateZ(time STRING) RETURNS INT", "dayofmonth(parse_time(time))")


def register_join_functions(
    spark: SparkSession, strict: bool = False, step: float = 0.01
) -> None:
    """Register everything in :func:`register_functions`, plus these for ``RANGE_JOIN`` and ``DISTANCE_JOIN``:

    ``ST_Layer(rectangle, side)``, ``ST_RectangleTiles(rectangle, side)``, ``ST_PointTiles(point, side, layers)``
        The tile layer for a rectangle's size, its ``(tile, box)`` for each tile it intersects on that layer,
        and a point's ``(tile, place)`` on each layer. A point in a rectangle shares exactly one tile with it.
    ``ST_HomeTile(point, distance)``, ``ST_NearbyTiles(point, distance)``
        A point's ``(tile, place)`` for the tile containing it, and for each tile within ``distance`` of it.
    """
    register_functions(spark, strict, step)
    for signature, body in _tile_functions():
        _create_temp_function(spark, signature, body)


def _create_temp_function(spark: SparkSession, signature: str, body: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _tile_functions() -> Iterator[tuple[str, str]]:
    """Yield each join function's signature and body. The ``ST_*`` functions parse text and call a typed helper."""
    box = Box.columns("box.")
    point = Point.columns("place.")

    def axis_level(extent: str) -> str:
        level = f"ceil(log({_LAYER_GROWTH}, {extent} / side / {_MOST_TILES}))"
        return f"int(least(greatest({level}, 0), {_MAX_LAYER}))"

    def tile_sizes(layer: str) -> list[str]:
        return [
            f"(side * pow({_LAYER_GROWTH}, {layer} {operator} {_MAX_LAYER + 1}))"
            for operator in ("DIV", "%")
        ]

    def containing_tile(layer: str, width: str, height: str) -> str:
        return f"struct(xxhash64({layer}, floor(place.x / {width}), floor(place.y / {height})), place)"

    def covering_tiles(
        bounds: Box, layer: str, width: str, height: str, value: str
    ) -> str:
        columns = f"sequence(floor({bounds.min_x} / {width}), floor({bounds.max_x} / {width}))"
        rows = f"sequence(floor({bounds.min_y} / {height}), floor({bounds.max_y} / {height}))"
        return f"flatten(transform({columns}, i -> transform({rows}, j -> struct(xxhash64({layer}, i, j), {value}))))"

    layer = f"{axis_level('(box.max_x - box.min_x)')} * {_MAX_LAYER + 1} + {axis_level('(box.max_y - box.min_y)')}"
    box_tiles_type, point_tiles_type = (
        f"ARRAY<STRUCT<tile BIGINT, {field}>>"
        for field in (f"box {_RECTANGLE_TYPE}", f"place {_POINT_TYPE}")
    )
    yield f"box_layer(box {_RECTANGLE_TYPE}, side DOUBLE) RETURNS INT", f"IF(box IS NULL, NULL, {layer})"
    yield "ST_Layer(rectangle STRING, side DOUBLE) RETURNS INT", "box_layer(parse_rectangle(rectangle), side)"
    yield (
        f"box_tiles_on_layer(box {_RECTANGLE_TYPE}, side DOUBLE, layer INT) RETURNS {box_tiles_type}",
        covering_tiles(box, "layer", *tile_sizes("layer"), "box"),
    )
    yield f"box_tiles(box {_RECTANGLE_TYPE}, side DOUBLE)", "box_tiles_on_layer(box, side, box_layer(box, side))"
    yield "ST_RectangleTiles(rectangle STRING, side DOUBLE)", "box_tiles(parse_rectangle(rectangle), side)"
    yield (
        f"place_tiles(place {_POINT_TYPE}, side DOUBLE, layers ARRAY<INT>) RETURNS {point_tiles_type}",
        f"IF(place IS NULL, NULL, transform(layers, layer -> {containing_tile('layer', *tile_sizes('layer'))}))",
    )
    yield "ST_PointTiles(point STRING, side DOUBLE, layers ARRAY<INT>)", "place_tiles(parse_point(point), side, layers)"

    radius = "greatest(distance, 0D)"
    tile_dims = [f"greatest(2 * {pad_radius(radius)}, 1e-9D)"] * 2
    for name, helper, body in (
        ("ST_HomeTile", "home_tile", f"array({containing_tile('0', *tile_dims)})"),
        (
            "ST_NearbyTiles",
            "nearby_tiles",
            covering_tiles(Box.around(point, radius), "0", *tile_dims, "place"),
        ),
    ):
        yield f"{helper}(place {_POINT_TYPE}, distance DOUBLE) RETURNS {point_tiles_type}", f"IF(place IS NULL, NULL, {body})"
        yield f"{name}(point STRING, distance DOUBLE)", f"{helper}(parse_point(point), distance)"
