"""Exact point-in-polygon and polygon intersection joins.

Coordinates are integers with absolute value below 2 ** 30, such as the microdegrees returned by :func:`snap`. The
geometric predicates therefore have no rounding error, and points on an edge are detected exactly.

Polygons are indexed on a tile grid. A tile that no edge touches is entirely inside or outside, so its points need no
test. A boundary tile stores only its own edges and whether its lower-left corner is inside. A point is inside if the
path from that corner crosses an even number of those edges, or an odd number if the corner is outside. The cost per
point therefore does not grow with the size of the polygon.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tilewise.functions import wkt
from tilewise.functions.geometry import (
    POINT,
    Point,
    Segment,
    contains,
    is_left_when_nudged,
    turn,
)
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.prepare import invalid_row_sql
from tilewise.operators.segments import crossing_pairs
from tilewise.operators.tiles import explode_segment_tiles, assign_tile_levels
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics

UNITS_PER_DEGREE = 1_000_000

# Below this limit, the product of two coordinate differences cannot overflow.
COORDINATE_LIMIT = 2**30

# Approximate polygon width in tiles. The square root of the vertex count is used instead if it is larger.
_TILES_ACROSS = 16

_EDGE = Segment.columns()
_ENDPOINTS_SQL = "a.x AS x1, a.y AS y1, ring[(i + 1) % size(ring)].x AS x2, ring[(i + 1) % size(ring)].y AS y2"
_EXPLODE_EDGES_SQL = f"inline(flatten(transform(rings, ring -> transform(ring, (a, i) -> struct({_ENDPOINTS_SQL})))))"
_TILE = ["_level", "_band", "_column"]


def prepare_polygons(
    df: DataFrame, column: str = "polygon", strict: bool = False
) -> DataFrame:
    """Parse a WKT column into ``rings`` in microdegrees. The WKT column is kept because it identifies the zone.

    Rows that are malformed or have a coordinate beyond 1,073 degrees are dropped, or fail the job if ``strict``.
    """
    in_range = f"forall(flatten(_rings), at -> greatest(abs(double(at.x)), abs(double(at.y))) < {COORDINATE_LIMIT})"
    parsed = df.selectExpr("*", f"{wkt.rings(column, UNITS_PER_DEGREE)} AS _rings")
    return parsed.selectExpr(
        "* EXCEPT (_rings)",
        f"explode(IF({in_range}, array(_rings), {invalid_row_sql('polygon', column, strict)})) AS rings",
    )


def snap(
    rows: DataFrame,
    units_per_degree: int = UNITS_PER_DEGREE,
    axes: Sequence[str] = POINT,
) -> DataFrame:
    """Snap the ``axes`` columns to an integer grid, rounding half up. Drop rows with null or non-finite coordinates."""
    snapped_exprs = (
        f"{wkt.snap_to_grid(axis, units_per_degree)} AS {axis}" for axis in axes
    )
    return rows.filter(is_finite(*axes)).selectExpr(
        f"* EXCEPT ({', '.join(axes)})", *snapped_exprs
    )


def ring_area(ring: str) -> str:
    """Return SQL for the signed area of an array of ``(x, y)`` vertices. Clockwise rings have negative area."""
    fan_edge = Segment(Point.columns(f"{ring}[0]."), Point.columns(f"{ring}[i - 1]."))
    triangles = f"transform({ring}, (corner, i) -> IF(i = 0, 0, {turn(fan_edge, Point.columns('corner.'))}))"
    return f"(aggregate({triangles}, 0L, (total, twice) -> total + twice) / 2)"


def ring_to_wkt(ring: str) -> str:
    """Return SQL that formats the vertices as a WKT coordinate list: ``x y,x y,...``."""
    return (
        f"array_join(transform({ring}, corner -> concat(corner.x, ' ', corner.y)), ',')"
    )


def polygon_edges(polygons: DataFrame, key: str) -> DataFrame:
    """Explode polygons into one ``(key, x1, y1, x2, y2)`` row per edge of each ring."""
    return polygons.selectExpr(key, _EXPLODE_EDGES_SQL)


def polygon_join(
    points: DataFrame, polygons: DataFrame, key: str, closed: bool = True
) -> DataFrame:
    """Join each point, with all its columns, to the ``key`` of every polygon that contains it, boundary included.

    Each polygon has a unique ``key`` and ``rings``, which are arrays of ``(x, y)`` vertices in either winding order.
    Rings may be concave or self-intersecting. The even-odd rule determines the interior, which allows holes. A ring
    with two vertices or one contains only that segment or point.

    If ``closed`` is false, a point on an edge belongs to the region east of it, or north of a horizontal edge.
    Districts with shared boundaries then contain each point exactly once.
    """
    tiles, metrics = checkpoint_with_metrics(
        polygon_tiles(polygons, key), levels="collect_set(_level)"
    )
    levels = ", ".join(map(str, metrics.levels or [0]))
    tiled_points = points.selectExpr(
        "*", f"explode(array({levels})) AS _level"
    ).selectExpr(
        "*",
        "shiftright(bigint(y), _level) AS _band",
        "shiftright(bigint(x), _level) AS _column",
    )
    pairs = balanced_join(
        tiled_points,
        tiles,
        _TILE,
        metrics.bytes,
        f"size(_edges) = 0 OR {_is_inside_border_tile(closed)}",
    )
    return pairs.drop(*_TILE, "_is_corner_inside", "_edges")


def polygon_zone_counts(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the points, given in degrees, in each distinct zone from :func:`prepare_polygons`.

    Return ``(polygon, points)``, with a count of 0 for empty zones.
    """
    distinct_zones = zones.select("polygon", "rings").dropDuplicates(["polygon"])
    zones_with_id = checkpoint(
        distinct_zones.selectExpr("*", "monotonically_increasing_id() AS zone")
    )
    counts = (
        polygon_join(snap(points.select(*POINT)), zones_with_id, "zone")
        .groupBy("zone")
        .count()
    )
    return zones_with_id.join(counts, "zone", "left").selectExpr(
        "polygon", "coalesce(count, 0) AS points"
    )


def intersecting_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Return the keys of each intersecting polygon pair, prefixed ``left_`` (the lower key) and ``right_``.

    ``kind`` is ``border`` if the boundaries cross or touch. Otherwise it is ``nested``: an entire ring of one lies
    inside the other, so testing one vertex per ring is enough. A polygon inside another's hole does not intersect it.
    """
    polygons = checkpoint(polygons.select(key, "rings"))
    pair_keys = [f"left_{key}", f"right_{key}"]
    border_pairs = crossing_pairs(polygon_edges(polygons, key), key).selectExpr(
        *pair_keys, "true AS is_border"
    )
    vertices = polygons.selectExpr(
        f"{key} AS _own", "inline(flatten(transform(rings, ring -> slice(ring, 1, 1))))"
    )
    contained = polygon_join(vertices, polygons, key).filter(f"_own != {key}")
    pairs = border_pairs.union(
        contained.selectExpr(f"least(_own, {key})", f"greatest(_own, {key})", "false")
    )
    return aggregate(
        pairs.groupBy(*pair_keys), "IF(bool_or(is_border), 'border', 'nested') AS kind"
    )


def polygon_tiles(polygons: DataFrame, key: str) -> DataFrame:
    """Return the tiles covering each polygon, with ``_is_corner_inside`` and ``_edges`` (empty for interior tiles)."""
    extent = f"greatest({', '.join(f'array_max(_all.{axis}) - array_min(_all.{axis})' for axis in POINT)}, 1)"
    sized = polygons.selectExpr(key, "rings", "flatten(rings) AS _all").selectExpr(
        key,
        "rings",
        f"ceil(log2({extent} / greatest(sqrt(size(_all)), {_TILES_ACROSS}))) AS _wanted",
    )
    edges = assign_tile_levels(sized, "_wanted").selectExpr(
        key, "_level", "shiftleft(1L, _level) AS _side", _EXPLODE_EDGES_SQL
    )
    edge_tiles = explode_segment_tiles(edges, _EDGE, "_side", "1").selectExpr(
        key, *_TILE, "struct(x1, y1, x2, y2) AS _edge"
    )
    scanline_events = aggregate(
        edge_tiles.unionByName(
            _find_band_crossing_tiles(edges).select(key, *_TILE),
            allowMissingColumns=True,
        ).groupBy(key, *_TILE),
        "count_if(_edge IS NULL) AS _crossings",
        "collect_list(_edge) AS _edges",
    )
    band_window = f"OVER (PARTITION BY {key}, _band ORDER BY _column)"
    with_parity = scanline_events.selectExpr(
        "*",
        f"sum(_crossings) {band_window} % 2 = 1 AS _is_corner_inside",
        f"lead(_column) {band_window} AS _next",
    )
    filled = with_parity.filter("_is_corner_inside OR size(_edges) > 0").selectExpr(
        "*",
        "explode(sequence(0, IF(_is_corner_inside, _next - _column - 1, 0))) AS _step",
    )
    return filled.selectExpr(
        key,
        "_level",
        "_band",
        "_column + _step AS _column",
        "_is_corner_inside",
        "IF(_step = 0, _edges, array()) AS _edges",
    )


def _find_band_crossing_tiles(edges: DataFrame) -> DataFrame:
    """For each edge crossing the bottom of a tile band, find the first tile whose corner is right of the crossing."""
    crossings = edges.selectExpr(
        "*",
        "explode(sequence(shiftright(bigint(y1), _level), shiftright(bigint(y2), _level))) AS _band",
    ).filter("(y1 > _band * _side) != (y2 > _band * _side)")
    numerator = "abs(_band * _side - y1) * (x2 - x1)"
    denominator = "abs(y2 - y1)"
    ceil_x = f"x1 + ({numerator} + pmod(-{numerator}, {denominator})) DIV {denominator}"
    return crossings.selectExpr(
        "*", f"shiftright({ceil_x} + _side - 1, _level) AS _column"
    )


def _is_inside_border_tile(closed: bool) -> str:
    """Return the SQL point-in-polygon predicate for a boundary tile.

    Edge crossings are counted along a path that runs up from the tile's corner and then right to the point. The path
    is symbolically perturbed to the right, and by a much smaller amount upwards, so that its points never lie on an
    edge or level with a vertex. If ``closed``, points on an edge are accepted before this test.
    """
    edge = Segment.columns("edge.")
    (ax, ay), (bx, by) = edge
    corner = Point("shiftleft(_column, _level)", "shiftleft(_band, _level)")
    waypoint = Point(corner.x, "y")
    is_left = partial(is_left_when_nudged, edge)
    crosses_up = f"(({ax} > {corner.x}) != ({bx} > {corner.x}) AND {is_left(corner)} != {is_left(waypoint)})"
    crosses_right = (
        f"(({ay} > y) != ({by} > y) AND {is_left(waypoint)} != {is_left(POINT)})"
    )
    is_on_edge = f"exists(_edges, edge -> {turn(edge, POINT)} = 0 AND {contains(edge.bounds, POINT)})"
    is_inside = f"aggregate(_edges, _is_corner_inside, (is_inside, edge) -> is_inside != ({crosses_up} != {crosses_right}))"
    return f"{is_on_edge} OR {is_inside}" if closed else is_inside
