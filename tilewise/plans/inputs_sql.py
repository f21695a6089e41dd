"""Shared expressions and CTEs for the DuckDB reference queries.

These share no logic with the operators: joins compare rows directly, and cubes are dense where possible.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\x00-\x20]*"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def number(expr: str) -> str:
    value = f"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}$', 1) AS DOUBLE)"
    return f"nullif(nullif({value}, 'inf'::DOUBLE), '-inf'::DOUBLE)"


def parse_coordinate(expr: str, position: int) -> str:
    return number(f"split_part({expr}, ',', {position})")


def parse_trip_coordinate(expr: str, position: int) -> str:
    return parse_coordinate(f"translate({expr}, '()', '')", position)


def time(expr: str) -> str:
    value = f"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}({_TIMESTAMP_PATTERN}){_WHITESPACE_PATTERN}$', 1) AS TIMESTAMP)"
    return f"CASE WHEN year({value}) >= 1 THEN {value} END"


def is_blank(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{_WHITESPACE_PATTERN}'), true)"


def distance(a: str, b: str) -> str:
    return (
        f"sqrt(({a}.x - {b}.x) * ({a}.x - {b}.x) + ({a}.y - {b}.y) * ({a}.y - {b}.y))"
    )


def within_distance(a: str, b: str, radius: float) -> str:
    """Build a distance predicate. The wider range on x is only a prefilter that lets DuckDB skip most comparisons."""
    return f"{a}.x >= {b}.x - {2 * radius} AND {a}.x <= {b}.x + {2 * radius} AND {distance(a, b)} <= {radius}::DOUBLE"


def inside(point: str, box: str) -> str:
    return f"({point}.x BETWEEN {box}.min_x AND {box}.max_x AND {point}.y BETWEEN {box}.min_y AND {box}.max_y)"


def _points_cte(name: str, table: str, key: str) -> str:
    return f"""{name} AS MATERIALIZED (
    SELECT * FROM (SELECT {key}, {parse_coordinate("point", 1)} AS x, {parse_coordinate("point", 2)} AS y FROM {table})
    WHERE x IS NOT NULL AND y IS NOT NULL)"""


def _boxes_cte(name: str, table: str) -> str:
    corners = ", ".join(
        f"{parse_coordinate('rectangle', position)} AS {c}"
        for position, c in enumerate(("x1", "y1", "x2", "y2"), 1)
    )
    return f"""{name} AS MATERIALIZED (
    SELECT * EXCLUDE (x1, y1, x2, y2), least(x1, x2) AS min_x, least(y1, y2) AS min_y,
           greatest(x1, x2) AS max_x, greatest(y1, y2) AS max_y
    FROM (SELECT *, {corners} FROM {table})
    WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL)"""


def _rides_cte(name: str, source: str, kept: str) -> str:
    return f"""{name} AS (
    SELECT {kept}, {time("pickup_time")} AS ts, {time("dropoff_time")} AS end_ts,
           {parse_trip_coordinate("pickup_point", 1)} AS x, {parse_trip_coordinate("pickup_point", 2)} AS y,
           {parse_trip_coordinate("dropoff_point", 1)} AS end_x, {parse_trip_coordinate("dropoff_point", 2)} AS end_y
    FROM {source})"""


POINTS = _points_cte("point_rows", "points", "point_id")
SITES = _points_cte("site_rows", "sites", "site_id")
STANDS = _points_cte("stand_rows", "stands", "stand_id")
RECTANGLES = _boxes_cte("boxes", "rectangles")
ZONES = f"{_boxes_cte('zone_rows', 'zones')}, zone_list AS (SELECT *, count(*) AS listings FROM zone_rows GROUP BY ALL)"

RIDES = _rides_cte("rides", "trips", "trip_id, source_file, passengers")
PICKUPS = f"""{RIDES},
pickups AS MATERIALIZED (SELECT trip_id, source_file, ts, x, y FROM rides WHERE x IS NOT NULL AND y IS NOT NULL),
timed AS (SELECT * FROM pickups WHERE ts IS NOT NULL)"""

LINES = _rides_cte(
    "lines",
    """(SELECT *, split_part(line, ';', 2) AS pickup_time, split_part(line, ';', 3) AS dropoff_time,
               split_part(line, ';', 6) AS pickup_point, split_part(line, ';', 9) AS dropoff_point FROM trip_lines)""",
    "line_id, received_at, line",
)

IN_CITY = (
    "floor(x / 1e-2) BETWEEN -7450 AND -7370 AND floor(y / 1e-2) BETWEEN 4050 AND 4090"
)
CITY_RIDES = f"""{RIDES},
city_rides AS MATERIALIZED (
    FROM rides WHERE ts IS NOT NULL AND {IN_CITY}
    AND floor(end_x / 1e-2) BETWEEN -7450 AND -7370 AND floor(end_y / 1e-2) BETWEEN 4050 AND 4090)"""
IN_QUERY_RECTANGLE = (
    "x BETWEEN -93.63173e0 AND -93.359203e0 AND y BETWEEN 33.0183e0 AND 33.219456e0"
)
DISTANCE_TO_QUERY_LOCATION = "sqrt((x + 88.331492e0) * (x + 88.331492e0) + (y - 32.324142e0) * (y - 32.324142e0))"
PERIOD_DAY = "ts::DATE - DATE '2011-11-30'"
CITY_SQUARES = "squares AS (SELECT x::INT AS x, y::INT AS y FROM range(-7450, -7369) xs(x), range(4050, 4091) ys(y))"


def gi_star(neighborhood_sum: str, neighborhood_size: str, num_cells: str) -> str:
    denominator = f"stddev * sqrt(({num_cells}::DOUBLE * {neighborhood_size} - {neighborhood_size} * {neighborhood_size}) / nullif({num_cells} - 1, 0))"
    return (
        f"({neighborhood_sum} - mean * {neighborhood_size}) / nullif({denominator}, 0)"
    )


def cube(
    source: str = "timed",
    layer: str = "day(ts)",
    layers: tuple[int, int] = (1, 31),
    group: str = "0",
    weight: str = "1",
    scale: int = 1,
    empty_cells: bool = False,
) -> str:
    """Build the ``counts``, ``moments``, ``scores`` and ``ranked`` CTEs for a space-time cube per group ``g``.

    The spatial cell size is ``0.01 / scale`` degrees.
    """
    bounds = {
        "x": (-7450 * scale, -7370 * scale),
        "y": (4050 * scale, 4090 * scale),
        "z": layers,
    }
    num_cells = (
        "("
        + " * ".join(f"{high - low + 1}::BIGINT" for low, high in bounds.values())
        + ")"
    )
    in_grid = " AND ".join(
        f"{axis} BETWEEN {low} AND {high}" for axis, (low, high) in bounds.items()
    )
    axis_ranges = ", ".join(
        f"range({low}, {high + 1}) {axis}s({axis})"
        for axis, (low, high) in bounds.items()
    )
    centers = (
        f"(SELECT 0 AS g, x::INT AS x, y::INT AS y, z::INT AS z FROM {axis_ranges})"
        if empty_cells
        else "counts"
    )
    cell_size = f"{1 / (100 * scale)}e0"
    return f"""
counts AS MATERIALIZED (
    SELECT g, x::INT AS x, y::INT AS y, z::INT AS z, sum(w)::BIGINT AS n
    FROM (SELECT {group} AS g, floor(x / {cell_size}) AS x, floor(y / {cell_size}) AS y, {layer} AS z, {weight} AS w
          FROM {source})
    WHERE {in_grid} GROUP BY g, x, y, z),
moments AS (
    SELECT g, sum(n) / {num_cells} AS mean, sqrt(greatest(sum(n::DOUBLE * n) / {num_cells} - mean * mean, 0)) AS stddev
    FROM counts GROUP BY g),
blocks AS (
    SELECT g, cx AS x, cy AS y, cz AS z, coalesce(sum(n), 0)::BIGINT AS block_sum, count(*)::INT AS block_cells
    FROM (SELECT g, x AS cx, y AS cy, z AS cz, x + i AS x, y + j AS y, z + k AS z
          FROM {centers}, range(-1, 2) a(i), range(-1, 2) b(j), range(-1, 2) c(k))
    LEFT JOIN counts USING (g, x, y, z) WHERE {in_grid} GROUP BY g, cx, cy, cz),
scores AS MATERIALIZED (
    SELECT g, x, y, z, coalesce(n, 0) AS n, block_sum, block_cells,
           {gi_star("block_sum", "block_cells", num_cells)} AS gi_star
    FROM blocks LEFT JOIN counts USING (g, x, y, z) JOIN moments USING (g)),
ranked AS (
    SELECT (row_number() OVER (PARTITION BY g ORDER BY gi_star DESC NULLS LAST, x, y, z))::INT AS position, *
    FROM scores QUALIFY position <= 50)"""
