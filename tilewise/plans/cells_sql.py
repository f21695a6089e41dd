"""DuckDB reference queries for ``plans.cells``."""

from tilewise.plans.geometry_sql import CONNECTED_COMPONENTS
from tilewise.plans.inputs_sql import (
    CITY_SQUARES,
    IN_CITY,
    PERIOD_DAY,
    PICKUPS,
    RIDES,
    cube,
    number,
)

_SQUARE_COLUMNS = ", ".join(
    f"CASE WHEN p.x + p.y IS NOT NULL"
    f" THEN least(greatest(floor(p.{axis} / 1e-2), -2147483648), 2147483647)::INT END AS {axis}"
    for axis in "xy"
)
_MONTH_CUBE = f"WITH {PICKUPS}, {cube()}"
_DENSE_PERIOD_CUBE = cube(layer=PERIOD_DAY, layers=(1, 122), empty_cells=True)
_HOTTEST = "SELECT position, x, y, z, n, gi_star FROM ranked"

PREPARE_PICKUPS = f"WITH {PICKUPS} SELECT trip_id, ts, x, y FROM pickups"

ASSIGN_CELLS = (
    f"WITH {PICKUPS} SELECT trip_id, {_SQUARE_COLUMNS}, day(ts)::INT AS z FROM timed p"
)

ASSIGN_CELLS_DAY_OF_YEAR = f"WITH {PICKUPS} SELECT trip_id, {_SQUARE_COLUMNS}, dayofyear(ts)::INT AS z FROM timed p"

SQL_CALCULATE_XYZ = (
    f"WITH {RIDES} SELECT trip_id, {_SQUARE_COLUMNS}, day(ts)::INT AS z FROM rides p"
)

CLIP_TO_GRID = f"SELECT * FROM ({ASSIGN_CELLS}) WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090"

CELL_COUNTS = f"SELECT x, y, z, count(*) AS n FROM ({CLIP_TO_GRID}) GROUP BY x, y, z"

OCCUPIED_CELLS = f"SELECT DISTINCT x, y, z FROM ({CLIP_TO_GRID})"

GRID_STATISTICS = f"""
WITH {CITY_SQUARES}
SELECT count(*) AS cells, count(n) AS occupied, coalesce(sum(n), 0)::BIGINT AS pickups,
       avg(coalesce(n, 0)) AS mean, stddev_pop(coalesce(n, 0)) AS stddev
FROM (FROM squares, range(1, 32) days(z)) LEFT JOIN ({CELL_COUNTS}) USING (x, y, z)
"""

NEIGHBOR_WEIGHTS = f"{_MONTH_CUBE} SELECT x, y, z, block_cells FROM scores"

NEIGHBOR_SUMS = f"{_MONTH_CUBE} SELECT x, y, z, n, block_sum, block_cells FROM scores"

GETIS_ORD = (
    f"{_MONTH_CUBE} SELECT x, y, z, n, block_sum, block_cells, gi_star FROM scores"
)

GETIS_ORD_SCORES = f"{_MONTH_CUBE} SELECT x, y, z, n, gi_star FROM scores"

TOP_CELLS = f"{_MONTH_CUBE} {_HOTTEST}"

HOT_CELLS_DAY_OF_YEAR = (
    f"WITH {PICKUPS}, {cube(layer='dayofyear(ts)', layers=(1, 366))} {_HOTTEST}"
)

HOT_CELLS_FINE_GRID = f"""
WITH {PICKUPS}, {cube(layer=f"({PERIOD_DAY} - 1) * 24 + hour(ts)", layers=(0, 2927), scale=10)}
{_HOTTEST}
"""

HOT_CELLS_DROPOFF_PASSENGERS = f"""
WITH {RIDES},
dropoffs AS MATERIALIZED (
    SELECT end_x AS x, end_y AS y, end_ts AS ts, {number("passengers")} AS riders FROM rides
    WHERE riders BETWEEN 1 AND 99 AND riders = floor(riders)),
{cube("dropoffs", weight="riders")}
SELECT position, x, y, z, n AS passengers, gi_star FROM ranked
"""

HOT_CELLS_MONTH_OVERLAP = f"""
WITH {PICKUPS}, {cube(group="strftime(ts, '%Y-%m')")},
months(m) AS (VALUES ('2011-12'), ('2012-01'), ('2012-02'), ('2012-03')),
pairs AS (SELECT a.m AS month_a, b.m AS month_b FROM months a JOIN months b ON a.m < b.m),
listed AS (FROM pairs JOIN ranked ON g IN (month_a, month_b)),
by_cell AS (SELECT month_a, month_b, count(DISTINCT g) - 1 AS shared FROM listed GROUP BY month_a, month_b, x, y, z),
by_square AS (SELECT month_a, month_b, count(DISTINCT g) - 1 AS shared FROM listed GROUP BY month_a, month_b, x, y)
SELECT month_a, month_b, coalesce(shared_cells, 0)::INT AS shared_cells, cell_jaccard, square_jaccard
FROM pairs
NATURAL LEFT JOIN (
    SELECT month_a, month_b, sum(shared) AS shared_cells, avg(shared) AS cell_jaccard FROM by_cell GROUP BY ALL)
NATURAL LEFT JOIN (SELECT month_a, month_b, avg(shared) AS square_jaccard FROM by_square GROUP BY ALL)
"""

HOT_SPOT_TRENDS = f"""
WITH {PICKUPS}, {_DENSE_PERIOD_CUBE},
hot AS (SELECT x, y, count(*)::INT AS hot_days FROM scores WHERE gi_star >= 1.96e0 GROUP BY x, y),
series AS MATERIALIZED (FROM scores JOIN hot USING (x, y)),
signs AS (
    SELECT x, y, sum(sign(b.gi_star - a.gi_star))::INT AS s FROM series a JOIN series b USING (x, y)
    WHERE a.z < b.z GROUP BY x, y),
ties AS (
    SELECT x, y, sum(t * (t - 1) * (2 * t + 5)) AS tied
    FROM (SELECT x, y, count(*) AS t FROM series GROUP BY x, y, gi_star)
    GROUP BY x, y)
SELECT x, y, hot_days, s,
       CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt((122 * 121 * 249 - tied) / 18) END AS trend_z,
       CASE WHEN trend_z >= 1.96e0 THEN 'rising' WHEN trend_z <= -1.96e0 THEN 'falling' ELSE 'steady' END AS trend
FROM hot JOIN signs USING (x, y) JOIN ties USING (x, y)
"""

HOT_REGIONS = f"""
WITH RECURSIVE {PICKUPS}, {_DENSE_PERIOD_CUBE},
hot AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY z, x, y) AS node FROM scores WHERE gi_star >= 1.96e0),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b FROM hot p JOIN hot q
    ON p.z >= q.z - 1 AND p.z <= q.z + 1 AND abs(p.x - q.x) <= 1 AND abs(p.y - q.y) <= 1),
{CONNECTED_COMPONENTS}
SELECT arg_min(x, node) AS x, arg_min(y, node) AS y, min(z) AS z, max(z) AS last_z, count(*) AS cells,
       sum(n)::BIGINT AS pickups, max(gi_star) AS peak_gi_star
FROM hot JOIN labels USING (node) GROUP BY label
"""

_NEIGHBORS_CTE = """
touching AS (
    SELECT a.*, b.d AS other_d
    FROM (FROM deviations, range(-1, 2) p(i), range(-1, 2) q(j) WHERE i != 0 OR j != 0) a
    JOIN deviations b ON a.z = b.z AND a.x + i = b.x AND a.y + j = b.y)"""


def _deviations_cte(source: str, layer_expr: str, num_layers: int) -> str:
    return f"""
counts AS (
    SELECT floor(x / 1e-2) AS x, floor(y / 1e-2) AS y, {layer_expr} AS z, count(*) AS n
    FROM {source} WHERE {IN_CITY} GROUP BY ALL),
deviations AS MATERIALIZED (
    SELECT x, y, z, coalesce(n, 0) AS n, coalesce(n, 0) - avg(coalesce(n, 0)) OVER (PARTITION BY z) AS d
    FROM (FROM squares, range(1, {num_layers + 1}) layers(z)) LEFT JOIN counts USING (x, y, z))"""


GLOBAL_MORAN = f"""
WITH {PICKUPS}, {CITY_SQUARES}, {_deviations_cte("timed", PERIOD_DAY, 122)}, {_NEIGHBORS_CTE}
SELECT DATE '2011-11-30' + z::INT AS pickup_date, total::BIGINT AS pickups,
       3321 * mean_product / nullif(spread, 0) AS moran_i
FROM (SELECT z, sum(n) AS total, sum(d * d) AS spread FROM deviations GROUP BY z)
JOIN (SELECT z, avg(d * other_d) AS mean_product FROM touching GROUP BY z) USING (z)
"""

LOCAL_MORAN = f"""
WITH {PICKUPS}, {CITY_SQUARES}, {_deviations_cte("pickups", "1", 1)}, {_NEIGHBORS_CTE}
SELECT x, y, n, d * avg(other_d) / nullif((SELECT avg(d * d) FROM deviations), 0) AS local_i,
       IF(d > 0, 'H', 'L') || IF(avg(other_d) > 1e-9, 'H', 'L') AS quadrant
FROM touching GROUP BY x, y, n, d
"""
