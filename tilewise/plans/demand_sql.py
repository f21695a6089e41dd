"""DuckDB reference queries for ``plans.demand``."""

from tilewise.plans.inputs_sql import (
    IN_CITY,
    PICKUPS,
    STANDS,
    distance,
    within_distance,
)

KERNEL_DENSITY = f"""
WITH {PICKUPS},
nodes AS (
    SELECT x AS px, y AS py, floor(x / 2e-3) + i AS nx, floor(y / 2e-3) + j AS ny
    FROM pickups, range(-3, 5) a(i), range(-3, 5) b(j)),
gaps AS (
    SELECT nx, ny, sqrt((px - nx * 2e-3) * (px - nx * 2e-3) + (py - ny * 2e-3) * (py - ny * 2e-3)) AS d
    FROM nodes WHERE nx BETWEEN -37250 AND -36850 AND ny BETWEEN 20250 AND 20450)
SELECT nx::INT AS x, ny::INT AS y, sum(pow(1 - pow(d / 5e-3, 2), 2)) AS intensity
FROM gaps WHERE d < 5e-3 GROUP BY nx, ny HAVING intensity >= 1e-3
"""

CELL_PYRAMID = f"""
WITH {PICKUPS}
SELECT level::INT AS level, floor(floor(x / 1e-3) / pow(2, level))::INT AS x,
       floor(floor(y / 1e-3) / pow(2, level))::INT AS y, count(*) AS n
FROM pickups, range(8) levels(level) WHERE abs(x) <= 180 AND abs(y) <= 90 GROUP BY 1, 2, 3
"""

ADAPTIVE_GRID = f"""
WITH RECURSIVE {PICKUPS},
tiles AS MATERIALIZED (
    SELECT depth::INT AS depth, floor(i / pow(2, 13 - depth))::INT AS x, floor(j / pow(2, 13 - depth))::INT AS y,
           count(*) AS n
    FROM (SELECT floor(x / 1e-4) + 745000 AS i, floor(y / 1e-4) - 405000 AS j FROM pickups), range(14) depths(depth)
    WHERE i BETWEEN 0 AND 8191 AND j BETWEEN 0 AND 8191 GROUP BY 1, 2, 3),
reached AS (
    SELECT * FROM tiles WHERE depth = 0
    UNION ALL
    SELECT c.* FROM reached p JOIN tiles c ON c.depth = p.depth + 1 AND c.x // 2 = p.x AND c.y // 2 = p.y
    WHERE p.n > 100)
SELECT * FROM reached WHERE n <= 100 OR depth = 13
"""

DENSITY_PEAK_BASINS = f"""
WITH RECURSIVE {PICKUPS},
tiles AS MATERIALIZED (
    SELECT floor(x / 1e-3)::INT AS x, floor(y / 1e-3)::INT AS y, count(*) AS n FROM pickups
    WHERE {IN_CITY} GROUP BY 1, 2),
best AS MATERIALIZED (
    SELECT a.x, a.y, b.x AS to_x, b.y AS to_y, a.x = b.x AND a.y = b.y AS is_peak
    FROM (FROM tiles, range(-1, 2) p(i), range(-1, 2) q(j)) a JOIN tiles b ON b.x = a.x + i AND b.y = a.y + j
    QUALIFY row_number() OVER (PARTITION BY a.x, a.y ORDER BY b.n DESC, b.x, b.y) = 1),
walks AS (
    SELECT x, y, n, x AS peak_x, y AS peak_y, 0 AS moves FROM tiles
    UNION ALL
    SELECT w.x, w.y, n, to_x, to_y, moves + 1 FROM walks w JOIN best b ON b.x = peak_x AND b.y = peak_y
    WHERE NOT is_peak)
SELECT w.* FROM walks w JOIN best b ON b.x = peak_x AND b.y = peak_y WHERE is_peak
"""

PICKUP_SPACE_TIME_NEIGHBORS = f"""
WITH {PICKUPS},
slotted AS (SELECT *, epoch(ts) AS second, floor(epoch(ts) / 600) AS slot FROM timed)
SELECT a.trip_id, count(*) - 1 AS neighbors
FROM (FROM slotted, range(-1, 2) steps(i)) a JOIN slotted b ON b.slot = a.slot + i
WHERE abs(a.second - b.second) <= 600 AND {distance("a", "b")} <= 1e-3 GROUP BY a.trip_id
"""

STAND_CATCHMENTS = f"""
WITH {PICKUPS}, {STANDS},
pairs AS (
    SELECT stand_id, {distance("p", "s")} AS d,
           row_number() OVER (PARTITION BY trip_id ORDER BY d, stand_id) = 1 AS nearest
    FROM pickups p JOIN stand_rows s ON {within_distance("p", "s", 0.005)})
SELECT stand_id, count(d) AS nearby, count(d) FILTER (nearest) AS assigned, avg(d) FILTER (nearest) AS mean_distance
FROM stand_rows LEFT JOIN pairs USING (stand_id) GROUP BY stand_id
"""
