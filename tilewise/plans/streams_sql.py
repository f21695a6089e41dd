"""DuckDB SQL queries that reproduce the final results of ``plans.streams``."""

from tilewise.plans.cells_sql import TOP_CELLS
from tilewise.plans.inputs_sql import (
    IN_CITY,
    LINES,
    PICKUPS,
    POINTS,
    RECTANGLES,
    STANDS,
    distance,
    inside,
    within_distance,
    parse_coordinate,
)
from tilewise.plans.zones_sql import ZONED

STREAM_LOAD_TRIPS = f"""
WITH {LINES}
SELECT DISTINCT line_id, ts, x, y, received_at > ts + INTERVAL 24 HOUR AS is_late
FROM lines WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""

STREAM_ZONE_HOURLY_COUNTS = f"""
WITH {ZONED}
SELECT rectangle, date_trunc('hour', ts) AS hour_start, count(*) AS pickups
FROM zoned WHERE ts IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOT_CELLS = TOP_CELLS

STREAM_STAND_ALERTS = f"""
WITH {PICKUPS}, {STANDS}
SELECT stand_id, date_trunc('hour', ts) + to_minutes(15 * (minute(ts) // 15 - back)) AS window_start,
       count(*) AS pickups
FROM timed p JOIN stand_rows s ON {within_distance("p", "s", 0.002)}, range(4) quarters(back)
GROUP BY 1, 2 HAVING count(*) >= 3
"""

STREAM_BUSY_SPELLS = f"""
WITH {PICKUPS},
squared AS (SELECT floor(x / 1e-2)::INT AS x, floor(y / 1e-2)::INT AS y, ts FROM timed WHERE {IN_CITY}),
gaps AS (SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY x, y ORDER BY ts)) AS gap FROM squared),
numbered AS (SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY x, y ORDER BY ts) AS spell FROM gaps)
SELECT x, y, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS pickups
FROM numbered GROUP BY x, y, spell HAVING count(*) >= 2
"""

STREAM_DROPOFF_PICKUP_PAIRS = f"""
WITH {LINES},
starts AS MATERIALIZED (SELECT DISTINCT line_id, ts, x, y FROM lines),
ends AS MATERIALIZED (SELECT DISTINCT line_id, end_ts AS ts, end_x AS x, end_y AS y FROM lines)
SELECT d.line_id AS dropoff_line_id, p.line_id AS pickup_line_id, (epoch(p.ts) - epoch(d.ts))::INT AS wait_seconds
FROM ends d JOIN starts p ON p.ts >= d.ts AND p.ts <= d.ts + INTERVAL 300 SECOND
WHERE d.line_id != p.line_id AND {distance("d", "p")} <= 1e-3
"""

STREAM_RECTANGLE_CROSSINGS = f"""
WITH {POINTS}, {RECTANGLES},
changes AS MATERIALIZED (
    SELECT change_id, point_id, row_number() OVER (PARTITION BY point_id ORDER BY changed_at, change_id) AS step,
           IF(deleted, NULL, {parse_coordinate("point", 1)}) AS x, {parse_coordinate("point", 2)} AS y
    FROM (SELECT DISTINCT * FROM point_changes)),
stays AS MATERIALIZED (
    SELECT point_id, step, rectangle_id
    FROM (SELECT point_id, step, x, y FROM changes UNION ALL SELECT point_id, 0, x, y FROM point_rows) p
    JOIN boxes b ON {inside("p", "b")}),
sides AS (
    SELECT point_id, step, rectangle_id, 'enter' AS side FROM stays
    UNION ALL
    SELECT point_id, step + 1, rectangle_id, 'leave' FROM stays)
SELECT change_id, rectangle_id, point_id, min(side) AS crossing
FROM changes JOIN sides USING (point_id, step) GROUP BY 1, 2, 3 HAVING count(*) = 1
"""

STREAM_POINT_DWELLS = f"""
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT change_id, point_id, changed_at, IF(deleted, NULL, {parse_coordinate("point", 1)}) AS x, {parse_coordinate("point", 2)} AS y,
           row_number() OVER track AS step, lead(changed_at) OVER track AS next_at
    FROM (SELECT DISTINCT * FROM point_changes) WINDOW track AS (PARTITION BY point_id ORDER BY changed_at, change_id)),
walk(point_id, step, first_id) AS (
    SELECT point_id, step, change_id FROM changes WHERE step = 1
    UNION ALL
    SELECT c.point_id, c.step, IF({distance("c", "f")} <= 1e-2, f.change_id, c.change_id)
    FROM walk w JOIN changes c ON c.point_id = w.point_id AND c.step = w.step + 1
    JOIN changes f ON f.change_id = w.first_id),
stays AS (
    SELECT first_id AS change_id, count(*) AS n, last(next_at ORDER BY step) AS ended_at
    FROM walk JOIN changes USING (point_id, step) GROUP BY first_id)
SELECT change_id, point_id, x, y, changed_at AS started_at, ended_at, n AS changes,
       date_sub('second', changed_at, coalesce(ended_at, (SELECT max(changed_at) FROM changes))) AS dwell_seconds
FROM stays JOIN changes USING (change_id) WHERE x IS NOT NULL AND y IS NOT NULL
"""

STREAM_FINAL_HOURLY_COUNTS = f"""
WITH {LINES},
usable AS MATERIALIZED (
    SELECT DISTINCT line_id, received_at::DATE AS day, ts, floor(x / 1e-2)::INT AS x, floor(y / 1e-2)::INT AS y
    FROM lines WHERE ts <= received_at AND {IN_CITY}),
days AS MATERIALIZED (
    SELECT day, (SELECT max(ts) FROM usable WHERE usable.day < receipts.day) - INTERVAL 2 HOUR AS watermark
    FROM (SELECT DISTINCT received_at::DATE AS day FROM trip_lines) receipts),
judged AS (
    SELECT date_trunc('hour', ts) AS hour_start, x, y,
           coalesce(hour_start + INTERVAL 1 HOUR <= watermark, false) AS is_late,
           coalesce(hour_start + INTERVAL 1 HOUR <= (SELECT max(watermark) FROM days), false) AS closed
    FROM usable JOIN days USING (day))
SELECT hour_start, x, y, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late, closed
FROM judged GROUP BY hour_start, x, y, closed
"""
