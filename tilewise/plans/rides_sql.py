"""DuckDB SQL reference implementations of the queries in ``plans.rides``."""

from tilewise.plans.inputs_sql import CITY_RIDES, IN_CITY, RIDES

OVERLAPPING_RIDES = f"""
WITH {RIDES}, spans AS MATERIALIZED (SELECT trip_id, ts, end_ts FROM rides WHERE ts < end_ts)
SELECT a.trip_id, count(*) - 1 AS overlapping, count(*) FILTER (b.ts <= a.ts) AS under_way
FROM spans a JOIN spans b ON b.ts < a.end_ts AND a.ts < b.end_ts GROUP BY a.trip_id
"""

HOURLY_FLEET_LOAD = f"""
WITH {RIDES},
hours AS (
    SELECT range AS hour_start, range + INTERVAL 1 HOUR AS hour_end
    FROM range(TIMESTAMP '2011-12-01', TIMESTAMP '2012-04-01', INTERVAL 1 HOUR)),
parts AS MATERIALIZED (
    SELECT trip_id, vendor, hour_start, greatest(ts, hour_start) AS since, least(end_ts, hour_end) AS until
    FROM rides JOIN trips USING (trip_id) JOIN hours ON ts < hour_end AND hour_start < end_ts WHERE ts < end_ts),
loads AS (
    SELECT a.trip_id, a.vendor, a.hour_start, date_diff('second', a.since, a.until) AS seconds, count(*) AS under_way
    FROM parts a JOIN parts b ON a.vendor IS NOT DISTINCT FROM b.vendor AND a.hour_start = b.hour_start
    WHERE b.since <= a.since AND a.since < b.until GROUP BY ALL)
SELECT vendor, hour_start, max(under_way) AS peak, sum(seconds) / 3600 AS mean FROM loads GROUP BY ALL
"""

DOUBLE_RECORDED_RIDES = f"""
WITH {RIDES}, spans AS MATERIALIZED (FROM rides WHERE ts < end_ts)
SELECT a.trip_id AS left_id, b.trip_id AS right_id,
       date_diff('second', greatest(a.ts, b.ts), least(a.end_ts, b.end_ts)) AS shared_seconds
FROM spans a JOIN spans b USING (x, y, end_x, end_y)
WHERE a.trip_id < b.trip_id AND b.ts < a.end_ts AND a.ts < b.end_ts
"""

LAST_DROPOFF_BEFORE_PICKUP = f"""
WITH {RIDES},
ends AS MATERIALIZED (
    SELECT is_pickup, trip_id, floor(x / 1e-2)::INT AS x, floor(y / 1e-2)::INT AS y, epoch(ts) AS second
    FROM (SELECT true AS is_pickup, trip_id, ts, x, y FROM rides
          UNION ALL SELECT false, trip_id, end_ts, end_x, end_y FROM rides)
    WHERE ts IS NOT NULL AND {IN_CITY}),
latest AS (
    SELECT p.trip_id, d.trip_id AS dropoff_trip_id, (p.second - d.second)::INT AS gap_seconds
    FROM ends p JOIN ends d USING (x, y)
    WHERE p.is_pickup AND NOT d.is_pickup AND p.trip_id != d.trip_id AND p.second - d.second BETWEEN 1 AND 3600
    QUALIFY row_number() OVER (PARTITION BY p.trip_id ORDER BY d.second DESC, d.trip_id) = 1)
SELECT trip_id, x, y, dropoff_trip_id, gap_seconds FROM ends LEFT JOIN latest USING (trip_id) WHERE is_pickup
"""


def _side(route_alias: str, point_prefix: str) -> str:
    dx = f"({route_alias}.end_x - {route_alias}.x)"
    dy = f"({route_alias}.end_y - {route_alias}.y)"
    return f"sign({dx} * ({point_prefix}y - {route_alias}.y) - {dy} * ({point_prefix}x - {route_alias}.x))"


def _spans_overlap(axis: str) -> str:
    a, b = (f"({route_alias}.{axis}, {route_alias}.end_{axis})" for route_alias in "ab")
    return f"least{a} <= greatest{b} AND least{b} <= greatest{a}"


RIDE_CROSSINGS = f"""
WITH {CITY_RIDES},
pairs AS (
    SELECT a.trip_id AS left_id, b.trip_id AS right_id, {_side("a", "b.")} AS s1, {_side("a", "b.end_")} AS s2,
           {_side("b", "a.")} AS s3, {_side("b", "a.end_")} AS s4
    FROM city_rides a JOIN city_rides b ON date_trunc('minute', a.ts) = date_trunc('minute', b.ts)
    WHERE a.trip_id < b.trip_id AND {_spans_overlap("x")} AND {_spans_overlap("y")})
SELECT left_id, right_id,
       CASE abs(s1) + abs(s2) + abs(s3) + abs(s4) WHEN 4 THEN 'cross' WHEN 0 THEN 'collinear' ELSE 'touch' END AS kind
FROM pairs WHERE s1 * s2 <= 0 AND s3 * s4 <= 0
"""

PICKUPS_ALONG_ROUTES = f"""
WITH {CITY_RIDES},
pairs AS (
    SELECT a.trip_id, a.end_x - a.x AS run, a.end_y - a.y AS rise, b.x - a.x AS dx, b.y - a.y AS dy,
           least(greatest(coalesce((dx * run + dy * rise) / nullif(run * run + rise * rise, 0), 0), 0), 1) AS along,
           dx - along * run AS off_x, dy - along * rise AS off_y
    FROM city_rides a JOIN city_rides b ON floor(epoch(a.ts) / 900) = floor(epoch(b.ts) / 900))
SELECT trip_id, count(*) FILTER (sqrt(off_x * off_x + off_y * off_y) <= 2e-3) - 1 AS pickups FROM pairs GROUP BY ALL
"""
