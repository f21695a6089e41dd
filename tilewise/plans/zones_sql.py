"""DuckDB SQL equivalents of the queries in ``plans.zones``."""

from tilewise.plans.inputs_sql import (
    CITY_RIDES,
    IN_CITY,
    PICKUPS,
    RIDES,
    ZONES,
    cube,
    gi_star,
    inside,
)

ZONED = f"""{PICKUPS}, {ZONES},
zoned AS (SELECT rectangle, p.* FROM pickups p JOIN zone_list z ON {inside("p", "z")}),
totals AS (
    SELECT z.*, coalesce(n, 0) AS pickups
    FROM zone_list z LEFT JOIN (SELECT rectangle, count(*) AS n FROM zoned GROUP BY ALL) USING (rectangle)),
daily AS (
    SELECT rectangle, ts::DATE AS pickup_date, count(*) AS pickups FROM zoned WHERE ts IS NOT NULL GROUP BY ALL)"""

ZONE_COUNTS = f"""
WITH {PICKUPS}, {ZONES}
SELECT rectangle, count(*) AS points FROM zone_rows z JOIN pickups p ON {inside("p", "z")} GROUP BY rectangle
"""

ORDER_ZONES = f"{ZONE_COUNTS} ORDER BY rectangle"

ZONE_DENSITY_RANKING = f"""
WITH {ZONED}
SELECT *, CASE WHEN density IS NOT NULL THEN rank() OVER (ORDER BY density DESC NULLS LAST) END::INT AS density_rank
FROM (SELECT rectangle, listings, pickups, pickups / nullif((max_x - min_x) * (max_y - min_y), 0) AS density
      FROM totals)
"""

TOP_ZONES_BY_DAY = f"""
WITH {ZONED}
SELECT pickup_date, (row_number() OVER (PARTITION BY pickup_date ORDER BY pickups DESC, rectangle))::INT AS position,
       rectangle, pickups
FROM daily QUALIFY position <= 10
"""

ZONE_WEEK_PROFILE = f"""
WITH {ZONED}
SELECT rectangle, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour_of_day, count(*) AS pickups,
       count(*) / sum(count(*)) OVER (PARTITION BY rectangle) AS share
FROM zoned WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

ZONE_FLOWS = f"""
WITH {RIDES}, {ZONES},
parsed AS MATERIALIZED (FROM rides),
starts AS (SELECT p.*, rectangle AS origin FROM parsed p JOIN zone_list z ON {inside("p", "z")}),
ends AS (
    SELECT trip_id, rectangle AS destination
    FROM (SELECT trip_id, end_x AS x, end_y AS y FROM parsed) p JOIN zone_list z ON {inside("p", "z")})
SELECT origin, destination, count(*) AS n, avg(epoch(end_ts) - epoch(ts)) FILTER (end_ts > ts) AS mean_seconds
FROM starts JOIN ends USING (trip_id) GROUP BY origin, destination
"""

ZONE_THROUGH_TRAFFIC = f"""
WITH {RIDES}, {ZONES},
routes AS MATERIALIZED (
    FROM rides
    WHERE {IN_CITY}
      AND trip_id IN (SELECT trip_id FROM (SELECT trip_id, end_x AS x, end_y AS y FROM rides) WHERE {IN_CITY})),
visits AS (
    SELECT rectangle, {inside("p", "z")} AS has_a,
           end_x BETWEEN min_x AND max_x AND end_y BETWEEN min_y AND max_y AS has_b,
           list_transform([[min_x, min_y], [min_x, max_y], [max_x, min_y], [max_x, max_y]],
                          lambda c: (end_x - x) * (c[2] - y) - (end_y - y) * (c[1] - x)) AS turns
    FROM routes p JOIN zone_list z ON least(x, end_x) <= max_x AND greatest(x, end_x) >= min_x
                                  AND least(y, end_y) <= max_y AND greatest(y, end_y) >= min_y)
SELECT rectangle, count(*) FILTER (has_a AND has_b) AS internal, count(*) FILTER (has_a AND NOT has_b) AS outbound,
       count(*) FILTER (has_b AND NOT has_a) AS inbound,
       count(*) FILTER (NOT has_a AND NOT has_b AND list_min(turns) <= 0 AND list_max(turns) >= 0) AS passing
FROM zone_list LEFT JOIN visits USING (rectangle) GROUP BY rectangle
"""

UNZONED_PICKUPS = f"""
WITH {ZONED}
SELECT floor(x / 1e-2)::INT AS x, floor(y / 1e-2)::INT AS y, count(*) AS pickups,
       count(*) FILTER (trip_id NOT IN (SELECT trip_id FROM zoned)) AS unzoned
FROM pickups WHERE {IN_CITY} GROUP BY 1, 2 HAVING unzoned > 0
"""

ZONE_DAILY_ANOMALIES = f"""
WITH {ZONED},
calendar AS MATERIALIZED (
    SELECT rectangle, pickup_date, coalesce(pickups, 0) AS pickups
    FROM (SELECT rectangle, DATE '2011-12-01' + i::INT AS pickup_date FROM zone_list, range(122) days(i))
    LEFT JOIN daily USING (rectangle, pickup_date))
SELECT rectangle, a.pickup_date, a.pickups, avg(b.pickups) AS baseline,
       CASE WHEN min(b.pickups) < max(b.pickups) THEN (a.pickups - baseline) / stddev_pop(b.pickups) END AS score
FROM calendar a JOIN calendar b USING (rectangle)
WHERE a.pickup_date >= DATE '2011-12-29' AND a.pickup_date - b.pickup_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
"""

ZONE_GETIS_ORD = f"""
WITH {ZONED},
moments AS (SELECT count(*) AS size, avg(pickups) AS mean, stddev_pop(pickups) AS stddev FROM totals),
blocks AS (
    SELECT p.rectangle, p.pickups, count(*)::INT AS neighbors, sum(q.pickups) AS total
    FROM totals p JOIN totals q
    ON p.min_x <= q.max_x AND q.min_x <= p.max_x AND p.min_y <= q.max_y AND q.min_y <= p.max_y
    GROUP BY 1, 2)
SELECT rectangle, pickups, neighbors, {gi_star("total", "neighbors", "size")} AS gi_star FROM blocks, moments
"""

ZONE_OVERLAPS = f"""
WITH {ZONED},
touching AS (
    SELECT p.rectangle AS zone_a, q.rectangle AS zone_b,
           least(p.max_x, q.max_x) - greatest(p.min_x, q.min_x) AS width,
           least(p.max_y, q.max_y) - greatest(p.min_y, q.min_y) AS height
    FROM zone_list p JOIN zone_list q ON p.rectangle < q.rectangle WHERE width >= 0 AND height >= 0),
in_both AS (
    SELECT a.rectangle AS zone_a, b.rectangle AS zone_b, count(*) AS n
    FROM zoned a JOIN zoned b USING (trip_id) GROUP BY 1, 2)
SELECT zone_a, zone_b, width * height AS shared_area, coalesce(n, 0) AS shared_pickups
FROM touching LEFT JOIN in_both USING (zone_a, zone_b)
"""

HOT_CELL_ZONES = f"""
WITH {ZONED}, {cube()}
SELECT position, c.x, c.y, c.z, rectangle, count(*) AS pickups, count(*) / n AS share
FROM ranked c JOIN zoned p ON c.x = floor(p.x / 1e-2) AND c.y = floor(p.y / 1e-2) AND c.z = day(ts)
GROUP BY position, c.x, c.y, c.z, rectangle, n
"""


def _snap_coordinates(**coordinates: str) -> str:
    return ", ".join(
        f"floor({degrees} * 1e6 + 5e-1)::BIGINT AS {alias}"
        for alias, degrees in coordinates.items()
    )


def _cross_product(edge: str, x: str, y: str) -> str:
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


# Build the lower hull by following the minimum slope eastwards. The upper hull does the same on negated coordinates.
_HULLS_CTE = f"""{ZONES},
members AS MATERIALIZED (
    SELECT rectangle, {_snap_coordinates(x="p.x", y="p.y")} FROM (FROM rides WHERE {IN_CITY}) p
    JOIN zone_list ON p.x BETWEEN min_x AND max_x AND p.y BETWEEN min_y AND max_y),
halves AS MATERIALIZED (
    SELECT DISTINCT rectangle, half, struct_pack(x := half * x, y := half * y) AS place
    FROM members, (VALUES (1), (-1)) signs(half)),
chains(rectangle, half, step, corner) AS (
    SELECT rectangle, half, 0, min(place) FROM halves GROUP BY rectangle, half
    UNION ALL
    SELECT rectangle, half, step + 1, first(place ORDER BY (place.y - corner.y) / (place.x - corner.x), place.x DESC)
    FROM chains JOIN halves USING (rectangle, half) WHERE place.x > corner.x GROUP BY ALL),
edges AS MATERIALIZED (
    SELECT *, coalesce(lead(x1) OVER ring, first(x1) OVER ring) AS x2,
           coalesce(lead(y1) OVER ring, first(y1) OVER ring) AS y2
    FROM (SELECT rectangle, half * corner.x AS x1, half * corner.y AS y1, min([-half, step]) AS number
          FROM chains GROUP BY ALL)
    WINDOW ring AS (PARTITION BY rectangle ORDER BY number)),
hulls AS MATERIALIZED (
    SELECT rectangle, string_agg(x1 || ' ' || y1, ',' ORDER BY number) AS outline,
           sum(x1 * y2 - x2 * y1) / 2 / 1e12 AS area, min(x1) AS west, max(x1) AS east, min(y1) AS south,
           max(y1) AS north
    FROM edges GROUP BY rectangle)"""

ZONE_PICKUP_HULLS = f"""
WITH RECURSIVE {RIDES}, {_HULLS_CTE},
arrivals AS (
    SELECT trip_id, {_snap_coordinates(x="d.x", y="d.y")} FROM (SELECT trip_id, end_x AS x, end_y AS y FROM rides) d
    WHERE {IN_CITY}),
inside AS (
    SELECT rectangle, trip_id FROM arrivals JOIN hulls ON x BETWEEN west AND east AND y BETWEEN south AND north
    JOIN edges e USING (rectangle) GROUP BY ALL HAVING min({_cross_product("e", "x", "y")}) >= 0)
SELECT rectangle, (SELECT count(*) FROM members WHERE rectangle = h.rectangle) AS pickups, outline, area,
       (SELECT count(*) FROM inside WHERE rectangle = h.rectangle) AS dropoffs
FROM hulls h
"""


def _edge_straddles(edge: str, other: str) -> str:
    sign_product = " * ".join(
        f"sign{_cross_product(edge, f'{other}.x{end}', f'{other}.y{end}')}"
        for end in (1, 2)
    )
    bbox_checks = (
        f"least({edge}.{axis}1, {edge}.{axis}2) <= greatest({other}.{axis}1, {other}.{axis}2)"
        for axis in "xy"
    )
    return " AND ".join([*bbox_checks, f"{sign_product} <= 0"])


ZONE_HULL_OVERLAPS = f"""
WITH RECURSIVE {RIDES}, {_HULLS_CTE},
contacts AS (
    SELECT a.rectangle AS one, b.rectangle AS other, 'border' AS kind
    FROM edges a JOIN edges b ON {_edge_straddles("a", "b")} AND {_edge_straddles("b", "a")}
    UNION ALL
    SELECT a.rectangle, b.rectangle, 'nested' FROM edges a, edges b WHERE b.number = [-1, 0]
    GROUP BY a.rectangle, b.rectangle HAVING min({_cross_product("a", "b.x1", "b.y1")}) > 0)
SELECT least(one, other) AS zone_a, greatest(one, other) AS zone_b, min(kind) AS kind
FROM contacts WHERE one != other GROUP BY ALL
"""

# A hull is convex, so the clipped route runs from its last entering edge to its first exiting edge (Cyrus-Beck).
ZONE_HULL_MILEAGE = f"""
WITH RECURSIVE {CITY_RIDES}, {_HULLS_CTE},
routes AS (SELECT trip_id, {_snap_coordinates(px="x", py="y", qx="end_x", qy="end_y")} FROM city_rides),
sides AS (
    SELECT rectangle, trip_id, sqrt((qx - px) * (qx - px) + (qy - py) * (qy - py)) AS whole,
           {_cross_product("e", "px", "py")} AS p, {_cross_product("e", "qx", "qy")} AS q,
           IF(y2 < y1 OR y2 = y1 AND x2 > x1, 0, 1) AS least_inside
    FROM routes JOIN hulls ON least(px, qx) <= east AND west <= greatest(px, qx)
                          AND least(py, qy) <= north AND south <= greatest(py, qy)
    JOIN edges e USING (rectangle) WHERE area > 0),
stretches AS (
    SELECT rectangle, trip_id, whole, max(IF(p < least_inside, p / (p - q), 0)) AS enters,
           min(IF(q < least_inside, p / (p - q), 1)) AS leaves
    FROM sides GROUP BY ALL HAVING bool_and(greatest(p, q) >= least_inside) AND enters < leaves)
SELECT rectangle, count(trip_id) AS rides, count(*) FILTER (enters > 0 AND leaves < 1) AS passing,
       coalesce(sum(whole * (leaves - enters)), 0) / 1e6 AS length
FROM hulls LEFT JOIN stretches USING (rectangle) GROUP BY ALL
"""
