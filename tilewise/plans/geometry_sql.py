"""DuckDB reference SQL for the queries in ``plans.geometry``."""

from tilewise.plans.inputs_sql import (
    DISTANCE_TO_QUERY_LOCATION,
    IN_QUERY_RECTANGLE,
    POINTS,
    RECTANGLES,
    RIDES,
    SITES,
    distance,
    inside,
    within_distance,
    number,
    parse_coordinate,
)

PREPARE_POINTS = f"WITH {POINTS} SELECT * FROM point_rows"

PREPARE_RECTANGLES = f"WITH {RECTANGLES} SELECT * FROM boxes"

RANGE_QUERY = f"WITH {POINTS} SELECT * FROM point_rows WHERE {IN_QUERY_RECTANGLE}"

DISTANCE_QUERY = f"WITH {POINTS} SELECT *, {DISTANCE_TO_QUERY_LOCATION} AS distance FROM point_rows WHERE distance <= 1"

NEAREST_POINTS = f"""
WITH {POINTS}
SELECT (row_number() OVER (ORDER BY distance, point_id))::INT AS position, point_id, distance
FROM (SELECT point_id, {DISTANCE_TO_QUERY_LOCATION} AS distance FROM point_rows) QUALIFY position <= 100
"""

RANGE_JOIN = f"""
WITH {POINTS}, {RECTANGLES}
SELECT rectangle_id, point_id FROM boxes b JOIN point_rows p ON {inside("p", "b")}
"""

DISTANCE_JOIN = f"""
WITH {POINTS}, {SITES}
SELECT point_id, site_id, {distance("p", "s")} AS distance FROM point_rows p JOIN site_rows s ON {within_distance("p", "s", 0.1)}
"""

SQL_RANGE_JOIN = f"""
SELECT rectangle_id, point_id, rectangle, point
FROM ({RANGE_JOIN}) JOIN rectangles USING (rectangle_id) JOIN points USING (point_id)
"""

SQL_DISTANCE_JOIN = f"""
SELECT point_id, site_id, points.point, sites.point AS site
FROM ({DISTANCE_JOIN}) JOIN points USING (point_id) JOIN sites USING (site_id)
"""

DISTANCE_SELF_JOIN = f"""
WITH {POINTS}
SELECT a.point_id AS left_id, b.point_id AS right_id FROM point_rows a JOIN point_rows b ON {within_distance("a", "b", 0.01)}
"""

DISTANCE_JOIN_KM = f"""
WITH {POINTS}, {SITES}
SELECT point_id, site_id,
       2 * 6371.0088e0 * asin(sqrt(least(1, greatest(0, pow(sin(radians(p.y - s.y) / 2), 2)
           + cos(radians(p.y)) * cos(radians(s.y)) * pow(sin(radians(p.x - s.x) / 2), 2))))) AS km
FROM point_rows p JOIN site_rows s ON p.y >= s.y - 0.1 AND p.y <= s.y + 0.1
WHERE abs(p.x) <= 180 AND abs(p.y) <= 90 AND abs(s.x) <= 180 AND abs(s.y) <= 90 AND km <= 10
"""

COUNT_MATCHES = f"""
SELECT 'rangequery' AS query, count(*) AS n FROM ({RANGE_QUERY})
UNION ALL SELECT 'rangejoinquery', count(*) FROM ({RANGE_JOIN})
UNION ALL SELECT 'distancequery', count(*) FROM ({DISTANCE_QUERY})
UNION ALL SELECT 'distancejoinquery', count(*) FROM ({DISTANCE_JOIN})
"""

SQL_ST_CONTAINS = f"""
WITH {POINTS}
SELECT point_id, {IN_QUERY_RECTANGLE} AS inside FROM points LEFT JOIN point_rows USING (point_id)
"""

SQL_ST_WITHIN = f"""
WITH {RIDES}
SELECT trip_id, sqrt((x - end_x) * (x - end_x) + (y - end_y) * (y - end_y)) <= 1e-2 AS is_short FROM rides
"""

BATCH_QUERY_CALLS = f"""
WITH {POINTS},
parsed AS (
    SELECT call_id, params,
           CASE WHEN strlen(query_name) != length(query_name) THEN NULL
                WHEN lower(query_name) = 'rangequery' THEN 1
                WHEN lower(query_name) = 'distancequery' THEN 2 END AS arity,
           {parse_coordinate("params[1]", 1)} AS x, {parse_coordinate("params[1]", 2)} AS y,
           {parse_coordinate("params[1]", 3)} AS x2, {parse_coordinate("params[1]", 4)} AS y2, {number("params[2]")} AS d
    FROM query_calls),
calls AS MATERIALIZED (
    SELECT *, least(x, x2) AS min_x, least(y, y2) AS min_y, greatest(x, x2) AS max_x, greatest(y, y2) AS max_y,
           CASE WHEN arity IS NULL THEN 'unknown_name'
                WHEN len(params) IS DISTINCT FROM arity THEN 'wrong_arity'
                WHEN x IS NULL OR y IS NULL OR (arity = 1 AND (x2 IS NULL OR y2 IS NULL)) OR (arity = 2 AND d IS NULL)
                    THEN 'bad_parameter'
                ELSE 'ok' END AS status
    FROM parsed),
hits AS (
    SELECT call_id, point_id FROM calls c JOIN point_rows p ON {inside("p", "c")} WHERE arity = 1
    UNION ALL
    SELECT call_id, point_id FROM calls c JOIN point_rows p ON {distance("p", "c")} <= d WHERE arity = 2)
SELECT call_id, status, CASE WHEN status = 'ok' THEN count(point_id) END AS n
FROM calls LEFT JOIN hits USING (call_id) GROUP BY call_id, status
"""

NEAREST_SITES = f"""
WITH {POINTS}, {SITES},
best AS (
    SELECT point_id, min({{'distance': {distance("p", "s")}, 'site_id': site_id}}, 3) AS three
    FROM point_rows p, site_rows s GROUP BY point_id)
SELECT point_id, i::INT AS position, three[i].site_id AS site_id, three[i].distance AS distance
FROM best JOIN range(1, 4) places(i) ON i <= len(three)
"""

POINTS_WITHOUT_SITE = f"""
WITH {POINTS}, {SITES}
SELECT * FROM point_rows p WHERE NOT EXISTS (SELECT 1 FROM site_rows s WHERE {within_distance("p", "s", 0.1)})
"""

DISTANCE_BAND_COUNTS = f"""
WITH {POINTS},
gaps AS MATERIALIZED (
    SELECT {distance("a", "b")} AS d FROM point_rows a JOIN point_rows b ON {within_distance("a", "b", 0.1)}
    WHERE a.point_id < b.point_id),
bands AS (
    SELECT radius, (SELECT count(*) FROM gaps WHERE d <= radius) AS pairs
    FROM (VALUES (0e0), (5e-3), (1e-2), (2e-2), (5e-2), (1e-1)) radii(radius))
SELECT radius, pairs, 2 * pairs / nullif((SELECT count(*) FROM point_rows), 0) AS mean_neighbors FROM bands
"""

# Label each node with the minimum ID in its connected component. links(a, b) must be symmetric and include self-loops.
CONNECTED_COMPONENTS = """
reached(node, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON node = a WHERE origin < b),
labels AS (SELECT node, min(origin) AS label FROM reached GROUP BY node)"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE {POINTS},
neighbors AS MATERIALIZED (
    SELECT p.point_id AS a, q.point_id AS b FROM point_rows p JOIN point_rows q ON {within_distance("p", "q", 0.01)}),
cores AS (SELECT a FROM neighbors GROUP BY a HAVING count(*) >= 5),
links AS MATERIALIZED (SELECT * FROM neighbors WHERE a IN (FROM cores) AND b IN (FROM cores)),
{CONNECTED_COMPONENTS}
SELECT a AS point_id,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(label) AS cluster_id
FROM neighbors LEFT JOIN labels ON b = node GROUP BY a
"""

_INTERSECTIONS_CTE = """
intersections AS (
    SELECT p.rectangle_id AS a, q.rectangle_id AS b,
           (least(p.max_x, q.max_x) - greatest(p.min_x, q.min_x))
               * (least(p.max_y, q.max_y) - greatest(p.min_y, q.min_y)) AS shared_area,
           (p.max_x - p.min_x) * (p.max_y - p.min_y) + (q.max_x - q.min_x) * (q.max_y - q.min_y) AS both_areas,
           p.min_x = q.min_x AND p.min_y = q.min_y AND p.max_x = q.max_x AND p.max_y = q.max_y AS same
    FROM boxes p JOIN boxes q
    ON p.min_x <= q.max_x AND q.min_x <= p.max_x AND p.min_y <= q.max_y AND q.min_y <= p.max_y)"""

RECTANGLE_OVERLAPS = f"""
WITH {RECTANGLES}, {_INTERSECTIONS_CTE}
SELECT a AS left_id, b AS right_id, shared_area FROM intersections WHERE a < b
"""

OVERLAPPING_RECTANGLE_GROUPS = f"""
WITH RECURSIVE {RECTANGLES}, {_INTERSECTIONS_CTE},
links AS MATERIALIZED (
    SELECT a, b FROM intersections
    WHERE same OR (shared_area > 0 AND shared_area / (both_areas - shared_area) >= 8e-1)),
{CONNECTED_COMPONENTS}
SELECT node AS rectangle_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels
"""

SMALLEST_RECTANGLE = f"""
WITH {POINTS}, {RECTANGLES}
SELECT point_id, first(rectangle_id ORDER BY (max_x - min_x) * (max_y - min_y), rectangle_id) AS rectangle_id,
       count(rectangle_id) AS covering
FROM point_rows p LEFT JOIN boxes b ON {inside("p", "b")} GROUP BY point_id
"""

RECTANGLE_COVERAGE = f"""
WITH {RECTANGLES},
parts AS MATERIALIZED (
    SELECT x::INT AS x, y::INT AS y, greatest(min_x, x) AS x0, least(max_x, x + 1) AS x1,
           greatest(min_y, y) AS y0, least(max_y, y + 1) AS y1
    FROM boxes JOIN range(-180, 180) xs(x) ON min_x < x + 1 AND max_x > x
               JOIN range(-90, 90) ys(y) ON min_y < y + 1 AND max_y > y
    WHERE min_x < max_x AND min_y < max_y),
slabs AS (
    SELECT x, y, edge AS low, lead(edge) OVER (PARTITION BY x, y ORDER BY edge) AS high
    FROM (SELECT DISTINCT x, y, unnest([x0, x1]) AS edge FROM parts)),
steps AS (
    SELECT x, y, low, high, unnest([y0, y1]) AS level, unnest([1, -1]) AS step
    FROM slabs JOIN parts USING (x, y) WHERE x0 <= low AND x1 >= high),
patches AS (
    SELECT x, y, (high - low) * (lead(level) OVER sweep - level) AS area, sum(step) OVER sweep AS depth
    FROM steps WINDOW sweep AS (PARTITION BY x, y, low ORDER BY level))
SELECT x, y, any_value(n) AS n, sum(area) FILTER (depth > 0) AS covered_area,
       coalesce(sum(area) FILTER (depth > 1), 0) AS overlap_area
FROM patches JOIN (SELECT x, y, count(*) AS n FROM parts GROUP BY ALL) USING (x, y) GROUP BY x, y
"""

POINT_OUTLIER_SCORES = f"""
WITH {POINTS},
places AS (SELECT x, y, min(point_id) AS place FROM point_rows GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.place, b.place AS other, {distance("a", "b")} AS distance
    FROM places a JOIN places b ON a.place != b.place
    QUALIFY rank() OVER (PARTITION BY a.place ORDER BY distance) <= 10),
radii AS (SELECT place, max(distance) AS radius, count(*)::INT AS neighbors FROM links GROUP BY place),
spreads AS (
    SELECT links.place, avg(greatest(distance, radius)) AS spread
    FROM links JOIN radii ON other = radii.place GROUP BY links.place),
scores AS (
    SELECT own.place, avg(own.spread / theirs.spread) AS ratio
    FROM links JOIN spreads own USING (place) JOIN spreads theirs ON other = theirs.place GROUP BY own.place)
SELECT point_id, radius, coalesce(neighbors, 0) AS neighbors, if(isfinite(ratio), ratio, NULL) AS score
FROM point_rows JOIN places USING (x, y) LEFT JOIN radii USING (place) LEFT JOIN scores USING (place)
"""
