"""DuckDB reference SQL for the queries in ``plans.loads``."""

from tilewise.plans.inputs_sql import (
    CITY_RIDES,
    IN_CITY,
    LINES,
    PERIOD_DAY,
    PICKUPS,
    POINTS,
    RECTANGLES,
    RIDES,
    STANDS,
    ZONES,
    cube,
    distance,
    inside,
    is_blank,
    within_distance,
    parse_coordinate,
)
from tilewise.sources.tables import TRIP_FIELDS

LOAD_POINTS = f"""
WITH {POINTS}
SELECT point_id, x, y,
       CASE WHEN {is_blank("point")} THEN 'missing' WHEN point NOT LIKE '%,%' THEN 'too_few_tokens'
            WHEN x IS NULL THEN 'bad_number' END AS fault
FROM points LEFT JOIN point_rows USING (point_id)
"""

LOAD_RECTANGLES = f"""
WITH {RECTANGLES}
SELECT rectangle_id, min_x, min_y, max_x, max_y,
       CASE WHEN {is_blank("r.rectangle")} THEN 'missing' WHEN r.rectangle NOT LIKE '%,%,%,%' THEN 'too_few_tokens'
            WHEN min_x IS NULL THEN 'bad_number' END AS fault
FROM rectangles r LEFT JOIN boxes USING (rectangle_id)
"""

LOAD_TRIP_LINES = f"""
WITH {LINES},
checked AS (
    SELECT *, CASE WHEN {is_blank("line")} THEN 'missing' WHEN len(string_split(line, ';')) < 6 THEN 'too_few_fields'
                   WHEN x IS NULL OR y IS NULL THEN 'bad_point' WHEN ts IS NULL THEN 'bad_time' END AS fault
    FROM lines)
SELECT DISTINCT line_id, IF(fault IS NULL, ts, NULL) AS ts, IF(fault IS NULL, x, NULL) AS x,
                IF(fault IS NULL, y, NULL) AS y, fault
FROM checked
"""

TRIP_FILE_QUALITY = f"""
WITH {RIDES},
checked AS (
    SELECT *, CASE WHEN x IS NULL OR y IS NULL THEN 1 WHEN ts IS NULL THEN 2
                   WHEN NOT ({IN_CITY}) THEN 3 ELSE 4 END AS kind
    FROM rides),
records AS (
    SELECT source_file, count(*) AS records
    FROM (SELECT DISTINCT source_file, {", ".join(TRIP_FIELDS)} FROM trips) GROUP BY 1)
SELECT source_file, count(*) AS total, count(*) FILTER (kind = 1) AS bad_point, count(*) FILTER (kind = 2) AS bad_time,
       count(*) FILTER (kind = 3) AS outside_city, count(*) FILTER (kind = 4) AS usable, count(*) - records AS repeats,
       count(DISTINCT date_trunc('month', ts)) FILTER (kind = 4) AS months
FROM checked JOIN records USING (source_file) GROUP BY source_file, records
"""

PICKUP_STORE_QUERY = f"""
WITH {PICKUPS}
SELECT trip_id, ts, x, y FROM timed
WHERE x BETWEEN -74e0 AND -73.97e0 AND y BETWEEN 40.73e0 AND 40.76e0
  AND ts >= TIMESTAMP '2012-01-09' AND ts < TIMESTAMP '2012-02-06'
"""

MERGE_POINT_CHANGES = """
SELECT point_id, point, changed_at
FROM (FROM point_changes QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE NOT deleted
UNION ALL
SELECT point_id, point, NULL FROM points WHERE point_id NOT IN (SELECT point_id FROM point_changes)
"""

REFRESH_RECTANGLE_COUNTS = f"""
WITH {POINTS}, {RECTANGLES},
places AS MATERIALIZED (
    SELECT x, y, true AS initial FROM point_rows
    UNION ALL
    SELECT {parse_coordinate("point", 1)}, {parse_coordinate("point", 2)}, false FROM ({MERGE_POINT_CHANGES})),
hits AS (SELECT rectangle_id, initial FROM boxes b JOIN places p ON {inside("p", "b")})
SELECT rectangle_id, count(*) FILTER (initial) AS points_before, count(*) FILTER (NOT initial) AS points_after
FROM boxes LEFT JOIN hits USING (rectangle_id) GROUP BY rectangle_id
"""

MERGE_CELL_COUNTS = f"""
WITH {LINES}
SELECT ts::DATE AS pickup_date, floor(x / 1e-2)::INT AS x, floor(y / 1e-2)::INT AS y, count(DISTINCT line_id) AS n
FROM lines WHERE ts IS NOT NULL AND {IN_CITY} GROUP BY 1, 2, 3
"""

ENRICH_TRIPS = f"""
WITH {PICKUPS}, {ZONES}, {STANDS}, {cube(layer=PERIOD_DAY, layers=(1, 122))},
ends AS MATERIALIZED (
    SELECT trip_id, true AS starts, x, y FROM rides UNION ALL SELECT trip_id, false, end_x, end_y FROM rides),
zoned AS (
    SELECT trip_id, starts, first(rectangle ORDER BY (max_x - min_x) * (max_y - min_y), rectangle) AS zone
    FROM ends p JOIN zone_list z ON {inside("p", "z")} GROUP BY ALL),
served AS (
    SELECT trip_id, first(stand_id ORDER BY {distance("p", "s")}, stand_id) AS stand_id
    FROM pickups p JOIN stand_rows s ON {within_distance("p", "s", 0.005)} GROUP BY ALL),
scored AS (
    SELECT trip_id, gi_star
    FROM timed t JOIN scores s ON floor(t.x / 1e-2) = s.x AND floor(t.y / 1e-2) = s.y AND {PERIOD_DAY} = s.z)
SELECT trip_id, ts, pickup_zone, dropoff_zone, stand_id, gi_star
FROM rides
LEFT JOIN (SELECT trip_id, zone AS pickup_zone FROM zoned WHERE starts) USING (trip_id)
LEFT JOIN (SELECT trip_id, zone AS dropoff_zone FROM zoned WHERE NOT starts) USING (trip_id)
LEFT JOIN served USING (trip_id)
LEFT JOIN scored USING (trip_id)
"""

POINT_SNAPSHOT_DIFF = f"""
WITH before AS (SELECT point_id, point FROM points), after AS (SELECT point_id, point FROM ({MERGE_POINT_CHANGES}))
SELECT point_id, 'removed' AS side, point FROM (FROM before EXCEPT ALL FROM after)
UNION ALL
SELECT point_id, 'added', point FROM (FROM after EXCEPT ALL FROM before)
"""


def _generalization_level_cte(level: int) -> str:
    """Build a CTE of the trips not released at a lower level, with their group keys and group size at ``level``."""
    generalized_columns = ", ".join(
        f"floor((floor({prefix}{axis} / 1e-2) - {min_index}) / {2**level})::INT AS {endpoint}_{axis}"
        for endpoint, prefix in (("origin", ""), ("destination", "end_"))
        for axis, min_index in (("x", -7450), ("y", 4050))
    )
    remaining_trips = f"level_{level - 1} WHERE n < 5" if level else "city_rides"
    return f"""level_{level} AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY origin_x, origin_y, destination_x, destination_y, slot) AS n
    FROM (SELECT ts, x, y, end_x, end_y, {level} AS level, {generalized_columns},
                 floor(epoch(ts) / {3600 * 2**level})::BIGINT AS slot
          FROM {remaining_trips}))"""


K_ANONYMOUS_TRIP_RELEASE = f"""
WITH {CITY_RIDES}, {", ".join(map(_generalization_level_cte, range(8)))}
SELECT DISTINCT * EXCLUDE (ts, x, y, end_x, end_y)
FROM ({" UNION ALL ".join(f"FROM level_{level}" for level in range(8))}) WHERE n >= 5
"""
