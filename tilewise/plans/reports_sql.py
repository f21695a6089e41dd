"""DuckDB reference SQL for the queries in ``plans.reports``."""

from tilewise.plans.cells_sql import TOP_CELLS
from tilewise.plans.geometry_sql import (
    DISTANCE_JOIN,
    DISTANCE_QUERY,
    RANGE_JOIN,
    RANGE_QUERY,
)
from tilewise.plans.inputs_sql import (
    LINES,
    PICKUPS,
    POINTS,
    RECTANGLES,
    ZONES,
    cube,
    inside,
    within_distance,
)
from tilewise.plans.zones_sql import ZONE_COUNTS

_POSITION = "(row_number() OVER (ORDER BY rectangle))::INT AS position"
_ZONE_LINE = r"""'"' || replace(replace(rectangle, '\', '\\'), '"', '\"') || '",' || points AS line"""

READ_POINTS = f"WITH {POINTS} SELECT x, y FROM point_rows"

READ_RECTANGLES = f"WITH {RECTANGLES} SELECT * EXCLUDE (rectangle_id) FROM boxes"

READ_TRIPS = f"WITH {PICKUPS} SELECT ts, x, y FROM pickups"

RANGE_QUERY_REPORT = f"SELECT 'rangequery' AS query, count(*) AS n FROM ({RANGE_QUERY})"

RANGE_JOIN_REPORT = (
    f"SELECT 'rangejoinquery' AS query, count(*) AS n FROM ({RANGE_JOIN})"
)

DISTANCE_QUERY_REPORT = (
    f"SELECT 'distancequery' AS query, count(*) AS n FROM ({DISTANCE_QUERY})"
)

DISTANCE_JOIN_REPORT = f"""
WITH {POINTS}
SELECT 'distancejoinquery' AS query, count(*) AS n FROM point_rows a JOIN point_rows b ON {within_distance("a", "b", 0.1)}
"""

WRITE_COUNT_REPORT = f"""
SELECT unnest([1, 2]) AS position, unnest([query, n::VARCHAR]) AS line FROM ({RANGE_QUERY_REPORT})
"""

WRITE_ORDERED_CSV = f"SELECT {_POSITION}, {_ZONE_LINE} FROM ({ZONE_COUNTS})"

HOT_ZONES = f"SELECT {_POSITION}, * FROM ({ZONE_COUNTS})"

HOT_CELLS = f"SELECT position, x, y, z FROM ({TOP_CELLS})"

HOT_CELLS_PER_FILE = f"""
WITH {PICKUPS}, {cube(group="source_file")}
SELECT g AS source_file, position, x, y, z FROM ranked
"""

SPATIAL_QUERIES_ENTRY_POINT = f"""
SELECT 0 AS task_index, query, n FROM ({RANGE_QUERY_REPORT})
UNION ALL SELECT 1, 'RangeJoinQuery', n FROM ({RANGE_JOIN_REPORT})
UNION ALL SELECT 2, query, n FROM ({DISTANCE_QUERY_REPORT})
UNION ALL SELECT 3, 'DISTANCEJOINQUERY', n FROM ({DISTANCE_JOIN_REPORT})
UNION ALL SELECT 4, 'distancejoinquery', count(*) FROM ({DISTANCE_JOIN})
"""

HOTSPOT_ENTRY_POINT = f"""
WITH {LINES}, {ZONES}, parsed AS MATERIALIZED (FROM lines), {cube("parsed")}
SELECT 0 AS task_index, {_POSITION}, {_ZONE_LINE}
FROM (SELECT rectangle, count(*) AS points FROM zone_rows z JOIN parsed p ON {inside("p", "z")} GROUP BY rectangle)
UNION ALL
SELECT 1, position, concat_ws(',', x, y, z) FROM ranked
"""
