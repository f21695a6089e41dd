"""DuckDB reference SQL for the queries in ``plans.moves``."""

from tilewise.plans.inputs_sql import (
    RECTANGLES,
    inside,
    within_distance,
    parse_coordinate,
)

_START = "TIMESTAMP '2011-12-01'"
_END = "TIMESTAMP '2012-04-01'"

_CHANGES = "SELECT DISTINCT point_id, changed_at, change_id, IF(deleted, NULL, point) AS point FROM point_changes"
_VERSIONS = f"{_CHANGES} UNION ALL SELECT point_id, NULL, NULL, point FROM points"


def _history_cte(versions_sql: str) -> str:
    return f"""history AS MATERIALIZED (
    FROM (SELECT point_id, {parse_coordinate("point", 1)} AS x, {parse_coordinate("point", 2)} AS y,
                 greatest(changed_at, {_START}) AS started_at, least(lead(changed_at) OVER track, {_END}) AS ended_at
          FROM ({versions_sql}) WINDOW track AS (PARTITION BY point_id ORDER BY changed_at NULLS FIRST, change_id))
    WHERE x IS NOT NULL AND y IS NOT NULL AND started_at < ended_at)"""


POINT_HISTORY = f"WITH {_history_cte(_VERSIONS)} FROM history"

POINT_ENCOUNTERS = f"""
WITH {_history_cte(_CHANGES)},
pairs AS (
    SELECT a.point_id AS left_id, b.point_id AS right_id, greatest(a.started_at, b.started_at) AS since,
           least(a.ended_at, b.ended_at) AS until
    FROM history a JOIN history b ON {within_distance("a", "b", 0.01)} WHERE a.point_id < b.point_id AND since < until),
marked AS (
    SELECT *, since IS DISTINCT FROM lag(until) OVER (PARTITION BY left_id, right_id ORDER BY since) AS is_first
    FROM pairs),
spells AS (
    SELECT *, max(IF(is_first, since, NULL)) OVER (PARTITION BY left_id, right_id ORDER BY since) AS started_at
    FROM marked)
SELECT left_id, right_id, started_at, max(until) AS ended_at FROM spells GROUP BY ALL
"""

RECTANGLE_VACANCIES = f"""
WITH {RECTANGLES}, {_history_cte(_VERSIONS)},
stays AS (
    SELECT rectangle_id, started_at AS since, ended_at AS until FROM boxes r JOIN history p ON {inside("p", "r")}
    UNION ALL SELECT rectangle_id, {_END}, {_END} FROM boxes),
gaps AS (
    SELECT rectangle_id, coalesce(max(until) OVER earlier, {_START}) AS started_at, since AS ended_at FROM stays
    WINDOW earlier AS (PARTITION BY rectangle_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
FROM gaps WHERE started_at < ended_at
"""
