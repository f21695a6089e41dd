"""Match drop-offs with nearby pickups that follow within a time window, from a stream of trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions import clock
from tilewise.functions.geometry import POINT, Point
from tilewise.operators.distance_join import (
    Axis,
    planar_axes,
    proximity_join,
    within_distance,
)
from tilewise.operators.prepare import prepare_pickups, split_trip_lines
from tilewise.sources.store import Table, TableWrite
from tilewise.streaming.job import StreamJob

_EVENTS = Table.by_month(
    "events",
    "line_id bigint, is_pickup boolean, x double, y double, second bigint, day int",
    "date_from_unix_date(day)",
    sorted_by=("line_id",),
)
_PAIRS = Table(
    "pairs", "dropoff_line_id bigint, pickup_line_id bigint, wait_seconds int"
)

_NEW_POINT = Point.columns("new_")
_SECONDS_PER_DAY = 86_400

# Search backward in time for a pickup's matches, and forward for a drop-off's.
_MATCH_TIME_DIRECTION = "IF(is_pickup, -1, 1)"


class DropoffPickupPairs(StreamJob):
    """Matches each drop-off with pickups from other lines within ``distance`` and the next ``wait`` seconds.

    A pair is appended by the batch containing the later-arriving of its two lines, with no limit on lateness.
    """

    def __init__(
        self, spark: SparkSession, path: str, distance: float, wait: int
    ) -> None:
        if not 0 <= wait <= _SECONDS_PER_DAY:
            raise ValueError(f"the wait must be from 0 seconds to a day, got {wait}")
        super().__init__(spark, path)
        self._distance, self._wait = distance, wait

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = split_trip_lines(stream).selectExpr(
            "line_id",
            "stack(2, true, pickup_time, pickup_point, false, dropoff_time, dropoff_point)"
            " AS (is_pickup, pickup_time, pickup_point)",
        )
        return prepare_pickups(events_df, require_time=True).selectExpr(
            "line_id",
            "is_pickup",
            *POINT,
            f"{clock.seconds('ts')} AS second",
            f"{_to_epoch_day('second')} AS day",
        )

    def update(self, batch: DataFrame) -> list[TableWrite]:
        new_events_df = self.store.unseen(_EVENTS, batch, "line_id")
        # Join each new event to the opposite type. New drop-offs are not candidates, so in-batch pairs match only once.
        candidates_df = self._earlier_events_around(new_events_df).unionByName(
            new_events_df.filter("is_pickup")
        )
        probe_df = new_events_df.selectExpr(
            "NOT is_pickup AS is_pickup",
            *(f"{name} AS new_{name}" for name in ("line_id", *POINT, "second")),
            f"second + {_MATCH_TIME_DIRECTION} * {self._wait / 2}D AS middle",
        )
        wait_sql = "IF(is_pickup, second - new_second, new_second - second)"
        joined_df = proximity_join(
            candidates_df,
            probe_df,
            [
                *planar_axes(POINT, _NEW_POINT, self._distance),
                Axis("second", "middle", self._wait / 2),
            ],
            f"line_id != new_line_id AND {wait_sql} BETWEEN 0 AND {self._wait} AND {within_distance(POINT, _NEW_POINT, self._distance)}",
            by=["is_pickup"],
        )
        pairs_df = joined_df.selectExpr(
            "IF(is_pickup, new_line_id, line_id) AS dropoff_line_id",
            "IF(is_pickup, line_id, new_line_id) AS pickup_line_id",
            f"int({wait_sql}) AS wait_seconds",
        )
        return [TableWrite(_PAIRS, pairs_df), TableWrite(_EVENTS, new_events_df)]

    def result(self) -> DataFrame:
        """Return ``(dropoff_line_id, pickup_line_id, wait_seconds)`` for every pair."""
        return self.store.read(_PAIRS)

    def _earlier_events_around(self, new_events_df: DataFrame) -> DataFrame:
        """Read stored events, pruned to the days that could contain a match for a new event."""
        boundary_day_sql = _to_epoch_day(
            f"second + {_MATCH_TIME_DIRECTION} * {self._wait}"
        )
        candidate_days_df = new_events_df.selectExpr(
            f"explode(array(day, {boundary_day_sql})) AS day"
        )
        days, partitions = candidate_days_df.selectExpr(
            "collect_set(day)", _EVENTS.parts_sql
        ).collect()[0]
        return self.store.read(_EVENTS, partitions).filter(
            f"day IN ({', '.join(map(str, days)) or 'NULL'})"
        )


def _to_epoch_day(seconds_sql: str) -> str:
    return f"int(floor(({seconds_sql}) / {_SECONDS_PER_DAY}))"
