"""Streaming demand aggregations over raw trips: by zone, cell, stand and session."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tilewise.functions import clock
from tilewise.functions.geometry import POINT, Point
from tilewise.operators.distance_join import (
    planar_axes,
    proximity_join,
    within_distance,
)
from tilewise.operators.grid import (
    CELL,
    SQUARE,
    Area,
    Grid,
    assign_squares,
    cell_counts,
)
from tilewise.operators.hotspots import getis_ord, top_cells
from tilewise.operators.prepare import prepare_pickups
from tilewise.operators.range_join import TiledRectangles
from tilewise.operators.zones import deduplicate_zones
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics
from tilewise.sources.store import Table, TableWrite
from tilewise.streaming.job import StreamJob


def _timed_pickups(trips: DataFrame) -> DataFrame:
    return prepare_pickups(trips, require_time=True).select(*POINT, "ts")


class ZoneHourlyCounts(StreamJob):
    """Count pickups per zone and wall-clock hour. Late rows are counted in their event-time hour."""

    _COUNTS = Table.by_month(
        "counts",
        "rectangle string, hour_start timestamp_ntz, pickups bigint",
        "hour_start",
    )

    def __init__(self, spark: SparkSession, path: str, zones: DataFrame) -> None:
        super().__init__(spark, path)
        self._zones = TiledRectangles(checkpoint(deduplicate_zones(zones)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _timed_pickups(stream).selectExpr(
            *POINT, f"{clock.slot('ts', 3600)} AS hour"
        )

    def update(self, batch: DataFrame) -> list[TableWrite]:
        counts = aggregate(
            self._zones.join(batch).groupBy("rectangle", "hour"), "count(*) AS pickups"
        )
        hourly = counts.selectExpr(
            "rectangle", f"{clock.from_seconds('hour * 3600')} AS hour_start", "pickups"
        )
        return [self.store.add_counts(self._COUNTS, hourly)]

    def result(self) -> DataFrame:
        """Return ``(rectangle, hour_start, pickups)`` for each zone and hour with at least one pickup."""
        return self.store.read(self._COUNTS)


class HotCells(StreamJob):
    """Maintain the top ``k`` hotspot cells. Cell counts are kept in Spark's state store, bounded by the grid size."""

    output_mode = "complete"

    _CELLS_PER_STATE_PARTITION = 30_000
    _HOTTEST = Table(
        "hottest", "position int, x int, y int, z int, n bigint, gi_star double"
    )

    def __init__(
        self, spark: SparkSession, path: str, grid: Grid = Grid(), k: int = 50
    ) -> None:
        super().__init__(spark, path)
        self._grid, self._k = grid, k

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with state partitions capped by grid size, since each writes files in every batch."""
        conf = stream.sparkSession.conf
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = conf.get(conf_key)
        conf.set(
            conf_key,
            min(
                int(original_partitions),
                math.ceil(self._grid.size / self._CELLS_PER_STATE_PARTITION),
            ),
        )
        try:
            return super().start(stream, interval)
        finally:
            conf.set(conf_key, original_partitions)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return cell_counts(_timed_pickups(stream), self._grid)

    def update(self, batch: DataFrame) -> list[TableWrite]:
        hotspots = top_cells(getis_ord(batch, self._grid), self._k).select(
            "position", *CELL, "n", "gi_star"
        )
        return [
            TableWrite(
                self._HOTTEST, hotspots, replacing=self.store.parts(self._HOTTEST)
            )
        ]

    def result(self) -> DataFrame:
        """Return ``(position, x, y, z, n, gi_star)`` as of the latest commit."""
        return self.store.read(self._HOTTEST)


class StandAlerts(StreamJob):
    """Emit an alert for each stand and sliding window with at least ``threshold`` pickups within ``distance``.

    A window starts every ``slide`` seconds and spans ``slides_per_window`` slide intervals. The default is a
    one-hour window sliding every 15 minutes.
    """

    # A time slot is stored under each month in which one of its windows starts, so a month's alerts
    # can be computed from that month's partition alone.
    _SLOTS = Table(
        "slots",
        "month int, stand_x double, stand_y double, slot bigint, pickups bigint",
        "month",
    )
    _ALERTS = Table.by_month(
        "alerts",
        "stand_id bigint, window_start timestamp_ntz, pickups bigint",
        "window_start",
    )
    _STAND = Point.columns("stand_")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stands: DataFrame,
        distance: float,
        threshold: int,
        slide: int = 900,
        slides_per_window: int = 4,
    ) -> None:
        super().__init__(spark, path)
        self._stands, self._size = checkpoint_with_metrics(
            stands.selectExpr("stand_id", "x AS stand_x", "y AS stand_y")
        )
        self._distance = distance
        self._threshold = threshold
        self._slide = slide
        self._slides_per_window = slides_per_window

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _timed_pickups(stream).selectExpr(
            *POINT, f"{clock.slot('ts', self._slide)} AS slot"
        )

    def update(self, batch: DataFrame) -> list[TableWrite]:
        nearby_pickups = proximity_join(
            batch,
            self._stands.select(*self._STAND).distinct(),
            planar_axes(POINT, self._STAND, self._distance),
            within_distance(POINT, self._STAND, self._distance),
            right_bytes=self._size.bytes,
        )
        first_window = f"(slot - {self._slides_per_window - 1})"
        months = f"array_distinct(array({self._month_of(first_window)}, {self._month_of('slot')}))"
        counts = aggregate(
            nearby_pickups.groupBy(*self._STAND, "slot"), "count(*) AS pickups"
        )
        slots_write = self.store.add_counts(
            self._SLOTS, counts.selectExpr(f"explode({months}) AS month", "*")
        )

        window_slots = slots_write.rows.selectExpr(
            "*", f"explode(sequence({first_window}, slot)) AS start"
        )
        windows = aggregate(
            window_slots.groupBy("month", *self._STAND, "start"),
            "sum(pickups) AS pickups",
        )
        alert_windows = windows.filter(
            f"pickups >= {self._threshold} AND month = {self._month_of('start')}"
        )
        alerts = alert_windows.join(self._stands, list(self._STAND)).selectExpr(
            "stand_id", f"{self._time_of('start')} AS window_start", "pickups"
        )
        return [slots_write, TableWrite(self._ALERTS, alerts, slots_write.replacing)]

    def result(self) -> DataFrame:
        """Return ``(stand_id, window_start, pickups)`` for every alert."""
        return self.store.read(self._ALERTS)

    def _time_of(self, slot: str) -> str:
        return clock.from_seconds(f"{slot} * {self._slide}")

    def _month_of(self, slot: str) -> str:
        return clock.year_month_key(
            f"date_from_unix_date(int(floor({slot} * {self._slide} / 86400)))"
        )


class BusySpells(StreamJob):
    """Sessionize pickups per grid square, splitting on gaps over ``gap`` seconds. A late row can merge two sessions.

    Stored sessions are split at month boundaries, so a batch touches only the partitions for its own months.
    """

    _PIECES = Table.by_month(
        "spells",
        "x int, y int, first_ts timestamp_ntz, last_ts timestamp_ntz, pickups bigint",
        "first_ts",
    )

    def __init__(
        self, spark: SparkSession, path: str, gap: int, area: Area = Area()
    ) -> None:
        super().__init__(spark, path)
        self._gap, self._city = gap, area

    def prepare(self, stream: DataFrame) -> DataFrame:
        return assign_squares(_timed_pickups(stream), self._city)

    def update(self, batch: DataFrame) -> list[TableWrite]:
        # Pickups in the same gap-sized time slot always share a session, so even the busiest square is
        # pre-aggregated to one row per slot before sorting.
        bucketed = batch.selectExpr(
            "*",
            "CAST(ts AS DATE) AS day",
            f"{clock.slot('ts', max(self._gap, 1))} AS slot",
        )
        partial_sessions = aggregate(
            bucketed.groupBy(*SQUARE, "day", "slot"),
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            "count(*) AS pickups",
        ).drop("day", "slot")
        monthly_keys = [*SQUARE, "trunc(CAST(first_ts AS DATE), 'month')"]
        return [
            self.store.upsert(
                self._PIECES, partial_sessions, lambda df: self._join(df, monthly_keys)
            )
        ]

    def result(self) -> DataFrame:
        """Return ``(x, y, first_ts, last_ts, pickups)`` for open and closed sessions with at least two pickups."""
        return self._join(self.store.read(self._PIECES), SQUARE).filter("pickups >= 2")

    def _join(
        self, partial_sessions: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        """Merge the partial sessions in each group that overlap or are at most the session gap apart."""
        window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY first_ts"
        max_previous_end = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        flagged = partial_sessions.selectExpr(
            "*",
            f"IF(first_ts <= {max_previous_end} + INTERVAL {self._gap} SECONDS, NULL, first_ts) AS opens",
        )
        sessionized = flagged.selectExpr(
            *SQUARE,
            f"max(opens) OVER ({window_spec}) AS first_ts",
            "last_ts",
            "pickups",
        )
        return aggregate(
            sessionized.groupBy(*SQUARE, "first_ts"),
            "max(last_ts) AS last_ts",
            "sum(pickups) AS pickups",
        )
