"""Publish final hourly pickup counts per grid cell exactly once, and route late lines to a separate table.

Spark's built-in watermark advances per micro-batch and silently drops late rows. Here it is derived only from the data:
a day's watermark is the latest pickup time received before that day, minus a delay. The same lines are therefore
classified as late regardless of batch boundaries or restarts, and all of them are retained.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from tilewise.functions import clock, text
from tilewise.functions.geometry import POINT
from tilewise.operators.grid import Area
from tilewise.operators.prepare import split_trip_lines, with_point
from tilewise.runtime import aggregate, checkpoint, create_small_dataframe
from tilewise.sources.store import Table, TableWrite
from tilewise.sources.tables import SCHEMAS
from tilewise.streaming.job import StreamJob

_LINE_COLUMNS = ("line_id", "file_name", "received_at", "line")
_HOUR_KEY_COLUMNS = ("hour_start", "x", "y")
_HOUR_SCHEMA = "hour_start timestamp_ntz, x int, y int"

# The closed counts are append-only; the running counts hold only hours that are still open.
CLOSED_COUNTS = Table.by_month(
    "closed", f"{_HOUR_SCHEMA}, on_time bigint", "hour_start"
)
RUNNING_COUNTS = Table("running", CLOSED_COUNTS.schema)
LATE_LINES = Table("late", f"{SCHEMAS['trip_lines']}, {_HOUR_SCHEMA}")
QUARANTINE = Table("quarantine", f"{SCHEMAS['trip_lines']}, fault string")

# Processed line IDs, used for deduplication. Each batch reads only its own ID range.
SEEN_LINES = Table.by_month(
    "ledger",
    "line_id bigint, received_at timestamp_ntz",
    "received_at",
    sorted_by=("line_id",),
)

# The latest valid pickup time, in epoch seconds, for each arrival day.
DAYS = Table("days", "day int, latest bigint")


class FinalHourlyCounts(StreamJob):
    """Counts trip lines ``(line_id, file_name, received_at, line)`` that arrive in order of ``received_at``.

    An hourly window closes once the watermark, which lags by ``delay`` seconds, reaches its end. A line is late if its
    window is closed on its arrival day, or if it arrives out of order after the window was published. A line with an
    unparseable location or time, a location outside the city, or a pickup time after ``received_at`` is quarantined
    with the reason in ``fault``, and does not advance the watermark. Rows are deduplicated by ``line_id``.
    """

    def __init__(
        self, spark: SparkSession, path: str, delay: int = 7200, city: Area = Area()
    ) -> None:
        super().__init__(spark, path)
        self.delay = delay
        self.city = city

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df = with_point(
            split_trip_lines(stream.select(*_LINE_COLUMNS)),
            text.strip_parentheses("pickup_point"),
        )
        fault_sql = f"""CASE WHEN x IS NULL THEN 'bad_point' WHEN ts IS NULL THEN 'bad_time'
                         WHEN NOT {self.city.holds(POINT)} THEN 'outside_city'
                         WHEN ts > received_at THEN 'after_receipt' END"""
        return parsed_df.selectExpr(
            "*", f"{text.time('pickup_time')} AS ts"
        ).selectExpr(
            *_LINE_COLUMNS,
            f"{fault_sql} AS fault",
            "unix_date(CAST(received_at AS DATE)) AS day",
            f"{clock.seconds('ts')} AS second",
            f"{clock.from_seconds(clock.slot('ts', 3600) + ' * 3600')} AS hour_start",
            *(
                f"{index} AS {axis}"
                for axis, index in zip(POINT, self.city.square_of(POINT))
            ),
        )

    def update(self, batch: DataFrame) -> list[TableWrite]:
        spark = self.store.spark
        new_lines_df = self.store.unseen(SEEN_LINES, batch, "line_id")
        pickup_times_df = new_lines_df.selectExpr(
            "day", "IF(fault IS NULL, second, NULL) AS latest"
        )
        daily_max_times = aggregate(
            self.store.read(DAYS).union(pickup_times_df).groupBy("day"), "max(latest)"
        ).collect()
        committed_watermark = max(
            self._watermarks(self.store.read(DAYS).collect()).values(),
            default=-math.inf,
        )
        watermarks = {
            day: max(watermark, committed_watermark)
            for day, watermark in self._watermarks(daily_max_times).items()
        }

        hour_end_sql = f"{clock.seconds('hour_start')} + 3600"
        watermarks_df = broadcast(
            create_small_dataframe(
                spark, list(watermarks.items()), "day int, watermark double"
            )
        )
        valid_df = (
            new_lines_df.filter("fault IS NULL")
            .join(watermarks_df, "day")
            .selectExpr("*", f"{hour_end_sql} <= watermark AS is_late")
        )
        counts_df = self.store.read(RUNNING_COUNTS).union(
            valid_df.filter("NOT is_late").selectExpr(*_HOUR_KEY_COLUMNS, "1L")
        )
        counts_df = checkpoint(
            aggregate(counts_df.groupBy(*_HOUR_KEY_COLUMNS), "sum(on_time) AS on_time")
        )
        is_closed = expr(hour_end_sql) <= max(watermarks.values(), default=-math.inf)
        return [
            TableWrite(CLOSED_COUNTS, counts_df.filter(is_closed)),
            TableWrite(
                RUNNING_COUNTS,
                counts_df.filter(~is_closed),
                replacing=self.store.parts(RUNNING_COUNTS),
            ),
            TableWrite(
                LATE_LINES,
                valid_df.filter("is_late").select(*_LINE_COLUMNS, *_HOUR_KEY_COLUMNS),
            ),
            TableWrite(
                QUARANTINE,
                new_lines_df.filter("fault IS NOT NULL").select(
                    *_LINE_COLUMNS, "fault"
                ),
            ),
            TableWrite(SEEN_LINES, new_lines_df.select("line_id", "received_at")),
            TableWrite(
                DAYS,
                create_small_dataframe(spark, daily_max_times, DAYS.schema).coalesce(1),
                replacing=self.store.parts(DAYS),
            ),
        ]

    def result(self) -> DataFrame:
        """Return ``(hour_start, x, y, on_time, late, closed)`` for each hour and grid cell with a valid line."""
        closed_df, running_df, late_df = map(
            self.store.read, (CLOSED_COUNTS, RUNNING_COUNTS, LATE_LINES)
        )
        combined_df = (
            closed_df.selectExpr("*", "0L AS late", "true AS closed")
            .union(running_df.selectExpr("*", "0L", "false"))
            .union(late_df.selectExpr(*_HOUR_KEY_COLUMNS, "0L", "1L", "true"))
        )
        return aggregate(
            combined_df.groupBy(*_HOUR_KEY_COLUMNS),
            "sum(on_time) on_time",
            "sum(late) late",
            "bool_or(closed) closed",
        )

    def reconcile(self, delivered_count: int | None = None) -> Row:
        """Return the counts of ``on_time``, ``late`` and ``unusable`` lines in the stored tables.

        Raises ``ValueError`` unless they sum to ``delivered_count`` distinct lines (default: the number processed).
        """
        totals = Row(
            on_time=self.result().selectExpr("coalesce(sum(on_time), 0)").first()[0],
            late=self.store.read(LATE_LINES).count(),
            unusable=self.store.read(QUARANTINE).count(),
        )
        expected_count = (
            self.store.read(SEEN_LINES).count()
            if delivered_count is None
            else delivered_count
        )
        if sum(totals) != expected_count:
            raise ValueError(f"{totals} does not add up to {expected_count} lines")
        return totals

    def _watermarks(self, daily_max_times: list[Row]) -> dict[int, float]:
        """Compute each day's watermark from one ``(day, latest)`` row per arrival day."""
        watermarks, running_max_time = {}, -math.inf
        for day, max_time in sorted(daily_max_times):
            watermarks[day] = float(running_max_time - self.delay)
            if max_time is not None:
                running_max_time = max(running_max_time, max_time)
        return watermarks
