"""A stored cube of pickup counts per date and grid square, updated incrementally from batches of trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.operators.grid import Area, assign_squares
from tilewise.operators.prepare import prepare_pickups, split_trip_lines
from tilewise.runtime import aggregate
from tilewise.sources.store import Store, Table, TableWrite

_CUBE_TABLE = Table.by_month(
    "cube", "pickup_date date, x int, y int, n bigint", "pickup_date"
)
_COUNTED_LINES_TABLE = Table.by_month(
    "counted", "line_id bigint, pickup_date date", "pickup_date", sorted_by=("line_id",)
)


class DailyCube:
    """Daily pickup counts stored under ``path``.

    Merges are idempotent because processed line ids are committed atomically with the counts. A line is
    counted once, even if it is redelivered in a later batch or a batch is retried after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str, city: Area = Area()) -> None:
        self.store = Store(spark, path)
        self.city = city

    def merge(self, lines: DataFrame) -> None:
        """Merge a batch of ``(line_id, line)``, reading and rewriting only the affected month partitions."""
        pickups = prepare_pickups(split_trip_lines(lines), require_time=True)
        dated_pickups = pickups.selectExpr(
            "line_id", "CAST(ts AS DATE) AS pickup_date", "x", "y"
        )
        new_rows = self.store.unseen(
            _COUNTED_LINES_TABLE, assign_squares(dated_pickups, self.city), "line_id"
        )
        self.store.commit(
            self.store.add_counts(
                _CUBE_TABLE,
                aggregate(new_rows.groupBy("pickup_date", "x", "y"), "count(*) AS n"),
            ),
            TableWrite(_COUNTED_LINES_TABLE, new_rows.select("line_id", "pickup_date")),
        )

    def counts(self) -> DataFrame:
        """Return ``(pickup_date, x, y, n)`` for every date and grid square with at least one pickup."""
        return self.store.read(_CUBE_TABLE)
