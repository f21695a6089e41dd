"""Ingest streaming trip lines with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.jobs.trip_load import PICKUPS_TABLE, build_new_line_writes
from tilewise.sources.store import TableWrite
from tilewise.streaming.job import StreamJob


class TripLoader(StreamJob):
    """Writes the same pickup and quarantine tables as ``load_trip_lines``, deduplicating with no time limit."""

    def update(self, batch: DataFrame) -> list[TableWrite]:
        return build_new_line_writes(self.store, batch)

    def result(self) -> DataFrame:
        """Return ``(line_id, ts, x, y, is_late)`` for every valid line."""
        return self.store.read(PICKUPS_TABLE)
