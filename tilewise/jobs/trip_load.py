"""Load raw trip lines into a typed pickup table, deduplicating by line ID.

A line is ``(line_id, file_name, received_at, line)``, and rows with the same ID are duplicates. Valid lines go
to the store's ``pickups`` table, partitioned by pickup month; ``is_late`` flags those received more than
24 hours after pickup. Invalid lines go to ``quarantine`` with their ``fault``: ``missing``,
``too_few_fields``, ``bad_point`` or ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions import text
from tilewise.operators.prepare import prepare_pickups, split_trip_lines, with_point
from tilewise.sources.store import Store, Table, TableWrite
from tilewise.sources.tables import TRIP_FIELDS

PICKUPS_TABLE = Table.by_month(
    "pickups",
    "line_id bigint, ts timestamp_ntz, x double, y double, is_late boolean",
    "ts",
    sorted_by=("line_id",),
)
QUARANTINE_TABLE = Table(
    "quarantine",
    "line_id bigint, file_name string, line string, fault string",
    sorted_by=("line_id",),
)

_QUARANTINE_REASON_SQL = f"""
    CASE WHEN x IS NOT NULL THEN IF({text.time("pickup_time")} IS NULL, 'bad_time', NULL)
         WHEN {text.is_blank("line")} THEN 'missing'
         WHEN NOT {text.has_fields("line", ";", TRIP_FIELDS.index("pickup_point") + 1)} THEN 'too_few_fields'
         ELSE 'bad_point' END
"""


def load_trip_lines(store: Store, lines: DataFrame) -> None:
    """Load one batch in a single commit. The load is idempotent."""
    store.commit(*build_new_line_writes(store, lines))


def build_new_line_writes(store: Store, lines: DataFrame) -> list[TableWrite]:
    """Build the writes that append lines whose IDs are not already stored."""
    fields_df = split_trip_lines(lines)
    valid_df = prepare_pickups(fields_df, require_time=True).selectExpr(
        "line_id", "ts", "x", "y", "received_at > ts + INTERVAL 24 HOURS AS is_late"
    )
    classified_df = with_point(
        fields_df, text.strip_parentheses("pickup_point")
    ).selectExpr("line_id", "file_name", "line", f"{_QUARANTINE_REASON_SQL} AS fault")
    return [
        TableWrite(PICKUPS_TABLE, store.unseen(PICKUPS_TABLE, valid_df, "line_id")),
        TableWrite(
            QUARANTINE_TABLE,
            store.unseen(
                QUARANTINE_TABLE, classified_df.filter("fault IS NOT NULL"), "line_id"
            ),
        ),
    ]
