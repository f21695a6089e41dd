"""Detect when moving points enter or leave rectangles, from a stream of point changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tilewise.functions.geometry import BOUNDS, POINT, Point, contains
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.ordering import with_previous
from tilewise.operators.prepare import with_point
from tilewise.operators.range_join import TiledRectangles
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics
from tilewise.sources.store import Table, TableWrite, build_key_range_filter
from tilewise.streaming.job import StreamJob

# A point's initial position is stored as a move with a null change ID and timestamp, so it sorts first.
MOVES = Table(
    "moves",
    "change_id bigint, point_id bigint, changed_at timestamp_ntz, x double, y double",
    sorted_by=("point_id",),
)
CROSSINGS = Table(
    "crossings",
    "change_id bigint, rectangle_id bigint, point_id bigint, crossing string, version int",
)
# Each row retracts the crossings written for a change before store version ``corrected_in``.
CORRECTIONS = Table("corrections", "corrected_id bigint, corrected_in int")


class RectangleCrossings(StreamJob):
    """Track parsed ``points`` through their changes, ordered by timestamp and then change ID.

    A deleted or malformed point is outside every rectangle. A late change also alters the start position of the
    next change, whose crossings are retracted and recomputed; no other change is rejoined to the rectangles.
    Writes are append-only. Only the first batch reads ``points``; later batches look up their points in the
    stored moves.
    """

    def __init__(
        self, spark: SparkSession, path: str, points: DataFrame, rectangles: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self._starts = points.select("point_id", *POINT)
        self._rectangles, self._size = checkpoint_with_metrics(
            rectangles.select("rectangle_id", *BOUNDS)
        )
        self._outlines = TiledRectangles(
            checkpoint(self._rectangles.select(*BOUNDS).distinct())
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_point(stream, "IF(deleted, NULL, point)").select(
            "change_id", "point_id", "changed_at", *POINT
        )

    def update(self, batch: DataFrame) -> list[TableWrite]:
        existing_moves = self.store.read(MOVES)
        version = self.store.version
        if not version:
            existing_moves = checkpoint(
                existing_moves.unionByName(self._starts, allowMissingColumns=True)
            )
        changes = checkpoint(batch.distinct())
        history = existing_moves.filter(
            build_key_range_filter(changes, "point_id")
        ).join(changes.select("point_id").distinct(), "point_id", "left_semi")
        steps, metrics = checkpoint_with_metrics(
            self._altered_steps(history, changes), corrected="count_if(NOT is_new)"
        )
        new_moves = steps.filter("is_new").select(*existing_moves.columns)
        writes = [
            TableWrite(
                MOVES, new_moves if version else existing_moves.union(new_moves)
            ),
            TableWrite(
                CROSSINGS, self._crossings(steps).withColumn("version", lit(version))
            ),
        ]
        if metrics.corrected:
            corrected = steps.filter("NOT is_new").selectExpr(
                "change_id AS corrected_id", f"{version} AS corrected_in"
            )
            writes.append(TableWrite(CORRECTIONS, corrected))
        return writes

    def result(self) -> DataFrame:
        """Return ``(change_id, rectangle_id, point_id, crossing)``, where ``crossing`` is ``enter`` or ``leave``."""
        is_retracted = expr("change_id = corrected_id AND version < corrected_in")
        return (
            self.store.read(CROSSINGS)
            .join(self.store.read(CORRECTIONS), is_retracted, "left_anti")
            .drop("version")
        )

    def _altered_steps(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        """Return new changes and their immediate successors, each with its ``previous`` position."""
        combined = history.selectExpr("*", "false AS is_new").unionByName(
            changes.selectExpr("*", "true AS is_new")
        )
        deduplicated = aggregate(
            combined.groupBy(*changes.columns), "bool_and(is_new) AS is_new"
        )
        steps = with_previous(
            deduplicated,
            "point_id",
            ["changed_at", "change_id"],
            "struct(x, y, is_new)",
        )
        return steps.filter("is_new OR previous.is_new")

    def _crossings(self, steps: DataFrame) -> DataFrame:
        """Emit ``enter`` for rectangles containing only a step's end, and ``leave`` for only its start."""
        endpoints = steps.selectExpr(
            "change_id",
            "point_id",
            "stack(2, 'enter', x, y, previous.x, previous.y, 'leave', previous.x, previous.y, x, y)"
            " AS (crossing, x, y, other_x, other_y)",
        )
        other_end_outside = (
            f"other_x IS NULL OR NOT {contains(BOUNDS, Point.columns('other_'))}"
        )
        crossings = self._outlines.join(
            endpoints.filter("x IS NOT NULL"), condition=other_end_outside
        )
        # Rectangles with identical bounds are tested once; their IDs are joined back only for actual crossings.
        crossings_with_ids = balanced_join(
            crossings, self._rectangles, BOUNDS, self._size.bytes
        )
        return crossings_with_ids.select(
            "change_id", "rectangle_id", "point_id", "crossing"
        )
