"""Incrementally maintain a point table and per-rectangle counts from a change log.

A change is ``(change_id, point_id, changed_at, deleted, point)``. The latest change for each point takes
precedence, with ties broken by the highest change ID. Because this is a max aggregation, it tolerates late
changes, duplicates and out-of-order batches.

Changes are spread across all IDs, so copy-on-write would rewrite the whole table for every batch. The table
therefore uses merge-on-read, and the initial points and counts are written once. Each batch looks up the
affected points, then appends its latest changes and the resulting count deltas. Deletions are retained as
tombstones so that they supersede older changes that arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions.geometry import BOUNDS, POINT, Box, intersects
from tilewise.operators.counting import with_point_counts
from tilewise.operators.prepare import prepare_points
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics
from tilewise.sources.store import Store, Table, TableWrite, build_key_range_filter
from tilewise.sources.tables import SCHEMAS

# Structs compare field by field. An initial point has a null timestamp, so any change supersedes it.
_VERSION_STRUCT = "struct(changed_at, change_id, deleted, point)"


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return aggregate(
        changes.groupBy("point_id"), f"max({_VERSION_STRUCT}) AS winner"
    ).select("point_id", "winner.*")


def _sum_count_deltas(differences: DataFrame) -> DataFrame:
    return aggregate(
        differences.groupBy("rectangle_id"), "sum(difference) AS difference"
    ).filter("difference != 0")


INITIAL_POINTS_TABLE = Table("initial", SCHEMAS["points"], sorted_by=("point_id",))
LATEST_CHANGES_TABLE = Table(
    "winners",
    SCHEMAS["point_changes"],
    sorted_by=("point_id",),
    condense=_get_latest_changes,
)
COUNTS_TABLE = Table(
    "counts",
    f"rectangle_id bigint, {', '.join(f'{name} double' for name in BOUNDS)}, points_before bigint",
    sorted_by=("min_x",),
)
COUNT_DELTAS_TABLE = Table(
    "differences", "rectangle_id bigint, difference bigint", condense=_sum_count_deltas
)


class PointTable:
    """A point table stored under ``path``. An interrupted update leaves the last committed version intact."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def create(
        self, points_df: DataFrame, rectangles_df: DataFrame | None = None
    ) -> None:
        """Store the initial ``(point_id, point)`` rows and, if typed rectangles are given, their point counts."""
        if self.store.version:
            raise FileExistsError(f"{self.store.path} already holds a point table")
        writes = [
            TableWrite(INITIAL_POINTS_TABLE, points_df.select("point_id", "point"))
        ]
        if rectangles_df is not None:
            counts_df = with_point_counts(
                rectangles_df.select("rectangle_id", *BOUNDS), prepare_points(points_df)
            )
            writes.append(
                TableWrite(
                    COUNTS_TABLE, counts_df.withColumnRenamed("n", "points_before")
                )
            )
        self.store.commit(*writes)

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes to the points and counts in a single commit."""
        has_counts = bool(self.store.parts(COUNTS_TABLE))
        incoming_df = checkpoint(_get_latest_changes(changes))
        existing_df = self.store.read(LATEST_CHANGES_TABLE)
        if has_counts:
            existing_df = existing_df.unionByName(
                self.store.read(INITIAL_POINTS_TABLE), allowMissingColumns=True
            )
        matched_df = existing_df.filter(
            build_key_range_filter(incoming_df, "point_id")
        ).join(incoming_df, "point_id", "left_semi")
        previous_df = aggregate(
            matched_df.groupBy("point_id"), f"max({_VERSION_STRUCT}) AS old"
        )
        joined_df = incoming_df.selectExpr(
            "point_id", f"{_VERSION_STRUCT} AS new"
        ).join(previous_df, "point_id", "left")
        updates_df = checkpoint(joined_df.filter("old IS NULL OR new > old"))
        delta_writes = self._recount(updates_df) if has_counts else []
        self.store.commit(
            TableWrite(LATEST_CHANGES_TABLE, updates_df.select("point_id", "new.*")),
            *delta_writes,
        )

    def points(self) -> DataFrame:
        """Return the current ``(point_id, point, changed_at)`` rows; ``changed_at`` is null for unchanged points."""
        latest_df = _get_latest_changes(self.store.read(LATEST_CHANGES_TABLE))
        unchanged_df = self.store.read(INITIAL_POINTS_TABLE).join(
            latest_df, "point_id", "left_anti"
        )
        changed_df = latest_df.filter("NOT deleted").select(
            "point_id", "point", "changed_at"
        )
        return changed_df.unionByName(unchanged_df, allowMissingColumns=True)

    def rectangle_counts(self) -> DataFrame:
        """Return each rectangle's initial and current count as ``(rectangle_id, points_before, points_after)``."""
        counts_df = self.store.read(COUNTS_TABLE).join(
            _sum_count_deltas(self.store.read(COUNT_DELTAS_TABLE)),
            "rectangle_id",
            "left",
        )
        return counts_df.selectExpr(
            "rectangle_id",
            "points_before",
            "points_before + coalesce(difference, 0) AS points_after",
        )

    def _recount(self, updates_df: DataFrame) -> list[TableWrite]:
        """Build count delta writes for the affected rectangles, weighting old locations -1 and new locations +1."""
        weighted_points_df = updates_df.selectExpr(
            "stack(2, IF(old.deleted, NULL, old.point), -1, IF(new.deleted, NULL, new.point), 1) AS (point, weight)"
        )
        extent_exprs = {
            f"{agg}_{axis}": f"{agg}({axis})"
            for agg in ("min", "max")
            for axis in POINT
        }
        point_deltas_df, metrics = checkpoint_with_metrics(
            prepare_points(weighted_points_df), **extent_exprs
        )
        if not metrics.rows:
            return []
        candidates_df = self.store.read(COUNTS_TABLE).filter(
            intersects(BOUNDS, Box.between(*(metrics[name] for name in BOUNDS)))
        )
        counts_df = with_point_counts(
            candidates_df.drop("points_before"), point_deltas_df, weight="weight"
        )
        return [
            TableWrite(
                COUNT_DELTAS_TABLE,
                counts_df.filter("n != 0").selectExpr(
                    "rectangle_id", "n AS difference"
                ),
            )
        ]
