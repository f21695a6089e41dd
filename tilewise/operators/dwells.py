"""Detect the stays of moving points and compute their dwell times.

A point's changes are applied in order of time, then id. A stay starts at a change with a valid location and includes
all consecutive changes within a radius of that starting location. Any other change ends it.

Each stay depends on where the previous one started, so a track must be processed sequentially. However, a stay always
ends at a missing location or a jump of more than twice the radius. Long tracks are split there into independent runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions import clock
from tilewise.functions.geometry import POINT, Point, distance, double
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.ordering import with_previous, with_running_aggregates
from tilewise.operators.prepare import with_point
from tilewise.runtime import (
    repartition_across_cores,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# A track with more changes than this is split into runs.
LONGEST_WHOLE_TRACK = 100_000

# Locations more than this many radii apart cannot belong to the same stay, even allowing for rounding error.
CERTAIN_JUMP = 2.000001

MOVE_SCHEMA = "point_id bigint, micros bigint, change_id bigint, x double, y double"
STAY_SCHEMA = f"{MOVE_SCHEMA}, changes bigint, ended bigint"

_STAYS_PER_BATCH = 10_000

register_pickle_by_value(__name__)


class Move(NamedTuple):
    """A change at a wall-clock time in microseconds. Its coordinates are NaN if the point is left with no location."""

    micros: int
    change_id: int
    x: float
    y: float

    def is_within(self, radius: float, other: Move | Stay) -> bool:
        dx, dy = self.x - other.x, self.y - other.y
        return math.sqrt(dx * dx + dy * dy) <= radius


class Stay(NamedTuple):
    """A stay's first move, its move count, and the time of the move that ended it, if any."""

    micros: int
    change_id: int
    x: float
    y: float
    changes: int = 1
    ended: int | None = None


def compute_dwells(changes: DataFrame, radius: float) -> DataFrame:
    """Compute :func:`summarize_stays` for a full change log of ``(change_id, point_id, changed_at, deleted, point)``.

    Rows with the same ``change_id`` are assumed to be duplicates. A deletion or unparseable text clears the location.
    """
    moves = checkpoint(as_moves(changes).distinct())
    return summarize_stays(find_stays(moves, radius), moves)


def as_moves(changes: DataFrame) -> DataFrame:
    """Convert raw batch or streaming changes to ``MOVE_SCHEMA``."""
    parsed = with_point(changes, "IF(deleted, NULL, point)")
    return parsed.selectExpr(
        "point_id", f"{clock.micros('changed_at')} AS micros", "change_id", *POINT
    )


def find_stays(moves: DataFrame, radius: float) -> DataFrame:
    """Detect stays in deduplicated moves and return them in ``STAY_SCHEMA``."""
    runs = moves.selectExpr("0L AS run", "*")
    skewed_keys = (
        moves.groupBy("point_id")
        .count()
        .filter(f"count > {LONGEST_WHOLE_TRACK}")
        .drop("count")
    )
    skewed_keys, metrics = checkpoint_with_metrics(skewed_keys)
    if metrics.rows:
        split_tracks = _assign_runs(
            balanced_join(moves, skewed_keys, ["point_id"], metrics.bytes), radius
        )
        runs = balanced_join(
            runs, skewed_keys, ["point_id"], metrics.bytes, how="left_anti"
        ).unionByName(split_tracks)
    sorted_runs = repartition_across_cores(
        runs, "point_id", "run"
    ).sortWithinPartitions("point_id", "run", "micros", "change_id")
    detect_stays = partial(_find_stays_in_runs, radius=radius)
    return sorted_runs.select("point_id", "run", *Move._fields).mapInArrow(
        detect_stays, STAY_SCHEMA
    )


def summarize_stays(stays: DataFrame, moves: DataFrame) -> DataFrame:
    """Return ``(change_id, point_id, x, y, started_at, ended_at, changes, dwell_seconds)`` for each stay.

    An open stay has a null ``ended_at``, and its dwell time runs to the latest move across all points.
    """
    return stays.withColumn(
        "latest", moves.selectExpr("max(micros)").scalar()
    ).selectExpr(
        "change_id",
        "point_id",
        *POINT,
        f"{clock.from_micros('micros')} AS started_at",
        f"{clock.from_micros('ended')} AS ended_at",
        "changes",
        "(coalesce(ended, latest) - micros) DIV 1000000 AS dwell_seconds",
    )


def iter_stays(
    open_stay: Stay | None, moves: Iterable[Move], radius: float
) -> Iterator[Stay]:
    """Yield one point's stays, resuming from ``open_stay`` if given. The last stay may still be open."""
    for move in moves:
        if open_stay and move.is_within(radius, open_stay):
            open_stay = open_stay._replace(changes=open_stay.changes + 1)
            continue
        if open_stay:
            yield open_stay._replace(ended=move.micros)
        open_stay = None if math.isnan(move.x) else Stay(*move)
    if open_stay:
        yield open_stay


def _assign_runs(moves: DataFrame, radius: float) -> DataFrame:
    """Assign a run number to each move.

    Each run's first move is also copied to the previous run, with null coordinates, to close that run's last stay.
    """
    lagged = with_previous(moves, "point_id", ["micros", "change_id"], "struct(x, y)")
    is_near = f"{distance(POINT, Point.columns('previous.'))} <= {double(CERTAIN_JUMP * radius + 1e-150)}"
    flagged = lagged.selectExpr("* EXCEPT (previous)", f"IF({is_near}, 0, 1) AS cuts")
    numbered = with_running_aggregates(
        flagged, ["point_id"], ["micros", "change_id"], run=("sum", "cuts")
    )
    exploded = numbered.selectExpr("*", "explode(sequence(0, cuts)) AS back")
    coordinate_exprs = (f"IF(back = 0, {axis}, NULL) AS {axis}" for axis in POINT)
    return exploded.selectExpr(
        "run - back AS run", "point_id", "micros", "change_id", *coordinate_exprs
    )


def _find_stays_in_runs(
    batches: Iterator[pa.RecordBatch], radius: float
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    stays = (
        (point_id, *stay)
        for (point_id, _), run in groupby(rows, key=lambda row: row[:2])
        for stay in iter_stays(None, (Move(*row[2:]) for row in run), radius)
    )
    column_names = ("point_id", *Stay._fields)
    schema = pa.schema(
        (name, pa.float64() if name in ("x", "y") else pa.int64())
        for name in column_names
    )
    for chunk in batched(stays, _STAYS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
