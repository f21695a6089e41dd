"""Incrementally maintain a table of stays from a stream of position changes that may arrive out of order.

Spark's state store holds each point's open stay and a buffer of recent changes. Nearly all changes fall within or
after that buffer and are applied from state alone: the batch appends the changed stays without reading any stored
table. A processing-time timeout evicts the buffer of an idle point, leaving only fixed-size state.

An older change triggers a *replay* instead: the point's stays are recomputed from its stored changes, starting at
the stay that contains the change. Hot keys are also replayed, so no single task has to process all of their changes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tilewise.operators import dwells
from tilewise.operators.balanced_join import balanced_join
from tilewise.operators.dwells import (
    CERTAIN_JUMP,
    MOVE_SCHEMA,
    STAY_SCHEMA,
    Move,
    Stay,
    iter_stays,
)
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    parallel_tasks,
    register_pickle_by_value,
)
from tilewise.sources.store import Table, TableWrite, build_key_range_filter
from tilewise.streaming.job import StreamJob

# Maximum number of recent changes buffered in each point's state.
RECENT_MOVES = 64

# A point with more rows than this in one input Arrow batch is treated as a hot key.
FLOOD_ROWS = 256

_MOVE = "struct<micros: bigint, change_id: bigint, x: double, y: double>"
_STAY = "struct<micros: bigint, change_id: bigint, x: double, y: double, changes: bigint, ended: bigint>"
_STATE_SCHEMA = (
    f"settled {_MOVE}, stay {_STAY}, is_doubtful boolean, recent array<{_MOVE}>"
)
_PLACE_IN_TRACK = "struct(micros, change_id)"

register_pickle_by_value(__name__)


def _latest_versions(stays: DataFrame) -> DataFrame:
    """Return each stay's latest version. ``changes = 0`` is a tombstone, overridden by a live row in the same batch."""
    versions = stays.groupBy("point_id", "change_id")
    latest = aggregate(
        versions, "max(struct(version, changes, ended, micros, x, y)) AS latest"
    )
    return latest.select("point_id", "change_id", "latest.*")


MOVES = Table(
    "moves", MOVE_SCHEMA, sorted_by=("point_id", "micros"), condense=DataFrame.distinct
)
STAYS = Table(
    "stays",
    f"{STAY_SCHEMA}, version bigint",
    sorted_by=("point_id",),
    condense=_latest_versions,
)


class PointDwells(StreamJob):
    """Streaming equivalent of :func:`tilewise.operators.dwells.compute_dwells` for stays within ``radius``.

    A point is idle after ``idle_seconds`` without a change. This setting affects performance only, never the result.

    Spark spends milliseconds on every state key that a batch touches. When batches touch many points, as in a
    backfill, set ``groups`` to hash the points into that many shared states; a group is idle when all its points are.
    This does not affect the result either, but must not change across restarts.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        radius: float,
        idle_seconds: float = 3600,
        groups: int | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.radius = radius
        self.idle_seconds = idle_seconds
        self.groups = groups

    def prepare(self, stream: DataFrame) -> DataFrame:
        salt_fn = partial(
            _salt_hot_keys, most=FLOOD_ROWS, lanes=parallel_tasks(stream.sparkSession)
        )
        salted = dwells.as_moves(stream).mapInArrow(
            salt_fn, f"{MOVE_SCHEMA}, lane bigint, is_flood boolean"
        )
        update_fn = partial(
            _update_track_state,
            radius=self.radius,
            kept=RECENT_MOVES,
            idle_ms=math.ceil(1000 * self.idle_seconds),
        )
        if self.groups:
            salted = salted.withColumn("group", pmod(xxhash64("point_id"), self.groups))
        return salted.groupBy(
            "group" if self.groups else "point_id", "lane"
        ).applyInPandasWithState(
            partial(update_fn, is_shared=bool(self.groups)),
            f"kind string, {STAY_SCHEMA}",
            (
                f"tracks map<bigint, struct<{_STATE_SCHEMA}>>"
                if self.groups
                else _STATE_SCHEMA
            ),
            self.output_mode,
            GroupStateTimeout.ProcessingTimeTimeout,
        )

    def update(self, batch: DataFrame) -> list[TableWrite]:
        rows, metrics = checkpoint_with_metrics(
            batch, replays="count_if(kind = 'replay')"
        )
        moves = rows.where("kind != 'stay'").select("point_id", *Move._fields)
        stays = rows.where("kind = 'stay'").drop("kind")
        if metrics.replays:
            stays = stays.unionByName(
                self._replay(rows.where("kind = 'replay'").select(*moves.columns))
            )
        return [
            TableWrite(MOVES, moves),
            TableWrite(
                STAYS, stays.selectExpr("*", f"{self.store.version}L AS version")
            ),
        ]

    def result(self) -> DataFrame:
        """Return the current stays, summarized by :func:`tilewise.operators.dwells.summarize_stays`."""
        current_stays = _latest_versions(self.store.read(STAYS)).where("changes > 0")
        return dwells.summarize_stays(current_stays, self.store.read(MOVES))

    def _replay(self, moves: DataFrame) -> DataFrame:
        """Retract and recompute each point's stays, from the last stay that starts before these moves."""
        earliest = aggregate(
            moves.groupBy("point_id"), f"min({_PLACE_IN_TRACK}) AS earliest"
        )
        earliest, metrics = checkpoint_with_metrics(earliest)
        key_filter = build_key_range_filter(earliest, "point_id")

        def filter_by_cutoff(
            rows: DataFrame, operator: str, cutoffs: DataFrame
        ) -> DataFrame:
            condition = f"{_PLACE_IN_TRACK} {operator} earliest"
            return balanced_join(
                rows, cutoffs, ["point_id"], metrics.bytes, condition
            ).drop("earliest")

        versions = balanced_join(
            self.store.read(STAYS).where(key_filter),
            earliest,
            ["point_id"],
            metrics.bytes,
        )
        stored = checkpoint(_latest_versions(versions).where("changes > 0"))
        prior_starts = aggregate(
            filter_by_cutoff(stored, "<", earliest).groupBy("point_id"),
            f"max({_PLACE_IN_TRACK}) AS start",
        )
        replay_from = earliest.join(prior_starts, "point_id", "left")
        replay_from = checkpoint(
            replay_from.selectExpr("point_id", "coalesce(start, earliest) AS earliest")
        )

        history = filter_by_cutoff(
            self.store.read(MOVES).where(key_filter).unionByName(moves),
            ">=",
            replay_from,
        )
        tombstones = filter_by_cutoff(stored, ">=", replay_from).selectExpr(
            "* EXCEPT (version, changes)", "0L AS changes"
        )
        return dwells.find_stays(
            checkpoint(history.distinct()), self.radius
        ).unionByName(tombstones)


@dataclass
class TrackState:
    """Per-point state: the ``recent`` move buffer, the last ``settled`` move before it, and the ``stay`` open then.

    A replay may invalidate that stay, in which case ``is_doubtful`` is set until a move is guaranteed to end it.
    """

    settled: Move | None = None
    stay: Stay | None = None
    is_doubtful: bool = False
    recent: list[Move] = field(default_factory=list)

    @classmethod
    def load(cls, saved: tuple | None) -> TrackState:
        if not saved:
            return cls()
        settled, stay, is_doubtful, recent = saved
        return cls(
            settled and Move(*settled),
            stay and Stay(*stay),
            is_doubtful,
            [Move(*move) for move in recent],
        )

    def saved(self) -> tuple:
        return self.settled, self.stay, self.is_doubtful, self.recent

    def skip_to(self, move: Move) -> None:
        """Advance ``settled`` to at least this move and flag the track for replay, as some moves bypassed the state."""
        self.settled, self.is_doubtful = max(move, self.settled or move), True

    def take(self, moves: list[Move], radius: float) -> list[Stay]:
        """Merge moves into the buffer. Return changed stays and tombstones, or nothing if a replay is needed."""
        previous = {
            stay.change_id: stay for stay in iter_stays(self.stay, self.recent, radius)
        }
        merged = sorted(
            {move.change_id: move for move in (*self.recent, *moves)}.values()
        )
        self.recent = [
            move for move in merged if not self.settled or move[:2] > self.settled[:2]
        ]
        self.is_doubtful |= len(self.recent) < len(merged)
        if self.is_doubtful:
            return []
        changed = [
            stay
            for stay in iter_stays(self.stay, self.recent, radius)
            if previous.pop(stay.change_id, None) != stay
        ]
        return changed + [stay._replace(changes=0) for stay in previous.values()]

    def settle(self, kept: int, radius: float) -> None:
        """Evict all but the last ``kept`` moves, applying them to the open stay. Continue while ``is_doubtful``."""
        remaining = len(self.recent)
        while remaining > kept or (remaining and self.is_doubtful):
            move, remaining = self.recent[-remaining], remaining - 1
            if self.is_doubtful and not move.is_within(
                CERTAIN_JUMP * radius + 1e-150, self.settled
            ):
                self.stay, self.is_doubtful = None, False
            open_stays = (
                stay
                for stay in iter_stays(self.stay, [move], radius)
                if stay.ended is None
            )
            self.settled, self.stay = move, next(open_stays, None)
        self.recent = self.recent[len(self.recent) - remaining :]


def _salt_hot_keys(
    batches: Iterator[pa.RecordBatch], most: int, lanes: int
) -> Iterator[pa.RecordBatch]:
    """Salt hot keys across ``lanes`` stateless buckets. Each key's last move keeps salt 0 to update its state."""
    for batch in batches:
        rows = batch.sort_by(
            [(name, "ascending") for name in ("point_id", "micros", "change_id")]
        )
        _, offsets, counts = np.unique(
            rows["point_id"], return_index=True, return_counts=True
        )
        is_hot_key = np.repeat(counts > most, counts)
        salt = is_hot_key * (1 + np.arange(len(rows)) % lanes)
        salt[offsets + counts - 1] = 0
        yield rows.append_column("lane", pa.array(salt)).append_column(
            "is_flood", pa.array(is_hot_key)
        )


def _update_track_state(
    key: tuple,
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    radius: float,
    kept: int,
    idle_ms: int,
    is_shared: bool,
) -> Iterator[pd.DataFrame]:
    """Update the group state, emitting a ``move`` or ``replay`` row per change and a ``stay`` row per changed stay."""
    group_key, salt = key
    if salt:
        for chunk in chunks:
            yield _to_output_frame(
                [
                    ("replay", point_id, *Stay(*move))
                    for point_id, move, _ in _iter_moves(chunk)
                ]
            )
        return
    tracks = {}
    moves_by_point = defaultdict(list)
    rows = []
    if state.exists:
        tracks = dict(state.get[0]) if is_shared else {group_key: state.get}
    for chunk in () if state.hasTimedOut else chunks:
        for point_id, move, is_hot_key in _iter_moves(chunk):
            moves_by_point[point_id].append((move, is_hot_key))
    for point_id in tracks if state.hasTimedOut else moves_by_point:
        track = TrackState.load(tracks.get(point_id))
        if not state.hasTimedOut:
            rows += _advance_track(point_id, track, moves_by_point[point_id], radius)
        track.settle(0 if state.hasTimedOut else kept, radius)
        tracks[point_id] = track.saved()
    state.update((tracks,) if is_shared else tracks[group_key])
    if not state.hasTimedOut:
        state.setTimeoutDuration(idle_ms)
        yield _to_output_frame(rows)


def _advance_track(
    point_id: int, track: TrackState, incoming: list[tuple[Move, bool]], radius: float
) -> list[tuple]:
    for move, is_hot_key in incoming:
        if is_hot_key:
            track.skip_to(move)
    moves = [move for move, _ in incoming]
    stays = track.take(moves, radius)
    kind = "replay" if track.is_doubtful else "move"
    return [(kind, point_id, *Stay(*move)) for move in moves] + [
        ("stay", point_id, *stay) for stay in stays
    ]


def _iter_moves(chunk: pd.DataFrame) -> Iterator[tuple[int, Move, bool]]:
    """Iterate over the rows as ``(point_id, move, is_hot_key)`` tuples."""
    moves = map(Move, *(chunk[name].tolist() for name in Move._fields))
    return zip(chunk["point_id"].tolist(), moves, chunk["is_flood"].tolist())


def _to_output_frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["kind", "point_id", *Stay._fields], dtype=object)
