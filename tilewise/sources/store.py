"""Incrementally updated Parquet tables that remain readable during writes.

Plain Parquet has no upsert, and overwriting a folder loses data if the job fails. An update therefore writes
new files alongside the old ones, only for the affected partitions, and then publishes a small manifest of
the current files::

    <store>/<table>/month=201201/write=<random>/*.parquet
    <store>/commits/0000000007.json

Commits are atomic across all tables in a store. Only one writer at a time is supported. Tiered compaction merges
eight folders of the same generation at a time, so a row is rewritten only a logarithmic number of times.
Superseded files are never deleted here; :meth:`Store.current_folders` lists the folders a cleanup must retain.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr

from tilewise.functions import clock
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics
from tilewise.sources import files

_SINGLE_PARTITION = "0"

# Number of same-generation folders in a partition that triggers compaction into the next generation.
FOLDERS_PER_MERGE = 8

# Maximum number of key ranges that a lookup pushes down to the Parquet reader.
_MAX_KEY_RANGES = 32

# Identifies a table folder as (partition, write ID).
ManifestEntry = tuple[int, str]


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. ``partition`` is a low-cardinality integer SQL expression.

    Each file is sorted by the ``sorted_by`` columns, so a filter on the first column can skip most pages.
    ``condense`` is applied during compaction and must reduce any subset of the rows to an equivalent, smaller set.
    """

    name: str
    schema: str
    partition: str = _SINGLE_PARTITION
    folder_prefix: str = "part"
    sorted_by: tuple[str, ...] = ()
    condense: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def by_month(
        cls, name: str, schema: str, time_column: str, sorted_by: tuple[str, ...] = ()
    ) -> Table:
        """Define a table partitioned by the month (``yyyyMM``) of a date or timestamp column."""
        return cls(name, schema, clock.year_month_key(time_column), "month", sorted_by)

    @property
    def parts_sql(self) -> str:
        """SQL aggregate expression that collects the distinct partition values."""
        return f"collect_set({self.partition})"


@dataclass(frozen=True)
class TableWrite:
    """Rows to write to a table. Partitions in ``replacing`` are overwritten; the rest are appended to."""

    table: Table
    rows: DataFrame
    replacing: Collection[int] = ()


class Store:
    """The tables under a root folder, as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        commits = files.list_folder(spark, f"{path}/commits")
        self._state = {"version": 0, "batch_id": -1, "tables": {}}
        if commits:
            self._state = json.loads(
                files.read_text(spark, f"{path}/commits/{commits[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch of the store's stream is already committed."""
        return batch_id <= self._state["batch_id"]

    def parts(self, table: Table) -> list[int]:
        return sorted({partition for partition, _ in self._current(table)})

    def current_folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        return [
            self._folder(table, *entry) for entry in self._current(table, partitions)
        ]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect the result."""
        return self._read(table, self._current(table, partitions))

    def unseen(self, table: Table, rows: DataFrame, key: str) -> DataFrame:
        """Return the distinct rows whose integer ``key`` is not yet in the table.

        Rows with equal keys are assumed to be exact duplicates and so share a partition. Only the incoming rows'
        partitions are scanned, filtered by :func:`build_key_range_filter`.
        """
        rows, metrics = checkpoint_with_metrics(rows.distinct(), parts=table.parts_sql)
        partitions = set(metrics.parts) & set(self.parts(table))
        if not partitions:
            return rows
        existing = self.read(table, partitions).filter(
            build_key_range_filter(rows, key)
        )
        return checkpoint(rows.join(existing, key, "left_anti").select(*rows.columns))

    def upsert(
        self, table: Table, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> TableWrite:
        """Build a write that overwrites the affected partitions with ``merge_fn`` of their existing and new rows."""
        rows, metrics = checkpoint_with_metrics(rows, parts=table.parts_sql)
        partitions = list(metrics.parts)
        return TableWrite(
            table,
            merge_fn(self.read(table, partitions).unionByName(rows)),
            replacing=partitions,
        )

    def add_counts(self, table: Table, rows: DataFrame) -> TableWrite:
        """Build an :meth:`upsert` that sums the last column, grouped by all other columns."""
        *keys, count_col = rows.columns
        return self.upsert(
            table,
            rows,
            lambda df: aggregate(df.groupBy(*keys), f"sum({count_col}) AS {count_col}"),
        )

    def commit(self, *writes: TableWrite, batch_id: int | None = None) -> None:
        """Commit all writes atomically, then run any compaction that is due."""
        tables = {}
        for write in writes:
            retained = [
                (part, write_id)
                for part, write_id in self._current(write.table)
                if part not in write.replacing
            ]
            tables[write.table.name] = retained + self._save(
                write.table, write.rows, generation=0
            )
        self._publish(tables, batch_id)
        for write in writes:
            while to_compact := self._due_for_merging(write.table):
                self._merge(write.table, to_compact)

    def compact(self, table: Table, partitions: Collection[int]) -> None:
        """Compact each given partition into one folder, regardless of the compaction threshold."""
        self._merge(table, self._current(table, partitions))

    def _current(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[ManifestEntry]:
        entries = self._state["tables"].get(table.name, [])
        return [
            (part, write_id)
            for part, write_id in entries
            if partitions is None or part in partitions
        ]

    def _folder(self, table: Table, partition: int, write_id: str) -> str:
        return f"{self.path}/{table.name}/{table.folder_prefix}={partition}/write={write_id}"

    def _read(self, table: Table, entries: list[ManifestEntry]) -> DataFrame:
        folders = (files.escape_glob(self._folder(table, *entry)) for entry in entries)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def _due_for_merging(self, table: Table) -> list[ManifestEntry]:
        """Return the folders to compact next: the full (generation, partition) groups with the lowest generation."""
        folder_counts = Counter(
            (_compaction_generation(write_id), part)
            for part, write_id in self._current(table)
        )
        full_groups = sorted(
            group
            for group, count in folder_counts.items()
            if count >= FOLDERS_PER_MERGE
        )
        due = {group for group in full_groups if group[0] == full_groups[0][0]}
        return [
            (part, write_id)
            for part, write_id in self._current(table)
            if (_compaction_generation(write_id), part) in due
        ]

    def _merge(self, table: Table, entries: list[ManifestEntry]) -> None:
        rows = self._read(table, entries)
        generation = max(
            (_compaction_generation(write_id) + 1 for _, write_id in entries), default=0
        )
        compacted = self._save(
            table, table.condense(rows) if table.condense else rows, generation
        )
        self._publish(
            {table.name: sorted(set(self._current(table)) - set(entries)) + compacted}
        )

    def _publish(
        self,
        updated_tables: dict[str, list[ManifestEntry]],
        batch_id: int | None = None,
    ) -> None:
        state = {
            "version": self.version + 1,
            "batch_id": self._state["batch_id"] if batch_id is None else batch_id,
            "tables": self._state["tables"] | updated_tables,
        }
        files.publish_text(
            self.spark,
            f"{self.path}/commits",
            f"{state['version']:010d}.json",
            json.dumps(state),
        )
        self._state = state

    def _save(
        self, table: Table, rows: DataFrame, generation: int
    ) -> list[ManifestEntry]:
        """Stage the rows in uncommitted folders and return a manifest entry for each partition written."""
        partition_col = table.folder_prefix
        write_id = f"{uuid.uuid4().hex}-{generation}"
        rows = rows.selectExpr("*", f"{table.partition} AS {partition_col}")
        if table.partition != _SINGLE_PARTITION:
            # Without rebalancing, every task would write a file to every partition. Large partitions are still split.
            rows = rows.hint("rebalance", partition_col)
        rows = rows.selectExpr("*", f"'{write_id}' AS write")
        if table.sorted_by:
            rows = rows.sortWithinPartitions(partition_col, "write", *table.sorted_by)
        metrics = Observation()
        writer = rows.observe(
            metrics, collect_set(partition_col).alias("parts")
        ).write.partitionBy(partition_col, "write")
        writer.parquet(f"{self.path}/{table.name}", mode="append")
        return [(partition, write_id) for partition in metrics.get["parts"]]


def build_key_range_filter(rows: DataFrame, key: str) -> str:
    """Build a SQL range predicate that covers all integer keys in a batch and can be pushed down to Parquet.

    The key range is split into equal-width buckets, each narrowed to its minimum and maximum key. This prevents a
    few old keys among many new ones from forcing a scan of everything in between.
    """
    min_key, max_key = rows.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is None:
        return "false"
    bucket = expr(
        f"shiftright({key}, {((max_key - min_key) // (_MAX_KEY_RANGES - 1)).bit_length()})"
    )
    ranges = aggregate(rows.groupBy(bucket), f"min({key})", f"max({key})").collect()
    return " OR ".join(
        f"({key} >= {lower}L AND {key} <= {upper}L)"
        for _, lower, upper in ranges
        if lower is not None
    )


def _compaction_generation(write_id: str) -> int:
    """Parse the generation from a write ID: the number of times the folder's rows have been compacted."""
    return int(write_id.partition("-")[2] or 0)
