"""Table snapshots that can be diffed without a change log.

Each snapshot stores a digest per key range alongside its rows. A diff reads the digests first, then only the
Parquet pages of the ranges that differ::

    <path>/rows/*.parquet
    <path>/digests/*.parquet
    <path>/layout.json
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tilewise.operators.differences import (
    RANGE_BITS,
    differing_rows,
    range_digests,
    with_key_range,
)
from tilewise.sources import files

_LAYOUT_FILE = "layout.json"


class Snapshot:
    """A snapshot stored under ``path``. The layout file is written last, so a partial write cannot be opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
        self._rows, self._digests = (
            _read(spark, f"{path}/{subdir}") for subdir in ("rows", "digests")
        )

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, key: str, range_bits: int = RANGE_BITS
    ) -> Snapshot:
        """Write the rows to a new directory, clustered by ranges of the integer ``key`` column."""
        spark = rows.sparkSession
        with_key_range(rows, key, range_bits).sortWithinPartitions(
            "_range"
        ).write.parquet(f"{path}/rows")
        range_digests(_read(spark, f"{path}/rows")).write.parquet(f"{path}/digests")
        layout = {"columns": rows.dtypes, "key": key, "range_bits": range_bits}
        files.publish_text(spark, path, _LAYOUT_FILE, json.dumps(layout))
        return cls(spark, path)

    def rows(self) -> DataFrame:
        return self._rows.drop("_range")

    def changes_to(self, newer: Snapshot) -> DataFrame:
        """Return the diff: ``side`` is ``removed`` for rows only in this snapshot, ``added`` if only in ``newer``."""
        if self.layout != newer.layout:
            raise ValueError(
                f"versions with different layouts cannot be compared: {self.layout} and {newer.layout}"
            )
        return differing_rows(self._rows, newer._rows, self._digests, newer._digests)


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(folder))
