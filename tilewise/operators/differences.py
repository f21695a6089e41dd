"""Diff two large tables without shuffling the key ranges in which they match.

Each key range has an order-independent digest, so tasks can compute it by partial aggregation. Only ranges whose
digests differ are re-read and compared row by row, with a single shuffle for both directions.
The probability of a digest collision between two different ranges is about 2 ** -64.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType

from tilewise.runtime import aggregate, checkpoint_with_metrics, fits_broadcast
from tilewise.sources.store import build_key_range_filter

# A range covers 2 ** 8 keys. Narrower ranges skip more rows when changes are scattered, but need more digests.
RANGE_BITS = 8

# Row hashes are summed in chunks of this many bits, which allows 2 ** 41 rows per range without overflow.
_PART_BITS = 22

# Heavily duplicated rows in the difference are expanded in batches of this size.
_COPY_BATCH_SIZE = 1 << 16


def bag_difference(
    old: DataFrame, new: DataFrame, key: str, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Return ``old.exceptAll(new)`` with ``side`` set to ``removed``, and ``new.exceptAll(old)`` with ``added``.

    The tables must have the same columns. ``key`` is an integer column that may contain duplicates and nulls.
    """
    columns = [f"`{name}`" for name in old.columns]
    old, new = (
        with_key_range(table.select(*columns), key, range_bits) for table in (old, new)
    )
    return differing_rows(old, new, range_digests(old), range_digests(new))


def with_key_range(rows: DataFrame, key: str, range_bits: int) -> DataFrame:
    """Add ``_range``, the index of the row's key range."""
    return rows.selectExpr(
        "*", f"shiftright(coalesce(bigint({key}), 0), {range_bits}) AS _range"
    )


def range_digests(rows: DataFrame) -> DataFrame:
    """Compute ``(_range, digest)`` from the output of :func:`with_key_range`."""
    # Spark's hash functions skip nulls, so null positions must be hashed explicitly.
    null_markers = (
        (
            f"`{field.name}` IS NULL"
            if isinstance(field.dataType, AtomicType)
            else f"to_json(array(`{field.name}`))"
        )
        for field in rows.schema
    )
    hashed = rows.selectExpr(
        "_range", f"xxhash64(*, {', '.join(null_markers)}) AS hash"
    )
    sum_exprs = (
        f"sum(shiftrightunsigned(hash, {shift}) & {2**_PART_BITS - 1}) AS bits_{shift}"
        for shift in range(0, 64, _PART_BITS)
    )
    return aggregate(
        hashed.groupBy("_range"),
        f"struct(count(*) AS rows, {', '.join(sum_exprs)}) AS digest",
    )


def differing_rows(
    old: DataFrame, new: DataFrame, old_digests: DataFrame, new_digests: DataFrame
) -> DataFrame:
    """Compute :func:`bag_difference` from outputs of :func:`with_key_range` and their precomputed digests."""
    unmatched_digests = (
        old_digests.union(new_digests)
        .groupBy("_range", "digest")
        .count()
        .filter("count = 1")
    )
    signed_rows = old.selectExpr("*", "-1 AS _change").unionByName(
        new.selectExpr("*", "1 AS _change")
    )
    candidates = _filter_by_ranges(signed_rows, unmatched_digests.select("_range"))
    columns = [f"`{name}`" for name in old.columns if name != "_range"]
    net_changes = aggregate(
        candidates.groupBy(*columns), "sum(_change) AS _change"
    ).filter("_change != 0")
    batches = net_changes.selectExpr(
        "*", f"explode(sequence(abs(_change), 1, -{_COPY_BATCH_SIZE})) AS _left"
    )
    side = "IF(_change < 0, 'removed', 'added')"
    return batches.selectExpr(
        *columns,
        f"explode(array_repeat({side}, int(least(_left, {_COPY_BATCH_SIZE})))) AS side",
    )


def _filter_by_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter rows to the given key ranges without shuffling them.

    If there are too many ranges to broadcast, they are widened. This only adds rows that match in both tables.
    """
    for shift in range(0, 64, 8):
        widened, metrics = checkpoint_with_metrics(
            ranges.selectExpr(f"shiftright(_range, {shift}) AS _range").distinct()
        )
        if not shift:
            rows = rows.filter(build_key_range_filter(widened, "_range"))
            ranges = widened
        if fits_broadcast(rows.sparkSession, metrics.bytes):
            broadcast_ranges = broadcast(widened.toDF("_wanted"))
            return rows.join(
                broadcast_ranges,
                expr(f"shiftright(_range, {shift}) = _wanted"),
                "left_semi",
            )
    return rows
