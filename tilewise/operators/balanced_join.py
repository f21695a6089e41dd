"""Skew-aware equi-join used by all spatial joins: broadcast when safe, otherwise a salted shuffle join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from tilewise.runtime import (
    aggregate,
    checkpoint_with_metrics,
    fits_broadcast,
    measure_bytes,
    row_bytes,
    shuffle_partitions,
)

JoinType = Literal["inner", "left", "left_anti"]

# Target rows per salt block on each side of a skewed key. The block count is capped at what is needed
# to fill all shuffle partitions evenly, because the other side is replicated once per block.
BLOCK_ROWS = 4096
_MAX_BLOCKS_PER_PARTITION = 8

# Salt only the most skewed keys to bound the size of the skew table. Each remaining key accounts
# for less than 1/10,000 of the work and is joined without salting.
_MAX_CROWDED_KEYS = 10_000

# Approximate number of rows sampled per block to detect skewed keys. The estimate only affects
# partitioning, never the join result.
SAMPLED_PER_BLOCK = 32

# Approximate upper limit on the in-memory row bytes per task in a shuffle join.
BYTES_PER_TASK = 256 << 20

# Size bounds can be large overestimates, so cap the task count at this multiple of the shuffle partitions.
_MAX_TASKS_PER_PARTITION = 128


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_bytes: float,
    condition: str = "true",
    how: JoinType = "inner",
) -> DataFrame:
    """Equi-join on ``keys`` and an SQL ``condition`` without letting skewed keys overload a task.

    ``right_bytes`` is a measured or proven upper bound on the size of ``right``. If it is too large to broadcast,
    a single pass detects skewed keys and measures ``left``, which an inner join may broadcast instead. The join
    keys appear once in the result; no other column name may appear on both sides.

    Pass ``math.inf`` if no bound is known. ``right`` is then never broadcast, and is measured if it must be shuffled.
    """
    if fits_broadcast(left.sparkSession, right_bytes):
        return _join(left, broadcast(right), keys, condition, how)
    key_stats, metrics = checkpoint_with_metrics(
        _estimate_key_skew(left, right if how == "inner" else None, keys),
        crowded="count_if(NOT _is_total)",
        left_bytes="coalesce(max(_left_bytes), 0)",
    )
    if how == "inner" and fits_broadcast(left.sparkSession, metrics.left_bytes):
        return _join(broadcast(left), right, keys, condition, how)
    # Measure an unknown size rather than assume it is huge: even empty tasks cost time and driver memory.
    total_bytes = metrics.left_bytes + (
        measure_bytes(right) if math.isinf(right_bytes) else right_bytes
    )
    if not metrics.crowded:
        return _merge_join(left, right, keys, condition, how, total_bytes)
    skewed_keys = key_stats.filter("NOT _is_total")
    left = _salt_and_replicate(left, skewed_keys, keys, "left", "right")
    right = _salt_and_replicate(right, skewed_keys, keys, "right", "left")
    salt_cols = ["_left_block", "_right_block"]
    return _merge_join(
        left, right, [*keys, *salt_cols], condition, how, total_bytes
    ).drop(*salt_cols)


def left_join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows``, whose keys may be skewed, to a ``lookup`` table with one row per key."""
    lookup, metrics = checkpoint_with_metrics(lookup)
    return balanced_join(rows, lookup, keys, metrics.bytes, how="left")


def prefix_conflicting_columns(
    left: DataFrame,
    right: DataFrame,
    left_prefix: str,
    right_prefix: str,
    shared: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Prefix the column names that appear in both DataFrames, except those listed in ``shared``."""
    conflicts = (set(left.columns) & set(right.columns)) - set(shared)
    if not conflicts:
        return left, right
    return (
        left.withColumnsRenamed({name: left_prefix + name for name in conflicts}),
        right.withColumnsRenamed({name: right_prefix + name for name in conflicts}),
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: str,
    how: JoinType,
    equals: str = "=",
) -> DataFrame:
    aliases = {key: f"_twin_{key}" for key in keys}
    join_expr = " AND ".join(
        [
            *(f"{key} {equals} {alias}" for key, alias in aliases.items()),
            f"({condition})",
        ]
    )
    return left.join(right.withColumnsRenamed(aliases), expr(join_expr), how).drop(
        *aliases.values()
    )


def _merge_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: str,
    how: JoinType,
    size: float,
) -> DataFrame:
    """Run a sort-merge join, adding partitions if the combined ``size`` in bytes requires them.

    Replicating rows across tiles can make the data many times larger than the shuffle partitions were tuned for.
    """
    num_tasks = math.ceil(
        min(
            size / BYTES_PER_TASK,
            _MAX_TASKS_PER_PARTITION * shuffle_partitions(left.sparkSession),
        )
    )
    if num_tasks > shuffle_partitions(left.sparkSession):
        left = left.repartition(num_tasks, *keys)
        right = right.repartition(num_tasks, *keys)
    return _join(left, right.hint("merge"), keys, condition, how)


def _estimate_key_skew(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the most skewed keys with the number of salt blocks for each side.

    An extra row, flagged ``_is_total``, aggregates all rows rather than the sample, so its ``_left_bytes``
    is exact. If ``right`` is None, that side gets a single block.
    """
    sample_rate = min(1.0, SAMPLED_PER_BLOCK / BLOCK_ROWS)
    max_blocks = _MAX_BLOCKS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    rows = left.selectExpr(*keys, f"{row_bytes(left)} AS _bytes")
    if right is not None:
        rows = rows.unionByName(right.selectExpr(*keys, "0L AS _bytes"))
    flagged = rows.selectExpr("*", f"rand(0) < {sample_rate}D AS _drawn").selectExpr(
        "*", "explode(IF(_drawn, array(true, false), array(true))) AS _is_total"
    )
    keyed = flagged.selectExpr(
        "_is_total", "_bytes", *(f"IF(_is_total, NULL, {key}) AS {key}" for key in keys)
    )
    key_stats = aggregate(
        keyed.groupBy("_is_total", *keys),
        *(
            f"least(greatest(ceil(count_if({is_side}) / {sample_rate * BLOCK_ROWS}D), 1), {max_blocks}) AS _{side}_blocks"
            for side, is_side in (("left", "_bytes > 0"), ("right", "_bytes = 0"))
        ),
        "sum(_bytes) AS _left_bytes",
    )
    block_pairs = expr("double(_left_blocks) * _right_blocks")
    skew_stats = key_stats.filter(col("_is_total") | (block_pairs > 1))
    return skew_stats.orderBy(desc("_is_total"), block_pairs.desc()).limit(
        _MAX_CROWDED_KEYS
    )


def _salt_and_replicate(
    rows: DataFrame, crowded: DataFrame, keys: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row to one salt block on its own side and replicate it for every block on the other side.

    Each left/right pair with the same key is then joined exactly once. The salt comes from the row's position in
    its partition, so duplicate rows are spread out too. Rows with skewed keys are sorted by content hash first,
    so a retried task assigns the same salts regardless of input order.
    """
    hash_inputs = ", ".join(
        f"string(`{name}`)" if "map<" in dtype or "variant" in dtype else f"`{name}`"
        for name, dtype in rows.dtypes
    )
    # Use null-safe equality: null keys match nothing in the main join, but can still cause skew.
    with_block_counts = _join(
        rows, broadcast(crowded), keys, "true", "left", equals="<=>"
    )
    ordered = with_block_counts.sortWithinPartitions(
        expr(f"IF(_{side}_blocks > 1, xxhash64({hash_inputs}), NULL)")
    )
    return ordered.selectExpr(
        "*", "monotonically_increasing_id() AS _place"
    ).selectExpr(
        *(f"`{name}`" for name in rows.columns),
        f"pmod(xxhash64(_place), coalesce(_{side}_blocks, 1)) AS _{side}_block",
        f"explode(sequence(0, coalesce(_{other_side}_blocks, 1) - 1)) AS _{other_side}_block",
    )
