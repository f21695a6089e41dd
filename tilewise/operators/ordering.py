"""Skew-resistant rankings and running aggregates that never process a whole table or key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, row_number, when, xxhash64

from tilewise.runtime import aggregate, checkpoint, parallel_tasks

# Rows sampled per partition to choose range boundaries. The boundaries affect only load balance, not results.
_SAMPLES_PER_PARTITION = 32

# SQL to merge a partition's running aggregate with the carry-over from earlier partitions. Either may be null.
_MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}


def top_rows(
    df: DataFrame, k: int, order: Sequence[str | Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with a 1-based ``position``.

    In both cases Spark reduces each partition to its local top ``k`` before the shuffle.
    """
    if not by:
        # Only k rows remain to be ranked. A constant partition key avoids Spark's unpartitioned window warning.
        top_k = (
            df.orderBy(*order)
            .limit(k)
            .selectExpr("*", "explode(array(0)) AS _first_rows")
        )
        return top_rows(top_k, k, order, by=["_first_rows"]).drop("_first_rows")
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.select(position.alias("position"), "*").filter(f"position <= {k}")


def count_at_or_above(df: DataFrame, column: str) -> DataFrame:
    """Return ``(column, tied, at_or_above)`` for each distinct value of ``column``, which must be non-negative.

    ``tied`` counts the rows equal to the value and ``at_or_above`` those greater than or equal to it. The running
    sum is computed within logarithmic buckets and then across them; doubles span fewer than 34,000 such buckets.
    """
    value_counts = aggregate(
        df.filter(f"{column} IS NOT NULL").groupBy(column), "count(*) AS tied"
    )
    bucketed = value_counts.selectExpr(
        "*", f"floor(16 * coalesce(log2({column}), -2000)) AS _band"
    )
    bucket_offsets = aggregate(
        bucketed.groupBy("_band"), "sum(tied) AS _rows"
    ).selectExpr("_band", "sum(_rows) OVER (ORDER BY _band DESC) - _rows AS _higher")
    return bucketed.join(broadcast(bucket_offsets), "_band").selectExpr(
        column,
        "tied",
        f"_higher + sum(tied) OVER (PARTITION BY _band ORDER BY {column} DESC) AS at_or_above",
    )


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``: the struct ``value`` of the preceding row with the same key.

    Equivalent to ``lag``, for skewed tables where one key may hold most rows. Rows are range-partitioned
    regardless of key boundaries, and only the last value of each partition is carried over to the next.
    """
    order_sql = ", ".join(order)
    partitioned = checkpoint(
        df.repartitionByRange(key, *order).selectExpr(
            "*", "spark_partition_id() AS _piece", f"{value} AS _value"
        )
    )
    last_values = aggregate(
        partitioned.groupBy(key, "_piece"),
        f"max_by(_value, struct({order_sql})) AS _last",
    )
    carryover = last_values.selectExpr(
        key,
        "_piece",
        f"lag(_last) OVER (PARTITION BY {key} ORDER BY _piece) AS _handed",
    )
    return partitioned.join(
        carryover.filter("_handed IS NOT NULL"), [key, "_piece"], "left"
    ).selectExpr(
        *df.columns,
        f"coalesce(lag(_value) OVER (PARTITION BY {key}, _piece ORDER BY {order_sql}), _handed) AS previous",
    )


def partition_by_range(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign rows to range partitions of roughly equal size by key and ``order``, one per parallel task.

    Partitions ignore key boundaries, so even identical rows can be split. Adds ``_key`` (a struct of the ``by``
    columns), ``_row`` (a tiebreaker), ``_piece`` (the partition ID) and ``_goes_on`` (whether the next partition
    starts with the same key). No rows are shuffled yet. Rows and boundaries are checkpointed, so the assignment is
    deterministic across task retries.
    """
    num_partitions = parallel_tasks(df.sparkSession)
    key_expr = f"struct({', '.join(by) or 0}) AS _key"
    keyed = checkpoint(
        df.selectExpr("*", key_expr, "monotonically_increasing_id() AS _row")
    )
    sort_key = F.expr(f"struct(_key, {', '.join(order)}, _row)")
    sample = (
        keyed.select(sort_key.alias("place"))
        .orderBy(xxhash64("place._row"))
        .limit(_SAMPLES_PER_PARTITION * num_partitions)
    )
    quantiles = f"filter(places, (place, i) -> i > 0 AND i % ceil(size(places) / {num_partitions}) = 0)"
    bounds = checkpoint(
        sample.selectExpr("sort_array(collect_list(place)) AS places").selectExpr(
            quantiles
        )
    ).scalar()

    assigned = keyed.selectExpr("*", "0 AS _passed")
    for bit in reversed(range((num_partitions - 1).bit_length())):
        candidate_id = col("_passed") + 2**bit
        reaches_bound = get(bounds, candidate_id - 1) <= sort_key
        assigned = assigned.withColumn(
            "_passed", when(reaches_bound, candidate_id).otherwise(col("_passed"))
        )
    # The generator makes the binary search run once. Without it, Catalyst would inline every step into a later filter.
    return assigned.withColumn("_next", get(bounds, col("_passed"))).selectExpr(
        "* EXCEPT (_passed, _next)",
        "inline(array(struct(_passed AS _piece, _next._key <=> _key AS _goes_on)))",
    )


def with_running_aggregates(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **aggs: tuple[str, str]
) -> DataFrame:
    """Add running aggregates, given as ``name=("sum" or "max", SQL)``, over each key's rows up to the current row.

    Replaces a window for tables with few or no keys. Each task processes one partition from
    :func:`partition_by_range`, starting from the totals of earlier partitions (at most one row each). Nulls sort
    first, and rows that tie on ``order`` are ordered arbitrarily.
    """
    partitioned = partition_by_range(df, by, order)
    partition_totals = aggregate(
        partitioned.filter("_goes_on").groupBy("_key", "_piece"),
        *(f"{func}({expr}) AS {name}" for name, (func, expr) in aggs.items()),
    )
    carryover = partition_totals.selectExpr(
        "_key",
        "_piece + 1 AS _piece",
        *(
            f"{func}({name}) OVER (PARTITION BY _key ORDER BY _piece) AS _carried_{name}"
            for name, (func, _) in aggs.items()
        ),
    )
    window_spec = f"PARTITION BY _piece, _key ORDER BY {', '.join(order)}, _row ROWS UNBOUNDED PRECEDING"
    local_aggregates = partitioned.repartitionById(
        parallel_tasks(df.sparkSession), "_piece"
    ).selectExpr(
        "*",
        *(
            f"{func}({expr}) OVER ({window_spec}) AS _within_{name}"
            for name, (func, expr) in aggs.items()
        ),
    )
    return local_aggregates.join(
        broadcast(carryover), ["_key", "_piece"], "left"
    ).selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            _MERGE_EXPRESSIONS[func].format(f"_within_{name}", f"_carried_{name}")
            + f" AS {name}"
            for name, (func, _) in aggs.items()
        ),
    )
