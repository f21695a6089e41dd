"""Moran's I over an area's grid squares. Neighbours share an edge or a corner (queen contiguity)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions.clock import Period
from tilewise.functions.stats import mean_and_stddev
from tilewise.operators.grid import (
    SQUARE,
    Area,
    Grid,
    block_sums,
    cell_counts,
    square_counts,
)
from tilewise.runtime import aggregate, checkpoint


def global_moran(pickups: DataFrame, period: Period, city: Area = Area()) -> DataFrame:
    """Compute the spatial autocorrelation of each day's pickups as ``(pickup_date, pickups, moran_i)``.

    ``moran_i`` is null if all squares have the same count. The cross-products of deviations from the mean are
    expanded algebraically, so empty squares do not need to be materialised.
    """
    days = pickups.sparkSession.range(1, period.days + 1).selectExpr(
        "CAST(id AS INT) AS z", f"{city.x[0]} AS x", f"{city.y[0]} AS y"
    )
    blocks = block_sums(
        cell_counts(pickups, Grid.by_day(period, city)),
        SQUARE,
        city.has_square(),
        ["z"],
        also=days,
    )
    daily_stats = aggregate(
        blocks.groupBy("z"),
        "sum(n) AS pickups",
        "sum(CAST(n AS DOUBLE) * (block_sum - n)) AS products",
        f"sum(n * ({city.block_size()} - 1)) AS appearances",
        *mean_and_stddev("n", str(city.size)),
    )
    pairs = city.neighbor_pairs
    return daily_stats.selectExpr(
        f"{period.date_sql('z')} AS pickup_date",
        "pickups",
        f"try_divide(products - 2 * mean * appearances + mean * mean * {pairs}, stddev * stddev * {pairs}) AS moran_i",
    )


def local_moran(pickups: DataFrame, city: Area = Area()) -> DataFrame:
    """Compute local Moran's I as ``(x, y, n, local_i, quadrant)`` for every square, including empty ones.

    The quadrant's two letters indicate whether the square's count and its neighbours' average are above the mean:
    ``HH`` and ``LL`` are clusters, ``HL`` and ``LH`` are outliers.
    """
    counts = checkpoint(square_counts(pickups, city))
    moments = counts.selectExpr(*mean_and_stddev("n", str(city.size))).selectExpr(
        "struct(*)"
    )
    blocks = block_sums(
        counts, SQUARE, city.has_square(), also=city.squares(pickups.sparkSession)
    )
    deviations = blocks.withColumn("_all", moments.scalar()).selectExpr(
        "*",
        "n - _all.mean AS own",
        f"try_divide(block_sum - n, {city.block_size()} - 1) - _all.mean AS lag",
    )
    return deviations.selectExpr(
        *SQUARE,
        "n",
        "try_divide(own * lag, _all.stddev * _all.stddev) AS local_i",
        "concat(IF(own > 0, 'H', 'L'), IF(lag > 0, 'H', 'L')) AS quadrant",
    )
