"""Taxi stand coverage metrics and site selection for new stands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tilewise.functions import geometry
from tilewise.functions.geometry import POINT, Point, neighbor_offsets
from tilewise.operators.distance_join import (
    planar_axes,
    points_without_neighbor,
    proximity_join,
    within_distance,
)
from tilewise.operators.grid import (
    OVERLAPPING_BLOCKS,
    SQUARE,
    Area,
    block_sums,
    tile_counts,
)
from tilewise.operators.nearest import with_nearest_distance
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)

_STAND = Point.columns("stand_")
_COMPETING_STAND = Point.columns("rival_")

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_stand_catchments(
    pickups: DataFrame, stands: DataFrame, distance: float
) -> DataFrame:
    """Return ``(stand_id, nearby, assigned, mean_distance)`` for every stand.

    ``nearby`` counts the pickups within ``distance``. Each is ``assigned`` to its nearest stand, with ties
    broken by lowest id. ``mean_distance`` is the average over the assigned pickups.

    The nearest stand is found by an anti-join against closer stands. Unlike ranking, this does not
    shuffle the pickups as long as the stands can be broadcast.
    """
    locations, metrics = checkpoint_with_metrics(
        aggregate(stands.groupBy(*POINT), "min(stand_id)")
    )
    pairs = proximity_join(
        pickups.select(*POINT),
        locations.toDF(*_STAND, "first_id"),
        planar_axes(POINT, _STAND, distance),
        within_distance(POINT, _STAND, distance),
        right_bytes=metrics.bytes,
    )
    # Emit two rows per pair: a nearest-stand candidate, and a row with null coordinates that
    # always passes the anti-join and counts towards ``nearby``.
    candidates = pairs.selectExpr(
        *_STAND, "first_id", "stack(2, x, y, NULL, NULL) AS (x, y)"
    ).selectExpr("*", f"{geometry.distance(POINT, _STAND)} AS away")
    competing_distance = geometry.distance(POINT, _COMPETING_STAND)
    nearest = proximity_join(
        candidates,
        locations.toDF(*_COMPETING_STAND, "rival_id"),
        planar_axes(POINT, _COMPETING_STAND, distance),
        f"IF(rival_id < first_id, {competing_distance} <= away, {competing_distance} < away)",
        "left_anti",
        metrics.bytes,
    )
    totals = aggregate(
        nearest.groupBy(*_STAND, "first_id"),
        "count_if(x IS NULL) AS near",
        "count(x) AS won",
        "sum(away) AS travel",
    )
    return stands.join(
        totals.withColumnsRenamed(dict(zip(_STAND, POINT))), list(POINT), "left"
    ).selectExpr(
        "stand_id",
        "coalesce(near, 0) AS nearby",
        "IF(stand_id = first_id, won, 0) AS assigned",
        "try_divide(travel, assigned) AS mean_distance",
    )


def compute_stand_distance_quantiles(
    pickups: DataFrame,
    stands: DataFrame,
    quantiles: Mapping[str, float],
    city: Area = Area(),
) -> DataFrame:
    """Return the city's ``pickups`` count and the named quantiles of nearest-stand distance per ``hour_of_day``.

    Distances are exact. Quantiles are approximated with mergeable sketches, so only the sketches are shuffled.
    """
    hourly = pickups.filter("ts IS NOT NULL").selectExpr(
        *POINT, "hour(ts) AS hour_of_day"
    )
    probabilities = ", ".join(map(geometry.double, quantiles.values()))
    hourly_stats = aggregate(
        with_nearest_distance(hourly, stands, city).groupBy("hour_of_day"),
        "count(*) AS pickups",
        f"percentile_approx(distance, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates",
    )
    return hourly_stats.selectExpr(
        "hour_of_day",
        "pickups",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )


def choose_new_stands(
    pickups: DataFrame,
    stands: DataFrame,
    k: int,
    distance: float,
    side: float,
    city: Area = Area(),
) -> DataFrame:
    """Select up to ``k`` tiles ``(position, x, y, gained)`` for new stands using greedy maximum coverage.

    A city pickup is unserved if no stand is within ``distance``. A new stand is placed on a tile with unserved
    pickups and covers its 3x3 block. Each selection lowers the marginal gain of at most 25 candidates, so only
    the top ``25 * k`` by initial gain need to be collected to the driver.
    """
    unserved = points_without_neighbor(
        pickups.filter(city.holds(POINT)).select(*POINT), stands, distance
    )
    tiles = checkpoint(tile_counts(unserved, side))
    candidates = block_sums(tiles, SQUARE).filter("n > 0")
    top_candidates = candidates.orderBy(desc("block_sum"), *SQUARE).limit(
        OVERLAPPING_BLOCKS * k
    )
    covered_tiles = top_candidates.selectExpr(
        "*", neighbor_offsets("dx", "dy")
    ).selectExpr("x AS stand_x", "y AS stand_y", "x + dx AS x", "y + dy AS y")
    blocks: dict[tuple[int, int], list[tuple[int, int]]] = {}
    unserved_counts = {}
    for row in covered_tiles.join(tiles, list(SQUARE)).collect():
        blocks.setdefault((row.stand_x, row.stand_y), []).append((row.x, row.y))
        unserved_counts[row.x, row.y] = row.n

    def marginal_gain(stand: tuple[int, int]) -> int:
        return sum(unserved_counts.get(tile, 0) for tile in blocks[stand])

    selected = []
    while unserved_counts and len(selected) < k:
        best = max(sorted(blocks), key=marginal_gain)
        selected.append(
            (
                len(selected) + 1,
                *best,
                sum(unserved_counts.pop(tile, 0) for tile in blocks[best]),
            )
        )
    return create_small_dataframe(
        pickups.sparkSession, selected, "position int, x int, y int, gained bigint"
    )
