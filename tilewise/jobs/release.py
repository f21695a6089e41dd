"""Publish trips for external use, generalized to satisfy k-anonymity (Sweeney, 2002).

Level 0 groups trips by origin square, destination square and hour. Each subsequent level doubles the side length of
the squares and the duration of the time slot. A group is released at the first level where it has at least ``k``
unreleased trips, so busy routes retain their detail. Trips remaining after the last level are suppressed.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, Row

from tilewise.functions import clock
from tilewise.functions.geometry import POINT, Point
from tilewise.operators.grid import Area
from tilewise.operators.prepare import prepare_dropoffs, prepare_pickups
from tilewise.runtime import aggregate, checkpoint_with_metrics, create_small_dataframe
from tilewise.sources.store import Store, Table, TableWrite

_GROUP_KEYS = ("origin_x", "origin_y", "destination_x", "destination_y", "slot")

RELEASED_TABLE = Table(
    "released",
    f"level int, {' int, '.join(_GROUP_KEYS)} bigint, n bigint",
    sorted_by=("level", "slot"),
)
TOTALS_TABLE = Table("totals", "released bigint, withheld bigint, unused bigint")

# Four levels per shuffle limits each partition key to 32 ** 4 groups, regardless of the number of trips.
_LEVELS_PER_SHUFFLE = 4


def publish_release(
    store: Store, trips_df: DataFrame, k: int = 5, levels: int = 8, city: Area = Area()
) -> Row:
    """Anonymize raw trips and overwrite ``RELEASED_TABLE`` after validating the minimum group size.

    Returns the ``released``, ``withheld`` and ``unused`` trip counts and writes them to ``TOTALS_TABLE``. A trip is
    ``unused`` unless it has a valid timestamp and both endpoints are in the city.
    """
    rides_df = prepare_dropoffs(
        prepare_pickups(trips_df, require_time=True), "dropoff_"
    )
    groups_df, metrics = checkpoint_with_metrics(
        anonymize_rides(rides_df, k, levels, city),
        released="coalesce(sum(IF(level IS NULL, 0, n)), 0)",
        withheld="coalesce(sum(IF(level IS NULL, n, 0)), 0)",
        too_small=f"count_if(level IS NOT NULL AND n < {k})",
    )
    if metrics.too_small:
        raise ValueError(
            f"{metrics.too_small} groups have fewer than {k} trips, so nothing was published"
        )
    unused_count = trips_df.count() - metrics.released - metrics.withheld
    totals = Row(
        released=metrics.released, withheld=metrics.withheld, unused=unused_count
    )
    store.commit(
        TableWrite(
            RELEASED_TABLE,
            groups_df.filter("level IS NOT NULL"),
            replacing=store.parts(RELEASED_TABLE),
        ),
        TableWrite(
            TOTALS_TABLE,
            create_small_dataframe(store.spark, [totals], TOTALS_TABLE.schema),
            replacing=store.parts(TOTALS_TABLE),
        ),
    )
    return totals


def anonymize_rides(rides_df: DataFrame, k: int, levels: int, city: Area) -> DataFrame:
    """Group the rides within the city using the ``RELEASED_TABLE`` schema. Suppressed groups have a null ``level``.

    Square indices are relative to the city's minimum corner, and hours are relative to the Unix epoch.
    """
    endpoints = (POINT, Point.columns("dropoff_"))
    square_exprs = [
        f"{index} - {span[0]}"
        for point in endpoints
        for index, span in zip(city.square_of(point), (city.x, city.y))
    ]
    keys_df = rides_df.filter(" AND ".join(map(city.holds, endpoints))).selectExpr(
        *square_exprs, clock.slot("ts", 3600)
    )
    groups_df = aggregate(
        keys_df.toDF(*_GROUP_KEYS).groupBy(*_GROUP_KEYS), "count(*) AS n"
    )
    groups_df = groups_df.selectExpr(f"IF(n >= {k}, 0, NULL) AS level", "*")
    for level_batch in batched(range(1, levels), _LEVELS_PER_SHUFFLE):
        # Co-locate groups that can merge at these levels in one partition. Released groups pass through unchanged.
        groups_df = groups_df.selectExpr(
            "level",
            *_GROUP_KEYS,
            "n",
            f"xxhash64({', '.join(_generalize_keys(len(level_batch)))}) AS home",
        )
        groups_df = groups_df.repartition("home")
        for level in level_batch:
            generalized_df = groups_df.selectExpr(
                "home", "level", *_generalize_keys(1), "n"
            ).toDF("home", "level", *_GROUP_KEYS, "n")
            groups_df = aggregate(
                generalized_df.groupBy("home", "level", *_GROUP_KEYS), "sum(n) AS n"
            ).selectExpr(
                f"coalesce(level, IF(n >= {k}, {level}, NULL)) AS level",
                "* EXCEPT (level)",
            )
    return groups_df.select("level", *_GROUP_KEYS, "n")


def _generalize_keys(num_levels: int) -> list[str]:
    return [
        f"shiftright({name}, IF(level IS NULL, {num_levels}, 0))"
        for name in _GROUP_KEYS
    ]
