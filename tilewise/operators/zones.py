"""Pickup aggregations by zone.

A zone is a rectangle keyed by its raw string, so differently formatted strings with the same bounds are
distinct zones. Zones may overlap, and a pickup is counted in every zone that contains it. Only
:func:`zone_counts` and :func:`hot_zones` weight a zone by its number of occurrences in the input.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tilewise.functions import clock, stats
from tilewise.functions.clock import Period
from tilewise.functions.geometry import (
    BOUNDS,
    POINT,
    Box,
    Point,
    area,
    contains,
    double,
    intersection,
    intersects,
)
from tilewise.operators.counting import count_in_rectangles, with_point_counts
from tilewise.operators.grid import CELL, SQUARE, Area, Grid, assign_cells
from tilewise.operators.hotspots import hot_cells
from tilewise.operators.ordering import count_at_or_above, top_rows
from tilewise.operators.range_join import TiledRectangles
from tilewise.operators.tiles import Extent, explode_tiles, join_on_tiles, tile_key
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics

# Tile width for the route-zone join, in grid squares. Roughly the length of a typical ride.
_SQUARES_PER_ROUTE_TILE = 4


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return one row per zone, with its bounds and its occurrence count in ``listings``."""
    return aggregate(zones.groupBy("rectangle", *BOUNDS), "count(*) AS listings")


def tile_zones(zones: DataFrame) -> TiledRectangles:
    """Deduplicate and tile zones for a spatial join with pickups."""
    return TiledRectangles(deduplicate_zones(zones).drop("listings"))


def zone_counts(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``(rectangle, points)`` for non-empty zones, multiplying each point count by the zone's ``listings``."""
    return count_in_rectangles(points, deduplicate_zones(zones)).selectExpr(
        "rectangle", "n * listings AS points"
    )


def order_zones(counts: DataFrame) -> DataFrame:
    """Sort by the rectangle string in code point order, so ``-73.7`` comes before ``-74.1``."""
    return counts.orderBy("rectangle")


def hot_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return :func:`zone_counts` sorted by :func:`order_zones`."""
    return order_zones(zone_counts(points, zones))


def count_pickups_by_zone(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Return :func:`deduplicate_zones` with a ``pickups`` count, which is 0 for empty zones."""
    unique_zones = checkpoint(deduplicate_zones(zones))
    counts = count_in_rectangles(pickups, unique_zones.drop("listings")).select(
        "rectangle", "n"
    )
    return unique_zones.join(counts, "rectangle", "left").selectExpr(
        "* EXCEPT (n)", "coalesce(n, 0) AS pickups"
    )


def count_daily_pickups_by_zone(
    pickups: DataFrame, zones: DataFrame, period: Period
) -> DataFrame:
    """Return zero-filled ``(rectangle, day, pickups)`` counts for every zone and day of the period."""
    period_pickups = pickups.selectExpr(
        *POINT, f"{period.day_sql('ts')} AS day"
    ).filter(f"day BETWEEN 1 AND {period.days}")
    tiled_zones = tile_zones(zones)
    date_spine = tiled_zones.rectangles.selectExpr(
        "rectangle", f"explode(sequence(1, {period.days})) AS day", "0 AS n"
    )
    matches = tiled_zones.join(period_pickups).selectExpr("rectangle", "day", "1 AS n")
    return aggregate(
        matches.unionByName(date_spine).groupBy("rectangle", "day"), "sum(n) AS pickups"
    )


def zone_density_ranking(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank zones by pickups per unit area. Density and rank are null for zero-area zones."""
    densities = checkpoint(
        count_pickups_by_zone(pickups, zones).selectExpr(
            "rectangle",
            "listings",
            "pickups",
            "try_divide(pickups, (max_x - min_x) * (max_y - min_y)) AS density",
        )
    )
    ranks = count_at_or_above(densities, "density").selectExpr(
        "density", "CAST(at_or_above - tied + 1 AS INT) AS density_rank"
    )
    return densities.join(ranks, "density", "left").select(
        *densities.columns, "density_rank"
    )


def top_zones_by_day(pickups: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` busiest zones per date as ``(pickup_date, position, rectangle, pickups)``."""
    dated_pickups = pickups.filter("ts IS NOT NULL").selectExpr(
        *POINT, "CAST(ts AS DATE) AS pickup_date"
    )
    counts = aggregate(
        tile_zones(zones).join(dated_pickups).groupBy("pickup_date", "rectangle"),
        "count(*) AS pickups",
    )
    top_zones = top_rows(counts, k, [desc("pickups"), "rectangle"], by=["pickup_date"])
    return top_zones.select("pickup_date", "position", "rectangle", "pickups")


def zone_week_profile(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups by zone, ``weekday`` (1 is Monday) and ``hour_of_day``, with their ``share`` of the zone total."""
    timed_pickups = pickups.filter("ts IS NOT NULL").selectExpr(
        *POINT, "weekday(ts) + 1 AS weekday", "hour(ts) AS hour_of_day"
    )
    counts = aggregate(
        tile_zones(zones)
        .join(timed_pickups)
        .groupBy("rectangle", "weekday", "hour_of_day"),
        "count(*) AS pickups",
    )
    return counts.selectExpr(
        "*", "pickups / sum(pickups) OVER (PARTITION BY rectangle) AS share"
    )


def zone_flows(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the origin-destination matrix ``(origin, destination, n, mean_seconds)``.

    A ride starts at ``(x, y, ts)`` and ends at ``(dropoff_x, dropoff_y, dropoff_ts)``. ``n`` counts rides
    regardless of their timestamps, while ``mean_seconds`` includes only positive durations.
    """
    dropoff = Point.columns("dropoff_")
    rides_with_duration = rides.selectExpr(
        *POINT, *dropoff, f"{clock.seconds_between('ts', 'dropoff_ts')} AS seconds"
    )
    tiled_zones = tile_zones(zones)
    with_origin = tiled_zones.join(rides_with_duration).selectExpr(
        "rectangle AS origin", *dropoff, "seconds"
    )
    with_destination = tiled_zones.join(with_origin, dropoff).selectExpr(
        "origin", "rectangle AS destination", "seconds"
    )
    return aggregate(
        with_destination.groupBy("origin", "destination"),
        "count(*) AS n",
        "avg(IF(seconds > 0, seconds, NULL)) AS mean_seconds",
    )


def zone_through_traffic(
    rides: DataFrame, zones: DataFrame, city: Area = Area()
) -> DataFrame:
    """Count rides within the city for every zone, as ``(rectangle, internal, outbound, inbound, passing)``.

    A ride is internal if the zone contains both endpoints, outbound if only the pickup, and inbound if only the
    drop-off. It is passing if the zone contains neither but intersects the line segment between them. To avoid
    duplicates, each ride-zone pair is matched only on the tile containing the minimum corner of the intersection
    of their bounding boxes.
    """
    dropoff = Point.columns("dropoff_")
    route_bbox = Box.columns("route_")
    tile_size = double(_SQUARES_PER_ROUTE_TILE * city.step)

    def explode_bbox_tiles(df: DataFrame, bbox: Box) -> DataFrame:
        return explode_tiles(
            df,
            [
                Extent(bbox.min_x, bbox.max_x, tile_size),
                Extent(bbox.min_y, bbox.max_y, tile_size),
            ],
        )

    bound_exprs = (
        f"{func}({start}, {end})"
        for func in ("least", "greatest")
        for start, end in zip(POINT, dropoff)
    )
    routes = rides.filter(f"{city.holds(POINT)} AND {city.holds(dropoff)}").selectExpr(
        *POINT,
        *dropoff,
        *(f"{bound} AS {name}" for bound, name in zip(bound_exprs, route_bbox)),
    )
    # Clip zones to the padded city bounds to limit the number of tiles for very large zones.
    clip_bbox = Box.between(
        *(
            city.step * index
            for index in (city.x[0] - 1, city.y[0] - 1, city.x[1] + 2, city.y[1] + 2)
        )
    )
    unique_zones = checkpoint(deduplicate_zones(zones))
    zone_tiles, metrics = checkpoint_with_metrics(
        explode_bbox_tiles(
            unique_zones.filter(intersects(BOUNDS, clip_bbox)),
            intersection(BOUNDS, clip_bbox),
        )
    )
    join_condition = f"{intersects(route_bbox, BOUNDS)} AND {tile_key(intersection(route_bbox, BOUNDS)[:2], [tile_size, tile_size])} = _tile"

    cross_products = [
        f"(dropoff_x - x) * ({corner_y} - y) - (dropoff_y - y) * ({corner_x} - x)"
        for corner_x, corner_y in product(("min_x", "max_x"), ("min_y", "max_y"))
    ]
    disjoint_expr = " OR ".join(
        "(" + " AND ".join(f"{expr} {op} 0" for expr in cross_products) + ")"
        for op in "<>"
    )
    candidates = join_on_tiles(
        explode_bbox_tiles(routes, route_bbox),
        zone_tiles,
        metrics.bytes,
        join_condition,
    ).selectExpr(
        "rectangle",
        f"{contains(BOUNDS, POINT)} AS starts",
        f"{contains(BOUNDS, dropoff)} AS ends",
        f"{disjoint_expr} AS misses",
    )
    return aggregate(
        candidates.unionByName(
            unique_zones.select("rectangle"), allowMissingColumns=True
        ).groupBy("rectangle"),
        "count_if(starts AND ends) AS internal",
        "count_if(starts AND NOT ends) AS outbound",
        "count_if(ends AND NOT starts) AS inbound",
        "count_if(NOT (starts OR ends OR misses)) AS passing",
    )


def unzoned_pickups(
    pickups: DataFrame, zones: DataFrame, city: Area = Area()
) -> DataFrame:
    """Return ``(x, y, pickups, unzoned)`` for grid squares that have pickups outside all zones."""
    square_x, square_y = city.square_of(POINT)
    # Duplicate each pickup with null coordinates. The copy never matches a zone, so one scan gives both counts.
    stacked_pickups = pickups.filter(city.holds(POINT)).selectExpr(
        f"{square_x} AS square_x",
        f"{square_y} AS square_y",
        "stack(2, x, y, NULL, NULL) AS (x, y)",
    )
    unmatched = TiledRectangles(zones.select(*BOUNDS).distinct()).uncovered(
        stacked_pickups
    )
    counts = aggregate(
        unmatched.groupBy("square_x", "square_y"), "count_if(x IS NULL)", "count(x)"
    )
    return counts.toDF(*SQUARE, "pickups", "unzoned").filter("unzoned > 0")


def zone_daily_anomalies(
    pickups: DataFrame, zones: DataFrame, period: Period, lookback_days: int = 28
) -> DataFrame:
    """Score each zone's daily pickups against a rolling window of the previous ``lookback_days`` days.

    ``baseline`` is the window mean and ``score`` is the z-score. Days without a full window in the period are omitted.
    """
    window = f"OVER (PARTITION BY rectangle ORDER BY day ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    rolling_stats = count_daily_pickups_by_zone(pickups, zones, period).selectExpr(
        "*",
        f"avg(pickups) {window} AS baseline",
        f"stddev_pop(pickups) {window} AS stddev",
    )
    return rolling_stats.filter(f"day > {lookback_days}").selectExpr(
        "rectangle",
        f"{period.date_sql('day')} AS pickup_date",
        "pickups",
        "baseline",
        "try_divide(pickups - baseline, stddev) AS score",
    )


def zone_getis_ord(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute Gi* per zone as ``(rectangle, pickups, neighbors, gi_star)``, with intersecting zones as neighbours."""
    totals = checkpoint(count_pickups_by_zone(pickups, zones).drop("listings"))
    neighbor_contributions = (
        TiledRectangles(totals)
        .intersecting_pairs("rectangle")
        .selectExpr(
            "stack(2, left_rectangle, 0L, right_pickups, right_rectangle, 0L, left_pickups)"
        )
    )
    contributions = totals.selectExpr(
        "rectangle", "pickups AS own", "pickups AS share"
    ).union(neighbor_contributions)
    neighborhoods = aggregate(
        contributions.groupBy("rectangle"),
        "sum(own) AS pickups",
        "CAST(count(*) AS INT) AS neighbors",
        "sum(share) AS total",
    )
    global_stats = totals.selectExpr(
        "count(*) AS size", *stats.mean_and_stddev("pickups", "count(*)")
    )
    score = stats.getis_ord(
        "total", "neighbors", "_all.size", "_all.mean", "_all.stddev"
    )
    return neighborhoods.withColumn(
        "_all", global_stats.selectExpr("struct(*)").scalar()
    ).selectExpr("rectangle", "pickups", "neighbors", f"{score} AS gi_star")


def zone_overlaps(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``(zone_a, zone_b, shared_area, shared_pickups)`` for each pair of intersecting zones.

    ``zone_a`` sorts lexicographically before ``zone_b``. Shared pickups are counted in both zones, so the sum of
    zone counts can exceed the total number of pickups.
    """
    overlap_bounds = intersection(Box.columns("left_"), Box.columns("right_"))
    pairs = tile_zones(zones).intersecting_pairs("rectangle")
    overlaps = pairs.selectExpr(
        "least(left_rectangle, right_rectangle) AS zone_a",
        "greatest(left_rectangle, right_rectangle) AS zone_b",
        *(f"{bound} AS {name}" for name, bound in zip(BOUNDS, overlap_bounds)),
    )
    return with_point_counts(checkpoint(overlaps), pickups).selectExpr(
        "zone_a", "zone_b", f"{area(BOUNDS)} AS shared_area", "n AS shared_pickups"
    )


def hot_cell_zones(
    pickups: DataFrame, zones: DataFrame, grid: Grid = Grid(), k: int = 50
) -> DataFrame:
    """Count ``pickups`` by zone in each of the top ``k`` cells by Gi*, with their ``share`` of the cell total."""
    top_cells = hot_cells(pickups, grid, k).drop("gi_star")
    pickup_cells = assign_cells(
        pickups.selectExpr(*POINT, "ts", "x AS place_x", "y AS place_y"), grid
    )
    matches = tile_zones(zones).join(
        pickup_cells.join(broadcast(top_cells), list(CELL)), Point.columns("place_")
    )
    return aggregate(
        matches.groupBy("position", *CELL, "rectangle"),
        "count(*) AS pickups",
        "count(*) / max(n) AS share",
    )
