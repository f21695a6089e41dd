"""Publish trips enriched with their zones, stand and hot-spot score, so that analysts need no spatial joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions import clock, geometry, text
from tilewise.functions.geometry import BOUNDS, POINT, Box, Point, double
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.counting import is_crowded
from tilewise.operators.distance_join import (
    planar_axes,
    proximity_join,
    within_distance,
)
from tilewise.operators.grid import CELL, Grid, assign_cells, cell_counts, clip_to_grid
from tilewise.operators.hotspots import getis_ord
from tilewise.operators.prepare import with_point
from tilewise.operators.range_join import TiledRectangles
from tilewise.operators.rectangles import find_smallest_containing_rectangle
from tilewise.operators.tiles import MIN_TILE_EXPONENT, Extent, explode_tiles, tile_key
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    fits_broadcast,
    session_settings,
)
from tilewise.sources.store import Store, Table, TableWrite
from tilewise.sources.tables import SCHEMAS

# Trips without a valid pickup time go to month partition 0.
ENRICHED_TRIPS_TABLE = Table(
    "trips",
    f"{SCHEMAS['trips']}, ts timestamp_ntz, pickup_zone string, dropoff_zone string, stand_id bigint, gi_star double",
    f"coalesce({clock.year_month_key('ts')}, 0)",
    "month",
)

# Trips arrive grouped by month, so each write task sees few partitions. Past this limit, it sorts its remaining rows.
_MAX_OPEN_PARTITIONS = 16

_STAND = Point.columns("stand_")


def enrich_trips(
    trips: DataFrame, zones: DataFrame, stands: DataFrame, grid: Grid, distance: float
) -> DataFrame:
    """Add these columns to every raw trip. Each is null if its input is malformed or there is no match:

    - ``ts``, the pickup time;
    - ``pickup_zone`` and ``dropoff_zone``, the smallest zone containing each endpoint, with ties broken by zone text;
    - ``stand_id``, the nearest stand within ``distance`` of the pickup, with ties broken by lowest id;
    - ``gi_star``, the score of the pickup's cell in ``grid``.

    Uses map-side lookups to avoid a shuffle when the zones and stands can be broadcast.
    """
    trips_with_ts = trips.selectExpr("*", f"{text.time('pickup_time')} AS ts")
    stand_points = aggregate(
        stands.filter(text.is_finite(*POINT)).groupBy(*POINT), "min(stand_id)"
    ).toDF(*_STAND, "stand_id")
    stand_points, metrics = checkpoint_with_metrics(stand_points)
    tiled_zones = TiledRectangles(
        checkpoint(aggregate(zones.groupBy(*BOUNDS), "min(rectangle) AS rectangle"))
    )
    # Each stand is replicated to the 3 x 3 tiles around it.
    if (
        tiled_zones.is_small
        and fits_broadcast(trips.sparkSession, 9 * metrics.bytes)
        and not is_crowded(tiled_zones)
    ):
        return _look_up(trips_with_ts, tiled_zones, stand_points, grid, distance)
    return _join_spatial_attributes(trips_with_ts, zones, stand_points, grid, distance)


def _look_up(
    trips: DataFrame,
    zones: TiledRectangles,
    stands: DataFrame,
    grid: Grid,
    distance: float,
) -> DataFrame:
    """Enrich trips from per-tile arrays of candidate zones and stands, keeping one row per trip throughout."""
    pickups = with_point(trips, text.strip_parentheses("pickup_point"))
    df = with_point(pickups, text.strip_parentheses("dropoff_point"), "dropoff_")
    for name, point in (
        ("pickup_zone", POINT),
        ("dropoff_zone", Point.columns("dropoff_")),
    ):
        df = zones.with_least(
            df, point, f"struct({geometry.area(BOUNDS)} AS area, rectangle)", "_zone"
        )
        df = df.selectExpr("* EXCEPT (_zone)", f"_zone.rectangle AS {name}")

    tile_size = double(max(distance, 2.0**MIN_TILE_EXPONENT))
    bbox = Box.around(_STAND, double(max(distance, 0)))
    tiles = explode_tiles(
        stands,
        [
            Extent(bbox.min_x, bbox.max_x, tile_size),
            Extent(bbox.min_y, bbox.max_y, tile_size),
        ],
    )
    stands_by_tile = aggregate(
        tiles.groupBy("_tile"),
        "collect_list(struct(stand_x AS x, stand_y AS y, stand_id)) AS _stands",
    )
    stand_distance = geometry.distance(POINT, Point.columns("stand."))
    candidate = f"IF({stand_distance} <= {double(distance)}, struct({stand_distance} AS away, stand.stand_id AS stand_id), NULL)"
    df = left_join_lookup(
        df.selectExpr("*", f"{tile_key(POINT, [tile_size] * 2)} AS _tile"),
        stands_by_tile,
        ["_tile"],
    )

    cell_exprs = zip(CELL, (*grid.area.square_of(POINT), grid.layer))
    df = df.selectExpr(
        "* EXCEPT (x, y, dropoff_x, dropoff_y, _tile, _stands)",
        f"array_min(transform(_stands, stand -> {candidate})).stand_id AS stand_id",
        *(f"IF(ts IS NULL, NULL, {index}) AS {axis}" for axis, index in cell_exprs),
    )
    return left_join_lookup(
        df, getis_ord(cell_counts(pickups, grid), grid).select(*CELL, "gi_star"), CELL
    ).drop(*CELL)


def _join_spatial_attributes(
    trips: DataFrame, zones: DataFrame, stands: DataFrame, grid: Grid, distance: float
) -> DataFrame:
    """Run the spatial joins on ids and coordinates only, then join back to the wide rows once on ``trip_id``."""
    raw_endpoints = trips.selectExpr(
        "trip_id",
        "ts",
        "stack(2, true, pickup_point, false, dropoff_point) AS (starts, raw)",
    )
    endpoints = checkpoint(
        with_point(raw_endpoints, text.strip_parentheses("raw"))
        .filter("x IS NOT NULL")
        .drop("raw")
    )
    pickups = endpoints.filter("starts")

    zone_matches = find_smallest_containing_rectangle(
        endpoints.selectExpr("struct(trip_id, starts) AS point_id", *POINT),
        zones.withColumnRenamed("rectangle", "rectangle_id"),
    ).select("point_id.*", "rectangle_id")
    stand_matches = proximity_join(
        pickups,
        stands,
        planar_axes(POINT, _STAND, distance),
        within_distance(POINT, _STAND, distance),
    ).selectExpr(
        "trip_id",
        f"struct({geometry.distance(POINT, _STAND)} AS away, stand_id) AS stand",
    )
    cell_scores = getis_ord(cell_counts(pickups, grid), grid).select(*CELL, "gi_star")
    trip_scores = left_join_lookup(
        clip_to_grid(assign_cells(pickups, grid), grid), cell_scores, CELL
    ).select("trip_id", "gi_star")

    attributes = zone_matches.unionByName(
        stand_matches, allowMissingColumns=True
    ).unionByName(trip_scores, allowMissingColumns=True)
    trip_attributes = aggregate(
        attributes.groupBy("trip_id"),
        "max(IF(starts, rectangle_id, NULL)) AS pickup_zone",
        "max(IF(starts, NULL, rectangle_id)) AS dropoff_zone",
        "min(stand).stand_id AS stand_id",
        "max(gi_star) AS gi_star",
    )
    return trips.join(trip_attributes, "trip_id", "left")


def publish_trips(store: Store, enriched_trips: DataFrame) -> DataFrame:
    """Overwrite the enriched trips table, partitioned by pickup month, in a single commit and read it back.

    Concurrent writers let each task stream its rows to one open file per month. By default, Spark would
    buffer and sort them all first.
    """
    with session_settings(
        store.spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_PARTITIONS)},
    ):
        store.commit(
            TableWrite(
                ENRICHED_TRIPS_TABLE,
                enriched_trips,
                replacing=store.parts(ENRICHED_TRIPS_TABLE),
            )
        )
    return store.read(ENRICHED_TRIPS_TABLE)
