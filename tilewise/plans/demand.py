"""Spatial demand queries: density maps, clusters, taxi stands and ride pooling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions.geometry import POINT, Point
from tilewise.jobs.pickup_store import read_pyramid, write_pyramid
from tilewise.operators import (
    corridors,
    counting,
    density_levels,
    outlines,
    pooling,
    stands,
    surfaces,
)
from tilewise.operators.grid import Area, tile_counts
from tilewise.operators.polygons import (
    UNITS_PER_DEGREE,
    polygon_zone_counts,
    prepare_polygons,
    snap,
)
from tilewise.operators.prepare import prepare_dropoffs, prepare_pickups
from tilewise.plans import inputs
from tilewise.runtime import checkpoint, checkpoint_with_metrics, create_scratch_folder
from tilewise.sources.tables import read_table
from tilewise.sources.text_files import read_polygons, write_delimited

logger = logging.getLogger(__name__)

# City raster with a resolution of about two street blocks.
BLOCK_RASTER = Area(0.002, (-37250, -36846), (20250, 20454))


def kernel_density(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a kernel density heat map of pickups, avoiding cell boundary effects."""
    raster = Area(0.002, (-37250, -36850), (20250, 20450))
    return surfaces.kernel_density(
        inputs.pickups(spark, tables), raster, bandwidth=0.005
    )


def cell_pyramid(spark: SparkSession, tables: str) -> DataFrame:
    """Write a pyramid of pickup counts at eight map zoom levels and read it back."""
    path = f"{create_scratch_folder(spark)}/pyramid"
    write_pyramid(
        surfaces.cell_pyramid(inputs.pickups(spark, tables), side=0.001, levels=8), path
    )
    return read_pyramid(spark, path)


def adaptive_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Partition the city with a quadtree, splitting tiles with more than 100 pickups up to the maximum depth."""
    return surfaces.adaptive_grid(
        inputs.pickups(spark, tables),
        (-745000, 405000),
        side=0.0001,
        depth=13,
        capacity=100,
    )


def density_peak_basins(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each occupied city tile to a local density peak by hill climbing."""
    return surfaces.assign_peak_basins(
        tile_counts(inputs.pickups(spark, tables).filter(Area().holds(POINT)), 0.001)
    )


def variable_density_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign city pickups to clusters of varying density. The cluster is null for noise points."""
    return density_levels.variable_density_clusters(
        inputs.pickups(spark, tables).drop("ts"), BLOCK_RASTER
    )


def hot_area_outlines(spark: SparkSession, tables: str) -> DataFrame:
    """Write pickup hot areas as polygons, read them back and count the drop-offs in each."""
    areas = checkpoint(outlines.hot_areas(inputs.pickups(spark, tables), BLOCK_RASTER))
    saved_polygons = read_polygons(
        spark,
        write_delimited(areas, f"{create_scratch_folder(spark)}/areas", ["polygon"]),
        strict=True,
    )
    dropoff_counts = polygon_zone_counts(
        prepare_dropoffs(read_table(spark, tables, "trips")), saved_polygons
    )
    return areas.join(dropoff_counts.toDF("polygon", "dropoffs"), "polygon").selectExpr(
        *POINT,
        "squares",
        "holes",
        "peak_gi_star",
        "points AS pickups",
        "dropoffs",
        "polygon",
    )


def dropoffs_near_hot_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Return each city drop-off with the nearest hot area within 0.01 degrees, if any, and the distance to it."""
    areas = prepare_polygons(
        outlines.hot_areas(inputs.pickups(spark, tables), BLOCK_RASTER), strict=True
    )
    dropoffs = (
        prepare_dropoffs(read_table(spark, tables, "trips"))
        .filter(Area().holds(POINT))
        .select("trip_id", *POINT)
    )
    keyed_areas = areas.selectExpr("struct(x, y) AS area", "rings")
    return corridors.nearest_polygon(
        snap(dropoffs), keyed_areas, "area", UNITS_PER_DEGREE / 100
    ).selectExpr(
        "trip_id",
        "area.x AS area_x",
        "area.y AS area_y",
        f"distance / {UNITS_PER_DEGREE} AS distance",
    )


def pickup_space_time_neighbors(spark: SparkSession, tables: str) -> DataFrame:
    """Count the other pickups within 0.001 degrees and ten minutes of each pickup."""
    return counting.space_time_neighbors(
        inputs.timed_pickups(spark, tables), 0.001, 600, key="trip_id"
    )


def stand_catchments(spark: SparkSession, tables: str) -> DataFrame:
    """Count the pickups within 0.005 degrees of each stand, and the subset for which it is the nearest stand."""
    return stands.compute_stand_catchments(
        inputs.pickups(spark, tables), inputs.stands(spark, tables), 0.005
    )


def choose_new_stands(spark: SparkSession, tables: str) -> DataFrame:
    """Greedily select 20 new stand locations, each covering the most pickups not yet served."""
    return stands.choose_new_stands(
        inputs.pickups(spark, tables),
        inputs.stands(spark, tables),
        k=20,
        distance=0.002,
        side=0.002,
    )


def shared_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Match each trip within the city to a pooling partner, if any, and log the number of rides saved."""
    rides = prepare_dropoffs(
        prepare_pickups(read_table(spark, tables, "trips"), require_time=True),
        "dropoff_",
    )
    city_rides = rides.filter(
        f"{Area().holds(POINT)} AND {Area().holds(Point.columns('dropoff_'))}"
    )
    pooled = pooling.pool_rides(
        city_rides, pickup_distance=0.002, dropoff_distance=0.01, max_gap=300
    )
    pooled, metrics = checkpoint_with_metrics(
        pooled, saved="count_if(trip_id < partner_id)"
    )
    logger.info("pooling %d trips saves %d rides", metrics.rows, metrics.saved)
    return pooled
