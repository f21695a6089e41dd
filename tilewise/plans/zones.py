"""Zone-level pickup queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions.geometry import POINT
from tilewise.operators import hulls, medians, outlines, zones
from tilewise.operators.polygons import prepare_polygons
from tilewise.operators.prepare import prepare_dropoffs
from tilewise.operators.segments import ENDS
from tilewise.plans import inputs
from tilewise.plans.demand import BLOCK_RASTER
from tilewise.sources.tables import read_table


def zone_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count pickups per non-empty zone, multiplied by the number of times the zone is listed."""
    return zones.zone_counts(inputs.pickups(spark, tables), inputs.zones(spark, tables))


def order_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Return the zone counts sorted by each zone's rectangle string."""
    return zones.hot_zones(inputs.pickups(spark, tables), inputs.zones(spark, tables))


def zone_density_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all zones by pickups per unit area."""
    return zones.zone_density_ranking(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def top_zones_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten zones by pickup count for each day."""
    return zones.top_zones_by_day(
        inputs.timed_pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_week_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each zone's pickup distribution by weekday and hour."""
    return zones.zone_week_profile(
        inputs.timed_pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the trip count and mean duration for each origin-destination zone pair."""
    return zones.zone_flows(inputs.rides(spark, tables), inputs.zones(spark, tables))


def zone_through_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Count internal, outbound, inbound and pass-through trips per zone, assuming straight-line routes."""
    return zones.zone_through_traffic(
        inputs.rides(spark, tables), inputs.zones(spark, tables)
    )


def unzoned_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in zone coverage: city grid cells with pickups outside every zone."""
    return zones.unzoned_pickups(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_daily_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the z-score of each zone's daily pickup count against its previous four weeks."""
    return zones.zone_daily_anomalies(
        inputs.timed_pickups(spark, tables), inputs.zones(spark, tables), inputs.PERIOD
    )


def zone_getis_ord(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic per zone, treating intersecting zones as neighbours."""
    return zones.zone_getis_ord(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair of intersecting zones with the number of pickups counted in both."""
    return zones.zone_overlaps(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def hot_cell_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Break down the pickups in the top 50 hotspot cells by zone."""
    return zones.hot_cell_zones(
        inputs.timed_pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_median_centers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each zone's geometric median, the point that minimizes the mean distance to its pickups."""
    return medians.zone_median_centers(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_pickup_hulls(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the convex hull of each zone's in-city pickups, with its area and drop-off count."""
    dropoffs = prepare_dropoffs(read_table(spark, tables, "trips"))
    return hulls.zone_pickup_hulls(
        inputs.pickups(spark, tables), dropoffs, inputs.zones(spark, tables)
    )


def zone_hull_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of zones whose pickup convex hulls intersect."""
    return hulls.zone_hull_overlaps(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_hull_mileage(spark: SparkSession, tables: str) -> DataFrame:
    """Measure traffic per zone by clipping the straight-line routes of city rides to its pickup convex hull."""
    routes = (
        inputs.city_rides(spark, tables).select(*POINT, *inputs.DROPOFF).toDF(*ENDS)
    )
    return hulls.zone_hull_mileage(
        inputs.pickups(spark, tables), routes, inputs.zones(spark, tables)
    )


def zone_hull_shared_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise intersection areas of pickup convex hulls to identify zones that could be merged."""
    return hulls.zone_hull_shared_areas(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def zone_hot_ground(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the hotspot coverage of each zone's pickup hull and its area-weighted share of hotspot pickups."""
    pickups = inputs.pickups(spark, tables)
    hotspots = prepare_polygons(outlines.hot_areas(pickups, BLOCK_RASTER), strict=True)
    return hulls.zone_hotspot_coverage(pickups, hotspots, inputs.zones(spark, tables))
