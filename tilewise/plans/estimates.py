"""Approximate queries based on samples and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilewise.operators import estimates
from tilewise.operators.prepare import prepare_pickups
from tilewise.operators.stands import compute_stand_distance_quantiles
from tilewise.plans import inputs
from tilewise.sources.tables import read_table

_FRACTION = 0.1


def _sampled_pickups(
    spark: SparkSession, tables: str, require_time: bool = False
) -> DataFrame:
    """Sample trips before parsing their pickups, since parsing dominates the runtime."""
    sample = estimates.sample_rows(
        read_table(spark, tables, "trips"), "trip_id", _FRACTION
    )
    return prepare_pickups(sample, require_time=require_time)


def approx_hot_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate pickups per zone from a 10% sample of trips, with a 95% confidence interval."""
    return estimates.estimate_zone_counts(
        _sampled_pickups(spark, tables), inputs.zones(spark, tables), _FRACTION
    )


def approx_hot_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the top 50 cells by Gi* from a 10% sample of trips."""
    return estimates.estimate_hot_cells(
        _sampled_pickups(spark, tables, require_time=True), _FRACTION
    )


def approx_distance_join_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of the points' distance self-join at radii too large to materialize the pairs."""
    return estimates.estimate_distance_pairs(inputs.points(spark, tables), (0.1, 1, 10))


def approx_zone_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct pickup locations per zone, to distinguish a single busy stand from dispersed demand."""
    return estimates.estimate_zone_locations(
        inputs.pickups(spark, tables), inputs.zones(spark, tables)
    )


def approx_stand_distance_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of the distance from a pickup to the nearest stand, by hour of day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return compute_stand_distance_quantiles(
        inputs.timed_pickups(spark, tables), inputs.stands(spark, tables), quantiles
    )


def approx_busy_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Find exact coordinates with at least 0.1% of all pickups, such as taxi stands and default GPS values."""
    return estimates.find_frequent_locations(inputs.pickups(spark, tables), 0.001)


def map_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample up to 20 pickups per grid square for map display, weighted to preserve totals."""
    return estimates.sample_per_square(inputs.pickups(spark, tables), 20)
