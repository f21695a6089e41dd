"""Spatial queries and joins on points, sites and rectangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import tilewise
from tilewise.functions import sql
from tilewise.operators import calls, clusters, counting, coverage, outliers, rectangles
from tilewise.operators.distance_join import points_without_neighbor
from tilewise.plans import inputs
from tilewise.plans.inputs import (
    JOIN_DISTANCE,
    QUERY_DISTANCE,
    QUERY_LOCATION,
    QUERY_RECTANGLE,
)
from tilewise.sources.tables import read_table


def prepare_points(spark: SparkSession, tables: str) -> DataFrame:
    """Parse points into typed coordinates, skipping malformed rows."""
    return inputs.points(spark, tables)


def prepare_rectangles(spark: SparkSession, tables: str) -> DataFrame:
    """Parse rectangles into min/max bounds, keeping the raw string and skipping malformed rows."""
    return tilewise.prepare_rectangles(read_table(spark, tables, "rectangles"))


def range_query(spark: SparkSession, tables: str) -> DataFrame:
    """Return the points in the query rectangle."""
    return tilewise.range_query(inputs.points(spark, tables), QUERY_RECTANGLE)


def distance_query(spark: SparkSession, tables: str) -> DataFrame:
    """Return the points within one degree of the query location."""
    return tilewise.distance_query(
        inputs.points(spark, tables), QUERY_LOCATION, QUERY_DISTANCE
    )


def nearest_points(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 points nearest to the query location. Useful when no suitable radius is known."""
    return tilewise.nearest_points(
        inputs.points(spark, tables), QUERY_LOCATION, 100
    ).drop("x", "y")


def range_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join each rectangle to the points it contains."""
    pairs = tilewise.range_join(
        inputs.points(spark, tables), inputs.rectangles(spark, tables)
    )
    return pairs.select("rectangle_id", "point_id")


def distance_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join each point to the sites within 0.1 degrees."""
    pairs = tilewise.distance_join(
        inputs.points(spark, tables), inputs.sites(spark, tables), JOIN_DISTANCE
    )
    return pairs.select("point_id", "site_id", "distance")


def distance_self_join(spark: SparkSession, tables: str) -> DataFrame:
    """Self-join the points to return all ordered pairs within 0.01 degrees."""
    points = inputs.points(spark, tables)
    pairs = tilewise.distance_join(points, points, 0.01)
    return pairs.selectExpr("left_point_id AS left_id", "right_point_id AS right_id")


def distance_join_km(spark: SparkSession, tables: str) -> DataFrame:
    """Join each point to the sites within a great-circle distance of 10 km."""
    pairs = tilewise.great_circle_join(
        inputs.points(spark, tables), inputs.sites(spark, tables), 10
    )
    return pairs.select("point_id", "site_id", "km")


def count_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return only the row counts of the range query, range join, distance query and distance join."""
    points = inputs.points(spark, tables)
    range_count = tilewise.count_matches(range_query(spark, tables))
    range_join_count = tilewise.count_range_pairs(
        points, inputs.rectangles(spark, tables)
    )
    distance_count = tilewise.count_matches(distance_query(spark, tables))
    distance_join_count = tilewise.count_distance_pairs(
        points, inputs.sites(spark, tables), JOIN_DISTANCE
    )
    return (
        range_count.selectExpr("'rangequery' AS query", "n")
        .union(range_join_count.selectExpr("'rangejoinquery'", "n"))
        .union(distance_count.selectExpr("'distancequery'", "n"))
        .union(distance_join_count.selectExpr("'distancejoinquery'", "n"))
    )


def sql_st_contains(spark: SparkSession, tables: str) -> DataFrame:
    """Check in Spark SQL whether the query rectangle contains each raw point. Malformed points yield null."""
    tilewise.register_functions(spark)
    return spark.sql(
        "SELECT point_id, ST_Contains({rectangle}, point) AS inside FROM {points}",
        rectangle=inputs.format_coordinates(QUERY_RECTANGLE),
        points=read_table(spark, tables, "points"),
    )


def sql_range_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join each rectangle to the points it contains, using Spark SQL on the raw strings."""
    tilewise.register_join_functions(spark)
    raw_tables = {
        name: read_table(spark, tables, name) for name in ("rectangles", "points")
    }
    return spark.sql(sql.RANGE_JOIN, {"side": 0.1}, **raw_tables).select(
        "rectangle_id", "point_id", "rectangle", "point"
    )


def sql_distance_join(spark: SparkSession, tables: str) -> DataFrame:
    """Join each point to the sites within 0.1 degrees, using Spark SQL on the raw strings."""
    tilewise.register_join_functions(spark)
    left, right = (read_table(spark, tables, name) for name in ("points", "sites"))
    pairs = spark.sql(
        sql.DISTANCE_JOIN, {"distance": JOIN_DISTANCE}, left=left, right=right
    )
    return pairs.toDF("point_id", "point", "site_id", "site").select(
        "point_id", "site_id", "point", "site"
    )


def sql_st_within(spark: SparkSession, tables: str) -> DataFrame:
    """Check in Spark SQL whether each raw trip's drop-off is within 0.01 degrees of its pickup."""
    tilewise.register_functions(spark)
    return spark.sql(
        """
        SELECT trip_id,
               ST_Within(replace(replace(pickup_point, '('), ')'), replace(replace(dropoff_point, '('), ')'), 0.01D)
                   AS is_short
        FROM {trips}
        """,
        trips=read_table(spark, tables, "trips"),
    )


def batch_query_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Return the status and match count of each user-submitted range and distance query."""
    return calls.evaluate_calls(
        read_table(spark, tables, "query_calls"), inputs.points(spark, tables)
    )


def nearest_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Find the three nearest sites to each point, with no distance limit."""
    nearest = tilewise.nearest_join(
        inputs.points(spark, tables),
        inputs.sites(spark, tables),
        3,
        "point_id",
        "site_id",
    )
    return nearest.select("point_id", "position", "site_id", "distance")


def points_without_site(spark: SparkSession, tables: str) -> DataFrame:
    """Find coverage gaps: points with no site within 0.1 degrees."""
    return points_without_neighbor(
        inputs.points(spark, tables), inputs.sites(spark, tables), JOIN_DISTANCE
    )


def distance_band_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count point pairs at six radii to measure spatial clustering."""
    return counting.distance_band_counts(
        inputs.points(spark, tables), (0, 0.005, 0.01, 0.02, 0.05, 0.1)
    )


def density_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Find arbitrarily shaped clusters using DBSCAN with five neighbours within 0.01 degrees."""
    return clusters.density_clusters(inputs.points(spark, tables), 0.01, 5)


def smallest_rectangle(spark: SparkSession, tables: str) -> DataFrame:
    """Return each point with the smallest rectangle that contains it, if any."""
    return rectangles.find_smallest_containing_rectangle(
        inputs.points(spark, tables), inputs.rectangles(spark, tables)
    )


def rectangle_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair of intersecting rectangles with its intersection area."""
    return rectangles.find_rectangle_overlaps(inputs.rectangles(spark, tables))


def overlapping_rectangle_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicate rectangles, which would inflate the output of a range join."""
    return rectangles.group_similar_rectangles(inputs.rectangles(spark, tables), 0.8)


def rectangle_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the area of each one-degree tile covered by at least one rectangle, and by more than one."""
    return coverage.rectangle_coverage(inputs.rectangles(spark, tables))


def point_outlier_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each point's outlier score relative to its ten nearest locations, to detect misplaced points."""
    return outliers.outlier_scores(inputs.points(spark, tables), 10, "point_id")
