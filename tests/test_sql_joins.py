"""Test the documented SQL joins against cross joins with the same predicates. The malformed inputs are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, xxhash64

import tilewise
from tests.odd_tables import POINTS, ZONES
from tests.support import collect_multiset, get_physical_plan
from tilewise.functions.sql import DISTANCE_JOIN, RANGE_JOIN
from tilewise.runtime import create_small_dataframe

# Names used internally by the SQL statements and their functions, added to the inputs to check for collisions.
INTERNAL_COLUMNS = (
    "place",
    "box",
    "tile",
    "tiles",
    "layer",
    "layers",
    "item",
    "own",
    "other",
    "side",
    "distance",
    "raw",
)


@pytest.fixture(scope="module")
def raw(spark):
    tilewise.register_join_functions(spark)
    rng = np.random.default_rng(4)
    coords = (
        rng.integers(-8, 9, (240, 4))
        / 4
        * 10.0 ** rng.choice([0, 0, 0, 0, 2, 8, 307], (240, 4))
    )
    coord_strings = [",".join(map(str, row)) for row in coords]
    points = [*coord_strings[:160], *coord_strings[:5], *POINTS, None]
    rectangles = [
        *coord_strings[160:],
        *coord_strings[160:165],
        *ZONES,
        "1,1,1,1",
        "-1.7e308,-1.7e308,1.7e308,1.7e308",
        None,
    ]
    colliding_columns = {name: lit(f"my {name}") for name in INTERNAL_COLUMNS}
    return {
        "points": create_small_dataframe(
            spark, list(zip(points)), "point string"
        ).withColumns(colliding_columns),
        "rectangles": create_small_dataframe(
            spark, list(zip(rectangles)), "rectangle string"
        ).withColumns(colliding_columns),
    }


@pytest.fixture
def shuffled(spark, many_tasks):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_same_pairs_without_skew(joined, expected, *keys):
    count_and_checksum = [count("*"), F.sum(xxhash64(*keys) % 1_000_003)]
    partition_stats = np.array(
        joined.groupBy(spark_partition_id()).agg(*count_and_checksum).collect()
    )[:, 1:]
    assert (
        tuple(partition_stats.sum(axis=0)) == expected.agg(*count_and_checksum).first()
    )
    assert partition_stats[:, 0].max() < 0.4 * partition_stats[:, 0].sum()


@pytest.mark.parametrize("side", [0.001, 0.25, 1e6])
def test_range_join_matches_filtered_cross_join(spark, raw, side):
    joined = spark.sql(RANGE_JOIN, {"side": side}, **raw)
    expected = spark.sql(
        "SELECT * FROM {rectangles}, {points} WHERE ST_Contains(rectangle, point)",
        **raw,
    )
    assert collect_multiset(joined) == collect_multiset(expected) != {}
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(joined))


@pytest.mark.parametrize("distance", [-1.0, 0.0, 0.25, 1.25, 1e9, 1.7e308])
def test_distance_self_join_matches_filtered_cross_join(spark, raw, distance):
    join_inputs = {"left": raw["points"], "right": raw["points"]}
    sql_params = {"distance": distance}
    joined = spark.sql(DISTANCE_JOIN, sql_params, **join_inputs)
    reference_sql = (
        "SELECT * FROM {left} a, {right} b WHERE ST_Within(a.point, b.point, :distance)"
    )
    assert collect_multiset(joined) == collect_multiset(
        spark.sql(reference_sql, sql_params, **join_inputs)
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(joined))


def test_distance_join_avoids_skew_from_duplicate_points(spark, raw, shuffled):
    skewed_ids = spark.range(9000).selectExpr("IF(id < 3500, 0, id) AS number")
    points = skewed_ids.selectExpr(
        "number", "concat(number % 100, ',', number DIV 100) AS point"
    )
    joined = spark.sql(
        DISTANCE_JOIN,
        {"distance": 1.0},
        left=points,
        right=points.toDF("partner", "point"),
    )
    parsed_points = tilewise.prepare_points(points)
    expected = tilewise.distance_join(
        parsed_points, parsed_points.withColumnRenamed("number", "partner"), 1.0
    )
    assert_same_pairs_without_skew(joined, expected, "number", "partner")


def test_range_join_avoids_skew_from_hot_tile_and_large_rectangles(
    spark, raw, shuffled
):
    skewed_ids = spark.range(9000).selectExpr(
        "id", "IF(id < 3500, 0, id) AS n", "IF(id % 999 = 0, 1e7 * id, 1) AS size"
    )
    points = skewed_ids.selectExpr(
        "id AS point_id", "concat(n % 100, ',', n DIV 100) AS point"
    )
    rectangle_expr = "concat_ws(',', n % 100 - size, n DIV 100, n % 100 + size, n DIV 100 + size) AS rectangle"
    rectangles = skewed_ids.selectExpr("id AS rectangle_id", rectangle_expr)
    joined = spark.sql(RANGE_JOIN, {"side": 2.0}, points=points, rectangles=rectangles)
    expected = tilewise.range_join(
        tilewise.prepare_points(points), tilewise.prepare_rectangles(rectangles)
    )
    assert_same_pairs_without_skew(joined, expected, "rectangle_id", "point_id")
