"""Tests for parsing raw text with DataFrame transformations and SQL functions. Malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.odd_tables import POINTS, RECTANGLES
from tests.support import collect_multiset, get_physical_plan
from tilewise import (
    prepare_pickups,
    prepare_points,
    prepare_rectangles,
    range_query,
    register_functions,
)
from tilewise.functions import clock
from tilewise.runtime import create_small_dataframe

TRIPS = "pickup_time string, pickup_point string"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_leading_numbers(text: str | None, count: int) -> tuple[float, ...] | None:
    tokens = [
        token.strip("".join(map(chr, range(33))))
        for token in (text or "").split(",")[:count]
    ]
    numeric_tokens = [token for token in tokens if NUMBER.fullmatch(token)]
    values = tuple(
        value for value in map(float, numeric_tokens) if math.isfinite(value)
    )
    return values if len(values) == count else None


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [
        "1",
        "25",
        "7",
        "0",
        "3.5",
        "9",
        "-",
        "+",
        ".",
        "e",
        "E-",
        "e999",
        " ",
        "\n",
        "d",
        "f",
        "0x",
        "p1",
        "NaN",
    ]
    weights = [12] * 6 + [1] * (len(fragments) - 6)
    fuzzed_texts = [
        ",".join(
            "".join(rng.choices(fragments, weights, k=rng.randint(1, 3)))
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(4000)
    ]
    return [*POINTS, *RECTANGLES, *fuzzed_texts, "0" * 100_000 + "d,2"]


def test_prepare_points_matches_reference_parser(spark, texts):
    parsed_df = prepare_points(
        create_small_dataframe(spark, list(enumerate(texts)), "id int, point string")
    )
    expected = {
        (i, *values)
        for i, text in enumerate(texts)
        if (values := parse_leading_numbers(text, 2))
    }
    assert len(expected) > 500 and set(collect_multiset(parsed_df)) == expected


def test_prepare_rectangles_matches_reference_parser_and_normalizes_corners(
    spark, texts
):
    parsed_df = prepare_rectangles(
        create_small_dataframe(spark, [(text,) for text in texts], "rectangle string")
    )
    expected = {
        (text, min(v[0], v[2]), min(v[1], v[3]), max(v[0], v[2]), max(v[1], v[3]))
        for text in texts
        if (v := parse_leading_numbers(text, 4))
    }
    assert len(expected) > 100 and set(collect_multiset(parsed_df)) == expected


@pytest.mark.parametrize("text", ["abc,1", "1", "NaN,1", "1e999,1", None])
def test_strict_mode_raises_on_malformed_row_despite_downstream_filter(spark, text):
    points_df = prepare_points(
        create_small_dataframe(spark, [("1,1",), (text,)], "point string"), strict=True
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable"):
        range_query(points_df, (0, 0, 2, 2)).count()


def test_invalid_timestamp_is_rejected_only_when_time_is_required(spark):
    trips_df = create_small_dataframe(
        spark,
        [("2024-02-30 01:00:00", "(1,2)"), (" 2024-01-31 12:30:00", "(3,4)")],
        TRIPS,
    )
    valid_row = (datetime(2024, 1, 31, 12, 30), 3.0)
    assert set(collect_multiset(prepare_pickups(trips_df, strict=True), "ts", "x")) == {
        (None, 1.0),
        valid_row,
    }
    assert set(
        collect_multiset(prepare_pickups(trips_df, require_time=True), "ts", "x")
    ) == {valid_row}
    with pytest.raises(SparkRuntimeException, match="Unreadable time: 2024-02-30"):
        prepare_pickups(trips_df, strict=True, require_time=True).count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2012, 3, 11, 2, 30),
        datetime(2011, 12, 30, 12),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    pickups_df = prepare_pickups(
        create_small_dataframe(session, [(str(ts), "0,0") for ts in timestamps], TRIPS)
    )
    result_df = pickups_df.selectExpr(
        clock.seconds("ts"),
        clock.from_seconds(clock.slot("ts", 3600) + " * 3600"),
        clock.month("ts"),
    )
    assert set(map(tuple, result_df.collect())) == {
        (
            (ts - datetime(1970, 1, 1)).total_seconds(),
            ts.replace(minute=0, second=0),
            str(ts)[:7],
        )
        for ts in timestamps
    }


def test_sql_functions(spark):
    register_functions(spark)
    expected = {
        "ST_Contains('0,0,2,2', '1,1')": True,
        "ST_Contains('2,0,0,2', ' 2 , 2e0 ,x')": True,
        "ST_Contains('0,0,2,2', '2.000001,1')": False,
        "ST_Contains('0,0,2', '1,1')": None,
        "ST_Contains('0,0,2,2', '9,NaN')": None,
        "ST_Contains(NULL, '1,1')": None,
        "ST_Within('0,0', '3,4', 5)": True,
        "ST_Within('0,0', '3,4', 4.999)": False,
        "ST_Within('0,0', '2,3', sqrt(13))": True,
        "ST_Within('0,0', '0,0', -1)": False,
        "ST_Within('0,0', 'x', -1)": None,
        "ST_Within('0,0', '0,0', NULL)": None,
        "CalculateX('(-73.985,40.76)')": -7399,
        "CalculateY('(-73.985,40.76)')": 4075,
        "CalculateX('(-73985000,1)')": -(2**31),
        "CalculateY('(1,1e300)')": 2**31 - 1,
        "CalculateX('(1,)')": None,
        "CalculateZ('2024-01-31 12:30:00')": 31,
        "CalculateZ('2024-02-30 01:00:00')": None,
    }
    assert (
        dict(zip(expected, spark.sql(f"SELECT {', '.join(expected)}").first()))
        == expected
    )


def test_sql_functions_work_in_filters_and_joins_without_python_udfs(spark):
    register_functions(spark)
    tables = {
        "points": create_small_dataframe(
            spark, [("1,1",), ("3,3",), ("bad",)], "point string"
        ),
        "boxes": create_small_dataframe(
            spark, [("0,0,2,2",), ("4,4,1,1",)], "rectangle string"
        ),
    }
    expected_counts = {
        "SELECT * FROM {points} WHERE ST_Contains('0,0,2,2', point)": 1,
        "SELECT * FROM {boxes} JOIN {points} ON ST_Contains(rectangle, point)": 3,
        "SELECT * FROM {points} a, {points} b WHERE ST_Within(a.point, b.point, 1)": 2,
    }
    for query, expected_count in expected_counts.items():
        result_df = spark.sql(query, **tables)
        assert (
            result_df.count() == expected_count
            and "Python" not in get_physical_plan(result_df)
        )


@pytest.mark.parametrize(
    "call",
    [
        "ST_Contains({}, '1,1')",
        "ST_Contains('0,0,1,1', {})",
        "ST_Within('0,0', {}, 1)",
        "CalculateY({})",
        "CalculateZ({})",
    ],
)
def test_strict_sql_functions_raise_on_malformed_text_but_not_on_null(spark, call):
    register_functions(spark, strict=True)
    assert spark.sql("SELECT " + call.format("NULL")).first()[0] is None
    with pytest.raises(SparkRuntimeException, match="Unreadable"):
        spark.sql("SELECT " + call.format("'abc'")).first()
