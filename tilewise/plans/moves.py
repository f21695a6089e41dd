"""Temporal queries over the point table's history, reconstructed from its change log."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions import clock
from tilewise.operators import histories
from tilewise.plans import inputs
from tilewise.sources.tables import read_table

# Bounds of the analysis period in epoch microseconds.
_START = calendar.timegm(inputs.PERIOD.first.timetuple()) * 10**6
_END = _START + inputs.PERIOD.days * 24 * 3600 * 10**6

_SPELL = (
    f"{clock.from_micros('start')} AS started_at",
    f"{clock.from_micros('end')} AS ended_at",
)


def point_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each point's locations and their validity intervals (SCD Type 2) over the analysis period."""
    return _build_point_history(spark, tables).selectExpr("point_id", "x", "y", *_SPELL)


def point_encounters(spark: SparkSession, tables: str) -> DataFrame:
    """Return the intervals in the analysis period when two points in the change log were within 0.01 degrees."""
    history_df = histories.point_history(
        read_table(spark, tables, "point_changes"), _START, _END
    )
    return histories.encounters(history_df, 0.01).selectExpr(
        "left_id", "right_id", *_SPELL
    )


def rectangle_vacancies(spark: SparkSession, tables: str) -> DataFrame:
    """Return the intervals in the analysis period when each rectangle contained no points."""
    vacancies_df = histories.vacancies(
        _build_point_history(spark, tables),
        inputs.rectangles(spark, tables),
        _START,
        _END,
    )
    return vacancies_df.selectExpr("rectangle_id", *_SPELL)


def _build_point_history(spark: SparkSession, tables: str) -> DataFrame:
    changes_df = read_table(spark, tables, "point_changes")
    return histories.point_history(
        changes_df, _START, _END, initial=inputs.points(spark, tables)
    )
