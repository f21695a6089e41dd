"""Data quality checks to run on raw trip files before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions import clock, text
from tilewise.functions.geometry import POINT
from tilewise.operators.grid import Area
from tilewise.operators.prepare import with_point
from tilewise.runtime import aggregate
from tilewise.sources.tables import TRIP_FIELDS

_OUTCOMES = ("bad_point", "bad_time", "outside_city", "usable")


def trip_file_quality(trips: DataFrame, city: Area = Area()) -> DataFrame:
    """Return the ``total`` row count per ``source_file``, broken down by the first check that each row fails.

    ``repeats`` counts rows that duplicate an earlier row in all twelve fields, and ``months`` counts the
    distinct calendar months among usable rows.
    """
    distinct_records = aggregate(
        trips.groupBy("source_file", *TRIP_FIELDS), "count(*) AS copies"
    )
    parsed = with_point(
        distinct_records, text.strip_parentheses("pickup_point")
    ).selectExpr("*", f"{text.time('pickup_time')} AS ts")
    classified = parsed.selectExpr(
        "source_file",
        "copies",
        f"""CASE WHEN x IS NULL THEN 'bad_point'
                 WHEN ts IS NULL THEN 'bad_time'
                 WHEN NOT {city.holds(POINT)} THEN 'outside_city'
                 ELSE 'usable' END AS outcome""",
        f"IF(outcome = 'usable', {clock.month('ts')}, NULL) AS month",
    )
    counts = aggregate(
        classified.groupBy("source_file", "outcome", "month"),
        "sum(copies) AS n",
        "count(*) AS records",
    )
    return aggregate(
        counts.groupBy("source_file"),
        "sum(n) AS total",
        *(
            f"sum(IF(outcome = '{outcome}', n, 0)) AS {outcome}"
            for outcome in _OUTCOMES
        ),
        "sum(n - records) AS repeats",
        "count(month) AS months",
    )
