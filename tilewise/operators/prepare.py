"""Parse raw text columns into typed columns. Every function preserves the other input columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tilewise.functions import text
from tilewise.sources.tables import TRIP_FIELDS

# Output columns as SQL expressions over the leading numeric tokens _0, _1, ... of the text.
_POINT = {"x": "_0", "y": "_1"}
_RECTANGLE = {
    "min_x": "least(_0, _2)",
    "min_y": "least(_1, _3)",
    "max_x": "greatest(_0, _2)",
    "max_y": "greatest(_1, _3)",
}


def prepare_points(
    frame: DataFrame, column: str = "point", strict: bool = False
) -> DataFrame:
    """Replace ``x,y`` text with ``x`` and ``y`` columns. Malformed rows are dropped, or fail the job if ``strict``."""
    return _parse_numeric_columns(frame, column, _POINT, strict=strict).drop(column)


def prepare_rectangles(
    frame: DataFrame, column: str = "rectangle", strict: bool = False
) -> DataFrame:
    """Parse ``x1,y1,x2,y2`` text into min/max bounds. The text column is kept because it identifies the zone."""
    return _parse_numeric_columns(frame, column, _RECTANGLE, strict=strict)


def with_point(frame: DataFrame, raw: str, prefix: str = "") -> DataFrame:
    """Add coordinates parsed from the string expression ``raw``. Malformed values produce nulls."""
    return _parse_numeric_columns(frame, raw, _POINT, prefix, keep_unreadable=True)


def with_bounds(frame: DataFrame, raw: str) -> DataFrame:
    """Add bounds parsed from the string expression ``raw``. Malformed values produce nulls."""
    return _parse_numeric_columns(frame, raw, _RECTANGLE, keep_unreadable=True)


def prepare_pickups(
    trips: DataFrame, strict: bool = False, require_time: bool = False
) -> DataFrame:
    """Return the trips with a valid pickup point, adding ``x``, ``y`` and ``ts``.

    A malformed timestamp produces a null ``ts``, because spatial counts do not need it. With
    ``require_time``, the whole row is treated as malformed instead.
    """
    return _prepare_trip_end(trips, "pickup", "", strict, require_time)


def prepare_dropoffs(
    trips: DataFrame, prefix: str = "", strict: bool = False, require_time: bool = False
) -> DataFrame:
    """Parse dropoffs as in :func:`prepare_pickups`. Use ``prefix`` to keep both sets of columns on one row."""
    return _prepare_trip_end(trips, "dropoff", prefix, strict, require_time)


def split_trip_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Split ``;``-delimited lines into trip columns. Missing fields are null."""
    field_exprs = (
        f"get(_fields, {index}) AS {name}" for index, name in enumerate(TRIP_FIELDS)
    )
    tokenized = lines.selectExpr(
        "*", f"split({column}, ';', {len(TRIP_FIELDS) + 1}) AS _fields"
    )
    return tokenized.selectExpr("* EXCEPT (_fields)", *field_exprs)


def _prepare_trip_end(
    trips: DataFrame, endpoint: str, prefix: str, strict: bool, require_time: bool
) -> DataFrame:
    parsed = _parse_numeric_columns(
        trips,
        text.strip_parentheses(f"{endpoint}_point"),
        _POINT,
        prefix,
        strict=strict,
    )
    time_col = f"{endpoint}_time"
    if not require_time:
        return parsed.selectExpr("*", f"{text.time(time_col)} AS {prefix}ts")
    return parsed.selectExpr("*", f"{text.time(time_col)} AS _time").selectExpr(
        "* EXCEPT (_time)",
        f"explode(IF(_time IS NULL, {invalid_row_sql('time', time_col, strict)}, array(_time))) AS {prefix}ts",
    )


def _parse_numeric_columns(
    frame: DataFrame,
    raw: str,
    column_exprs: Mapping[str, str],
    prefix: str = "",
    strict: bool = False,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Add typed columns computed from the leading numeric tokens of ``raw``.

    The columns come from a generator that emits zero or one rows. With a plain projection, Catalyst would
    inline the parsing into every downstream filter on them; behind a generator it runs once per row.
    """
    token_cols = [f"_{index}" for index in range(len(column_exprs))]
    parsed = frame.selectExpr("*", f"{raw} AS _raw").selectExpr(
        "*",
        *(
            f"{text.token_as_double('_raw', index)} AS {name}"
            for index, name in enumerate(token_cols)
        ),
    )
    is_valid = text.starts_with_numbers("_raw", token_cols)
    struct_fields = ", ".join(
        f"{expr} AS {prefix}{name}" for name, expr in column_exprs.items()
    )
    generator = "inline_outer" if keep_unreadable else "inline"
    return parsed.selectExpr(
        f"* EXCEPT (_raw, {', '.join(token_cols)})",
        f"{generator}(IF({is_valid}, array(struct({struct_fields})), {invalid_row_sql('geometry', '_raw', strict)}))",
    )


def invalid_row_sql(kind: str, raw: str, strict: bool) -> str:
    """Return the SQL passed to a generator for a malformed row: NULL, or an error if ``strict``."""
    return (
        f"raise_error(concat('Unreadable {kind}: ', coalesce({raw}, 'null')))"
        if strict
        else "NULL"
    )
