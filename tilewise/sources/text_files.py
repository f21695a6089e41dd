"""Read and write headerless delimited files of points, rectangles, polygons and trips.

Files have one record per line and no quoting, so they are splittable at any size and an unmatched quote
cannot corrupt adjacent records. :func:`write_delimited` percent-encodes the rare values that contain
reserved characters; read its output with ``encoded=True`` to round-trip them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tilewise.functions import text
from tilewise.operators.polygons import prepare_polygons
from tilewise.operators.prepare import (
    prepare_pickups,
    prepare_points,
    prepare_rectangles,
)
from tilewise.sources.tables import TRIP_SCHEMA

# Geometry files are tab-delimited, so that "x,y" stays one field.
GEOMETRY_SEPARATOR = "\t"
TRIP_SEPARATOR = ";"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = GEOMETRY_SEPARATOR,
    encoded: bool = False,
) -> DataFrame:
    """Read a delimited file or folder. Empty and missing fields become null, and extra fields are ignored.

    Spark's CSV reader is unsuitable because it drops blank lines before strict validation can reject them.
    """
    fields = StructType.fromDDL(schema).fields
    tokens = (
        f"{text.token('value', index, separator)} AS {field.name}"
        for index, field in enumerate(fields)
    )

    def cast_field(name: str, data_type: str) -> str:
        value = (
            f"IF(contains({name}, '%'), url_decode({name}), {name})"
            if encoded
            else name
        )
        return f"IF({name} = '', NULL, try_cast({value} AS {data_type})) AS {name}"

    lines = spark.read.text(path).selectExpr(*tokens)
    return lines.selectExpr(
        *(cast_field(field.name, field.dataType.simpleString()) for field in fields)
    )


def read_points(
    spark: SparkSession, path: str, strict: bool = False, encoded: bool = False
) -> DataFrame:
    """Read ``x,y`` lines as ``(x, y)``. Malformed lines are skipped, or fail the job if ``strict``."""
    return prepare_points(
        read_delimited(spark, path, "point string", encoded=encoded), strict=strict
    )


def read_rectangles(
    spark: SparkSession, path: str, strict: bool = False, encoded: bool = False
) -> DataFrame:
    """Read ``x1,y1,x2,y2`` lines as ``(rectangle, min_x, min_y, max_x, max_y)``."""
    return prepare_rectangles(
        read_delimited(spark, path, "rectangle string", encoded=encoded), strict=strict
    )


def read_polygons(
    spark: SparkSession, path: str, strict: bool = False, encoded: bool = False
) -> DataFrame:
    """Read well-known text (WKT) lines as ``(polygon, rings)``; see ``prepare_polygons``."""
    return prepare_polygons(
        read_delimited(spark, path, "polygon string", encoded=encoded), strict=strict
    )


def read_trips(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    encoded: bool = False,
    require_time: bool = False,
) -> DataFrame:
    """Read ``;``-delimited trips and add the parsed pickup columns ``(ts, x, y)``; see ``prepare_pickups``."""
    trips = read_delimited(spark, path, TRIP_SCHEMA, TRIP_SEPARATOR, encoded)
    return prepare_pickups(trips, strict=strict, require_time=require_time)


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    separator: str = GEOMETRY_SEPARATOR,
    folders: Sequence[str] = (),
) -> str:
    """Write ``columns`` to new delimited text files, partitioned by the columns in ``folders``."""
    fields = [f"coalesce(CAST({name} AS STRING), '')" for name in columns]
    raw_line = f"concat_ws('{separator}', {', '.join(fields)})"
    encoded_line = f"concat_ws('{separator}', {', '.join(_encode_field(field, separator) for field in fields)})"
    needs_encoding = _needs_encoding(f"concat({', '.join(fields)})", separator)
    lines = df.selectExpr(
        *folders, f"IF({needs_encoding}, {encoded_line}, {raw_line}) AS line"
    )
    lines.write.partitionBy(list(folders)).text(path)
    return path


def write_trip_lines(df: DataFrame, path: str, column: str = "line") -> str:
    """Write raw trip lines to new text files, regardless of their field count."""
    fields = f"transform(split({column}, '{TRIP_SEPARATOR}'), field -> {_encode_field('field', TRIP_SEPARATOR)})"
    line = f"IF({_needs_encoding(column)}, array_join({fields}, '{TRIP_SEPARATOR}'), {column})"
    df.selectExpr(f"{line} AS line").write.text(path)
    return path


def _needs_encoding(value: str, separator: str = "") -> str:
    return rf"{value} RLIKE r'[%\r\n\x00\x{{FEFF}}{separator}]'"


def _encode_field(value: str, separator: str) -> str:
    return f"IF({_needs_encoding(value, separator)}, url_encode({value}), {value})"
