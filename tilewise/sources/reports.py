"""Read and write headerless CSV reports: a count or a single file of sorted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit

# Counts the quotes in a line that open or close a field, ignoring escaped quotes.
_UNESCAPED_QUOTE_COUNT = r"""regexp_count(regexp_replace(value, r'\\[\\"]', ''), '"')"""


def write_ordered_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> None:
    """Overwrite a folder with a single sorted CSV file. Intended for small, report-sized results.

    Fields with commas are quoted and whitespace is preserved. Only the final rows are shuffled to the
    writer task; the upstream plan keeps its parallelism.
    """
    sorted_df = (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(*(columns or df.columns))
    )
    _write_csv(sorted_df, path)


def write_count_report(count_df: DataFrame, query_name: str, path: str) -> None:
    """Overwrite a folder with a two-line report: the query name, then ``n`` from the single-row ``count_df``."""
    _write_csv(
        count_df.select(explode(array(lit(query_name), col("n").cast("string")))), path
    )


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_ordered_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_ordered_csv`, adding each row's 1-based ``position`` in the file."""
    # Spark never splits a file in multiLine mode, so its rows are numbered consecutively and in order.
    df = spark.read.schema(schema).csv(path, multiLine=True, lineSep="\n")
    return df.selectExpr(
        "CAST(monotonically_increasing_id() + 1 AS INT) AS position", "*"
    )


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a report's raw records as ``(position, line)``, keeping quoted line breaks within their record.

    A single task processes the file line by line, so it need not fit in memory.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        f"{_UNESCAPED_QUOTE_COUNT} AS quotes",
    )
    cumulative_window = "OVER (ORDER BY place ROWS UNBOUNDED PRECEDING)"
    numbered_df = (
        lines_df.coalesce(1)
        .selectExpr(
            "*", f"(sum(quotes) {cumulative_window} - quotes) % 2 = 0 AS starts_record"
        )
        .selectExpr(
            "*", f"int(count_if(starts_record) {cumulative_window}) AS position"
        )
    )
    record_expr = r"array_join(sort_array(collect_list(struct(place, value))).value, '\n') AS line"
    return (
        numbered_df.groupBy("position")
        .agg(expr(record_expr))
        .sortWithinPartitions("position")
    )


def read_count_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_count_report` as a single ``(query, n)`` row."""
    return spark.read.text(path, wholetext=True).selectExpr(
        r"split_part(value, '\n', 1) AS query",
        r"CAST(split_part(value, '\n', 2) AS BIGINT) AS n",
    )
