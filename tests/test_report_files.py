"""Test reading records back from a saved CSV report."""

from __future__ import annotations

import pytest

from tilewise.runtime import create_small_dataframe
from tilewise.sources.reports import read_report_lines, write_ordered_csv

# Synthetic field values that a CSV reader could mistake for a record boundary.
FIELDS = ["a,b", "a,\nb", ',"\n\n"', ",\\", ',\\"\n', ",\r\nb\r", "\n,\n"]


@pytest.mark.parametrize("copies", [0, 30])
def test_records_stay_intact_and_ordered_across_file_splits(spark, tmp_path, copies):
    rows = [(text, n) for n, text in enumerate(FIELDS * copies, 1)]
    write_ordered_csv(
        create_small_dataframe(spark, rows, "text string, n int"),
        str(tmp_path / "report"),
        ["n"],
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        actual = read_report_lines(spark, str(tmp_path / "report")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    escapes = str.maketrans({"\\": "\\\\", '"': '\\"'})
    assert actual == [(n, f'"{text.translate(escapes)}",{n}') for text, n in rows]
