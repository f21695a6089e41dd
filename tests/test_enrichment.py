"""Test trip enrichment (lookups for small zone and stand tables, joins for large ones) and publishing."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.support import collect_multiset, count_shuffled_rows, make_trip_fields
from tilewise.jobs.enrichment import ENRICHED_TRIPS_TABLE, enrich_trips, publish_trips
from tilewise.plans import inputs
from tilewise.runtime import create_small_dataframe
from tilewise.sources.store import Store
from tilewise.sources.tables import read_table


def make_enriched_trips_df(spark, num_months):
    """Build synthetic trips with interleaved months and one null timestamp. Each trip appears three times."""
    timestamps = [
        None,
        *(
            datetime(2010 + month // 12, month % 12 + 1, 15)
            for month in range(num_months)
        ),
    ]
    rows = [
        (trip_id, "trips.csv", *make_trip_fields(None, None), ts, None, None, 1, 0.5)
        for trip_id, ts in enumerate(timestamps)
    ]
    return create_small_dataframe(spark, rows * 3, ENRICHED_TRIPS_TABLE.schema)


def test_small_table_lookup_matches_join_without_shuffling_trips(
    spark, odd_tables, request
):
    trips_df = read_table(spark, odd_tables, "trips")
    args = (
        trips_df,
        inputs.zones(spark, odd_tables),
        inputs.stands(spark, odd_tables),
        inputs.PERIOD_GRID,
        0.005,
    )
    lookup_df = enrich_trips(*args)
    assert count_shuffled_rows(lookup_df) == 0
    request.getfixturevalue("no_broadcast")
    joined_df = enrich_trips(*args)
    assert lookup_df.dtypes == joined_df.dtypes and collect_multiset(
        lookup_df
    ) == collect_multiset(joined_df)


def test_publish_does_not_sort_trips(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        command = writer._jwrite.saveCommand(spark._jvm.scala.Some(path))
        skip_mode = (
            spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
        )
        plans.append(
            spark._jsparkSession.sessionState()
            .executePlan(command, skip_mode)
            .simpleString()
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    publish_trips(Store(spark, str(tmp_path)), make_enriched_trips_df(spark, 3))
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan


@pytest.mark.parametrize("months", [3, 40])
def test_publish_is_idempotent_and_writes_one_file_per_month(spark, tmp_path, months):
    store = Store(spark, str(tmp_path))
    trips_df = make_enriched_trips_df(spark, months)
    for _ in range(2):
        assert collect_multiset(publish_trips(store, trips_df)) == collect_multiset(
            trips_df
        )
    file_counts = [
        len([*Path(folder).glob("*.parquet")])
        for folder in store.current_folders(ENRICHED_TRIPS_TABLE)
    ]
    assert file_counts == [1] * (months + 1)
    assert collect_multiset(
        store.read(ENRICHED_TRIPS_TABLE, [0, 201002]), "trip_id"
    ) == {(0,): 3, (2,): 3}
    assert publish_trips(store, trips_df.limit(0)).isEmpty()


def test_failed_publish_leaves_session_config_unchanged(spark, tmp_path):
    failing_df = make_enriched_trips_df(spark, 3).filter(
        "raise_error(source_file) IS NULL"
    )
    original_conf = spark.conf.getAll
    with pytest.raises(PySparkException):
        publish_trips(Store(spark, str(tmp_path)), failing_df)
    assert spark.conf.getAll == original_conf
