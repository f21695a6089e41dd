"""Test the query plan and storage properties that matter on a large cluster."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

import tilewise
from tests.support import get_physical_plan, make_rectangles_df
from tilewise import runtime
from tilewise.jobs.pickup_store import query_pickup_store, write_pickup_store
from tilewise.plans import cells, demand, geometry, inputs, zones
from tilewise.sources import files


@pytest.fixture
def session(spark):
    """Return a session with untruncated plan metadata and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "query",
    [
        geometry.range_join,
        geometry.distance_self_join,
        geometry.distance_join_km,
        geometry.rectangle_overlaps,
        geometry.nearest_sites,
        zones.zone_flows,
        cells.top_cells,
        demand.stand_catchments,
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, small_tables, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python|InArrow|InPandas",
        get_physical_plan(query(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "query", [zones.zone_counts, zones.unzoned_pickups, demand.stand_catchments]
)
def test_counts_by_location_read_one_trip_column_and_parse_it_once(
    session, small_tables, query
):
    plan = get_physical_plan(query(session, small_tables))
    assert "ReadSchema: struct<pickup_point:string>" in plan
    assert plan.count("replace(replace(") == 1


@pytest.mark.parametrize(
    "query", [zones.zone_counts, zones.unzoned_pickups, zones.zone_flows]
)
def test_zone_joins_use_broadcast_instead_of_shuffling_trips(
    session, small_tables, query
):
    plan = get_physical_plan(query(session, small_tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_wide_rows_are_not_broadcast_despite_low_row_count(session):
    session.conf.set(runtime.BROADCAST_LIMIT_SETTING, "100000")
    points = session.range(10).selectExpr("id / 10 AS x", "id / 10 AS y")
    rectangles = make_rectangles_df(session, [(0, 0, 1, 1)] * 3)
    assert "BuildRight" in get_physical_plan(tilewise.range_join(points, rectangles))
    wide_rows = rectangles.selectExpr("*", "repeat('x', 50000) AS note")
    assert "BuildRight" not in get_physical_plan(tilewise.range_join(points, wide_rows))


def test_range_join_broadcasts_points_only_when_small(session):
    session.conf.set(runtime.BROADCAST_LIMIT_SETTING, "100000")
    rectangles = session.range(20_000).selectExpr(
        "double(id) AS min_x", "0D AS min_y", "id + 1D AS max_x", "1D AS max_y"
    )
    for num_points, strategy in ((100, "BuildLeft"), (20_000, "SortMergeJoin")):
        pairs = tilewise.range_join(
            session.range(num_points).selectExpr("id + 0.5D AS x", "0.5D AS y"),
            rectangles,
        )
        assert strategy in get_physical_plan(pairs) and pairs.count() == num_points


def test_distance_query_on_typed_points_pushes_down_bounding_box_filter(
    session, tmp_path
):
    session.range(10).selectExpr("double(id) AS x", "0D AS y").write.parquet(
        str(tmp_path / "points")
    )
    plan = get_physical_plan(
        tilewise.distance_query(
            session.read.parquet(str(tmp_path / "points")), (0, 0), 1
        )
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(x,.*LessThanOrEqual\(y,", plan
    )


def test_pickup_store_supports_partition_pruning_and_data_skipping(
    session, medium_tables, tmp_path
):
    session.conf.set("spark.sql.shuffle.partitions", "40")
    store = tmp_path / "pickups"
    write_pickup_store(inputs.timed_pickups(session, medium_tables), str(store))
    result = query_pickup_store(
        session,
        str(store),
        (-73.79, 40.60, -73.76, 40.62),
        datetime(2012, 1, 9),
        datetime(2012, 1, 20),
    )
    assert re.search(
        r"PartitionFilters: \[.*month.*>= 2012-01.*PushedFilters: \[.*LessThanOrEqual\(y,",
        get_physical_plan(result),
    )

    def stats_overlap_bbox(file: Path) -> bool:
        x, y = (
            pq.read_metadata(file).row_group(0).column(column).statistics
            for column in (2, 3)
        )
        return x.min <= -73.76 and x.max >= -73.79 and y.min <= 40.62 and y.max >= 40.60

    january_files = list(store.glob("month=2012-01/*/*.parquet"))
    assert (
        result.count()
        and 0 < sum(map(stats_overlap_bbox, january_files)) <= len(january_files) / 3
    )


def test_checkpoints_are_reliable(spark):
    checkpointed, metrics = runtime.checkpoint_with_metrics(
        spark.range(10), largest="max(id)"
    )
    assert (checkpointed.count(), metrics.rows, metrics.largest) == (10, 10, 9)
    assert "ReliableCheckpointRDD" in checkpointed.rdd.toDebugString().decode()
    assert runtime.create_scratch_folder(spark).startswith(
        runtime.get_shared_folder(spark)
    )


def test_size_estimates_stay_bounded_after_repeated_self_joins(spark):
    pointers = spark.range(5).selectExpr("id", "(id + 1) % 5 AS ahead")
    for _ in range(13):
        doubled = pointers.join(pointers.toDF("ahead", "further"), "ahead")
        pointers = runtime.checkpoint(doubled.selectExpr("id", "further AS ahead"))
    assert pointers._jdf.queryExecution().analyzed().stats().sizeInBytes() < 10**100
    assert sorted(runtime.spread(pointers).collect()) == [
        (node_id, (node_id + 2**13) % 5) for node_id in range(5)
    ]


def test_temporary_folder_cleanup_preserves_other_folders(spark):
    scratch_dir = runtime.create_scratch_folder(spark)
    with runtime.temporary_folder(spark) as temp_dir:
        files.publish_text(spark, temp_dir, "note", "text")
    assert files.exists(spark, scratch_dir) and not files.exists(spark, temp_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [runtime.get_shared_folder(configured_session)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
