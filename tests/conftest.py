"""Fixtures for the Spark session, test table folders, and overrides that force the large-data code paths."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_with_edge_case_rows
from tests.support import write_tables
from tilewise.operators import (
    balanced_join,
    chains,
    components,
    counting,
    hotspots,
    nearest,
)
from tilewise.runtime import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A time zone with daylight saving exposes any step that does not use wall-clock time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_with_edge_case_rows(small_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Treat every table as too large to broadcast, and any key with a few dozen rows as a hot key."""
    monkeypatch.setattr(balanced_join, "BLOCK_ROWS", 16)
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def crowded(monkeypatch: pytest.MonkeyPatch, many_tasks: None) -> None:
    """Lower size thresholds to force the code paths for dense data and for large grids, graphs and site lists."""
    monkeypatch.setattr(counting, "CROWDED_TILE_ROWS", 0)
    monkeypatch.setattr(chains, "SCOUTS_PER_BUCKET", 1)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 100)
    monkeypatch.setattr(hotspots, "SMALL_GRID_CELLS", 0)
    monkeypatch.setattr(nearest, "MAX_SHORTLISTED_SITES", 0)


@pytest.fixture(params=["defaults", "no_broadcast", "crowded"])
def each_strategy(request: pytest.FixtureRequest) -> None:
    if request.param != "defaults":
        request.getfixturevalue(request.param)


@pytest.fixture(params=["defaults", "no_broadcast"])
def each_join(request: pytest.FixtureRequest) -> None:
    if request.param != "defaults":
        request.getfixturevalue(request.param)
