"""Test every catalog query on edge-case and empty tables, comparing against its reference SQL where available."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support import assert_same_rows, run_duckdb_query
from tilewise.plans.catalog import Query, catalog


def get_reference_sql(query: Query) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES = {name: (query, get_reference_sql(query)) for name, query in catalog().items()}
QUERIES_WITH_SQL = sorted(name for name, (_, sql) in QUERIES.items() if sql)
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected queries, run concurrently because each is too small to use all cores."""

    def run_query(name: str, tables_dir: str) -> pa.Table:
        return QUERIES[name][0](spark.newSession(), tables_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_query_matches_reference_sql(results, request, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_duckdb_query(request.getfixturevalue(tables), QUERIES[name][1]),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_query_without_sql_returns_rows_only_for_nonempty_input(results, name, tables):
    always_returns_rows = name in ("approx_distance_join_size", "hot_square_forecast")
    assert bool(results[name, tables].result().num_rows) == (
        always_returns_rows or tables == "odd_tables"
    )
