"""Run a predefined query on a directory of raw tables, and print the first rows or save the full result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tilewise.plans import (
    cells,
    demand,
    estimates,
    geometry,
    loads,
    models,
    moves,
    reports,
    rides,
    streams,
    zones,
)
from tilewise.runtime import start_session

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: member
        for module in (
            reports,
            geometry,
            cells,
            zones,
            demand,
            rides,
            moves,
            loads,
            streams,
            estimates,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries = catalog()
    parser = argparse.ArgumentParser(
        prog="python -m tilewise.plans",
        description=__doc__,
        epilog="queries:\n"
        + "\n".join(f"  {name}: {query.__doc__}" for name, query in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of the names below"
    )
    parser.add_argument(
        "tables",
        help="the folder with trips.parquet, points.parquet and the other tables",
    )
    parser.add_argument(
        "output", nargs="?", help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)

    result = queries[args.query](spark or start_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
