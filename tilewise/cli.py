"""Run spatial queries and hot-spot analyses on text files, saving each report in a numbered folder."""

from __future__ import annotations

import argparse
import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tilewise.functions.text import NUMBER_PATTERN
from tilewise.jobs import reports
from tilewise.runtime import start_session


def _parse_numbers(text: str, count: int) -> tuple[float, ...]:
    """Parse the first ``count`` comma-separated numbers, using the same rules as for input files."""
    tokens = text.split(",")[:count]
    values = tuple(
        float(re.sub(r"[\x00-\x20]", "", token))
        for token in tokens
        if re.fullmatch(NUMBER_PATTERN, token)
    )
    if len(values) < count or not all(map(math.isfinite, values)):
        raise ValueError(f"expected {count} comma-separated number(s), got {text!r}")
    return values


def _distance(text: str) -> float:
    if "," in text:
        raise ValueError(f"expected one number, got {text!r}")
    return _parse_numbers(text, 1)[0]


# Parsers by parameter type. Any type not listed here is treated as a path.
_PARAM_PARSERS: dict[str, Callable[[str], object]] = {
    "X1,Y1,X2,Y2": lambda text: _parse_numbers(text, 4),
    "X,Y": lambda text: _parse_numbers(text, 2),
    "DISTANCE": _distance,
}


@dataclass(frozen=True)
class _TaskSpec:
    job: Callable[..., None]
    parameters: tuple[str, ...]
    reports_name: bool = True


_TASK_SPECS = {
    "rangequery": _TaskSpec(reports.range_query_report, ("POINTS", "X1,Y1,X2,Y2")),
    "rangejoinquery": _TaskSpec(reports.range_join_report, ("POINTS", "RECTANGLES")),
    "distancequery": _TaskSpec(
        reports.distance_query_report, ("POINTS", "X,Y", "DISTANCE")
    ),
    "distancejoinquery": _TaskSpec(
        reports.distance_join_report, ("POINTS", "POINTS", "DISTANCE")
    ),
    "hotzoneanalysis": _TaskSpec(
        reports.hot_zones_report, ("TRIPS", "ZONES"), reports_name=False
    ),
    "hotcellanalysis": _TaskSpec(
        reports.hot_cells_report, ("TRIPS",), reports_name=False
    ),
}


@dataclass(frozen=True)
class Task:
    """A task name as typed on the command line, with its validated parameters."""

    name: str
    parameters: tuple[object, ...]


def parse_tasks(args: Sequence[str]) -> list[Task]:
    """Split the arguments at each task name (case-insensitive). Raises ``ValueError`` on malformed input."""
    if args and args[0].lower() not in _TASK_SPECS:
        raise ValueError(f"unknown task {args[0]!r}")
    starts = [index for index, arg in enumerate(args) if arg.lower() in _TASK_SPECS]
    tasks = []
    for start, stop in zip(starts, [*starts[1:], len(args)]):
        name, *values = args[start:stop]
        expected = _TASK_SPECS[name.lower()].parameters
        if len(values) != len(expected):
            hint = (
                f"; {values[len(expected)]!r} is an unknown task or one too many"
                if values[len(expected) :]
                else ""
            )
            raise ValueError(
                f"{name} takes {len(expected)} parameter(s), {' '.join(expected)}, not {len(values)}{hint}"
            )
        tasks.append(
            Task(
                name,
                tuple(
                    _PARAM_PARSERS.get(kind, str)(arg)
                    for kind, arg in zip(expected, values)
                ),
            )
        )
    return tasks


def main(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> list[str]:
    """Validate the whole command line, run its tasks in order and return their output directories."""
    parser = argparse.ArgumentParser(
        prog="tilewise",
        description=__doc__,
        epilog="tasks:\n"
        + "\n".join(
            f"  {name} {' '.join(spec.parameters)}"
            for name, spec in _TASK_SPECS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable line instead of skipping it",
    )
    parser.add_argument(
        "--encoded", action="store_true", help="the input has percent-encoded fields"
    )
    parser.add_argument(
        "prefix",
        help="task number N, from 0, overwrites the folder PREFIX followed by N",
    )
    parser.add_argument(
        "tasks",
        nargs=argparse.REMAINDER,
        help="any number of tasks, each with its parameters",
    )
    options = parser.parse_args(argv)
    try:
        tasks = parse_tasks(options.tasks)
    except ValueError as error:
        parser.error(str(error))

    spark = spark or start_session()
    outputs = [f"{options.prefix}{index}" for index in range(len(tasks))]
    for task, output in zip(tasks, outputs):
        spec = _TASK_SPECS[task.name.lower()]
        name_kwargs = {"name": task.name} if spec.reports_name else {}
        spec.job(
            spark,
            *task.parameters,
            output,
            strict=options.strict,
            encoded=options.encoded,
            **name_kwargs,
        )
    return outputs
