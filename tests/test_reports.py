"""Test text file I/O, CSV reports, the CLI and the archive job. The malformed lines are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from tests.odd_tables import POINTS, ZONES
from tests.support import (
    collect_multiset,
    make_trip_fields,
    make_trip_line,
    write_tables,
)
from tilewise import cli, read_trips, write_ordered_csv
from tilewise.jobs import archive
from tilewise.plans import catalog, reports
from tilewise.runtime import create_small_dataframe
from tilewise.sources.reports import read_ordered_csv
from tilewise.sources.text_files import read_delimited, write_delimited


def report(folder: Path | str) -> str:
    (part_file,) = Path(folder).glob("part-*")
    return part_file.read_text()


def make_trip_file_text(*pickup_points: str) -> str:
    return "".join(
        make_trip_line("2012-01-15 17:30:00", f"({point})") + "\n"
        for point in pickup_points
    )


@pytest.fixture
def files(tmp_path) -> dict[str, str]:
    contents = {
        "query_points": "0,0\n0,0\n-3,-4\tfurther field\nbroken\n",
        "rectangles": "1,1,-1,-1\n-5,-5,5,5\n",
        "trips": make_trip_file_text(
            "-73.985,40.755", "-73.985,40.755", "-73.805,40.655", "oops"
        )
        + "cut;short\n",
        "zones": " -74,40.7,-73.9,40.8\n-74,40,-73,41\n-74,40,-73,41\n0,0,1,1\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    return {name: str(tmp_path / name) for name in contents}


@pytest.mark.parametrize("separator", ["\t", ";"])
def test_delimited_files_round_trip_arbitrary_text(spark, tmp_path, separator):
    rows = [(index, text, text) for index, text in enumerate(POINTS + ZONES) if text]
    schema = "a string, id int, b string"
    df = create_small_dataframe(spark, rows, "id int, a string, b string")
    path = write_delimited(df, str(tmp_path / "out"), ["a", "id", "b"], separator)
    assert collect_multiset(
        read_delimited(spark, path, schema, separator, encoded=True), "id", "a", "b"
    ) == Counter(rows)


def test_read_trips_tolerates_variable_field_counts_and_unbalanced_quotes(
    spark, tmp_path
):
    lines = [
        'a;"b;c;d;e;(1,2)',
        "a;b;c;d;e;(3,4)" + ";x" * 30_000,
        "a;b",
        "#;;;;;(5,6);",
    ]
    (tmp_path / "trips").write_text("\n".join(lines))
    assert set(
        collect_multiset(read_trips(spark, str(tmp_path / "trips")), "x", "y")
    ) == {(1, 2), (3, 4), (5, 6)}


def test_write_ordered_csv_overwrites_output_with_single_sorted_file(spark, tmp_path):
    path = str(tmp_path / "out")
    write_ordered_csv(spark.range(5), path, ["id"])
    write_ordered_csv(
        spark.range(1000)
        .selectExpr("-id AS rank", "id || ', ' AS text")
        .repartition(7),
        path,
        ["rank"],
        ["text"],
    )
    assert report(path) == "".join(f'"{i}, "\n' for i in reversed(range(1000)))
    assert set(collect_multiset(read_ordered_csv(spark, path, "text string"))) == {
        (1000 - i, f"{i}, ") for i in range(1000)
    }


def test_cli_runs_all_six_tasks(spark, tmp_path, files):
    points_path = files["query_points"]
    task_args = [
        *("HotCellAnalysis", files["trips"]),
        *("RangeQuery", points_path, "-3,0,0,-4"),
        *("rangejoinquery", points_path, files["rectangles"]),
        *("DISTANCEQUERY", points_path, "-3,-4", "-1"),
        *("distancejoinquery", points_path, points_path, "4.999"),
        *("hotzoneanalysis", files["trips"], files["zones"]),
    ]
    cli.main([f"{tmp_path}/output", *task_args], spark)
    assert [report(tmp_path / f"output{index}") for index in range(6)] == [
        "-7399,4075,15\n-7381,4065,15\n",
        "RangeQuery\n3\n",
        "rangejoinquery\n5\n",
        "DISTANCEQUERY\n0\n",
        "distancejoinquery\n5\n",
        '" -74,40.7,-73.9,40.8",2\n"-74,40,-73,41",6\n',
    ]


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["nearestquery", "a"], "unknown task"),
        (["hotcellanalysis"], "takes 1 parameter"),
        (["rangejoinquery", "a", "hotcellanalysis", "b"], "takes 2 parameter"),
        (["rangequery", "a", "1,2,3"], "expected 4"),
        (["distancequery", "a", "1,2", "NaN"], "expected 1"),
        (["distancejoinquery", "a", "b", "1,5"], "expected one"),
    ],
)
def test_cli_validates_arguments_before_running_any_task(
    spark, tmp_path, files, capsys, words, message
):
    for task_args in (words, ["hotcellanalysis", files["trips"], *words]):
        with pytest.raises(SystemExit):
            cli.main([f"{tmp_path}/output", *task_args], spark)
        assert message in capsys.readouterr().err
    assert not list(tmp_path.glob("output*"))


@pytest.mark.parametrize(
    "task",
    [
        "rangequery query_points 0,0,1,1",
        "hotzoneanalysis trips zones",
        "hotcellanalysis trips",
    ],
)
def test_strict_mode_fails_on_malformed_input_and_preserves_previous_report(
    spark, tmp_path, files, task
):
    argv = [f"{tmp_path}/output", *(files.get(token, token) for token in task.split())]
    (output,) = cli.main(argv, spark)
    previous_report = report(output)
    with pytest.raises(Exception, match="Unreadable geometry"):
        cli.main(["--strict", *argv], spark)
    assert report(output) == previous_report


@pytest.mark.parametrize("blank", ["", " \t "], ids=["empty", "blanks"])
@pytest.mark.parametrize(
    "task",
    [
        "rangequery points! 0,0,1,1",
        "rangejoinquery points rectangles!",
        "distancequery points! 0,0 1",
        "distancejoinquery points points! 1",
        "hotzoneanalysis trips rectangles!",
        "hotcellanalysis trips!",
    ],
)
def test_strict_mode_fails_on_blank_line(spark, tmp_path, task, blank):
    paths = {}
    for name, line in {
        "points": "0,0\n",
        "rectangles": "-99,0,1,99\n",
        "trips": make_trip_file_text("-73.9,40.7"),
    }.items():
        for filename, content in ((name, line), (f"{name}!", f"{blank}\n{line}")):
            paths[filename] = str(tmp_path / filename)
            Path(paths[filename]).write_text(content)
    argv = [f"{tmp_path}/output", *(paths.get(token, token) for token in task.split())]
    (output,) = cli.main(argv, spark)
    previous_report = report(output)
    assert previous_report.endswith(("1\n", ",15\n"))
    with pytest.raises(Exception, match="Unreadable geometry"):
        cli.main(["--strict", *argv], spark)
    assert report(output) == previous_report


def test_hot_cells_per_file_supports_arbitrary_source_filenames(spark, tmp_path):
    names = ["n" * 300, "é/語=%20 *.csv" * 30, "", "_hidden", "007"]
    trips = [
        (index, name, *make_trip_fields("2012-01-15 17:30:00", "(-73.985,40.755)"))
        for index, name in enumerate(names)
    ]
    actual = reports.hot_cells_per_file(spark, write_tables(tmp_path, trips=trips))
    assert collect_multiset(actual) == Counter(
        (name, 1, -7399, 4075, 15) for name in names
    )


def test_catalog_query_runs_from_cli(spark, small_tables, tmp_path):
    catalog.main(["nearest_points", small_tables, str(tmp_path / "result")], spark)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 100


def test_archive_job_recomputes_only_missing_and_incomplete_outputs(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "archive"
    output = tmp_path / "output"
    source.mkdir()
    contents = {
        "a.csv": make_trip_file_text("-73.985,40.755"),
        "b [1].csv": make_trip_file_text("-73.805,40.655"),
        "c.csv": make_trip_file_text("0,0"),
    }
    for name, content in contents.items():
        (source / name).write_text(content)

    def interrupt_during_second_file(df, path, *args):
        if path.endswith("c.csv"):
            raise KeyboardInterrupt
        write_ordered_csv(df, path, *args)
        if "b [1]" in path:
            Path(path, "_SUCCESS").unlink()
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(archive, "write_ordered_csv", interrupt_during_second_file)
        archive.hot_cells_per_file(spark, str(source), str(output))
    committed_files = set((output / "a.csv").iterdir())

    assert archive.hot_cells_per_file(
        spark, str(source), str(output), files_per_job=1
    ) == ["b [1].csv", "c.csv"]
    assert set((output / "a.csv").iterdir()) == committed_files
    assert [report(output / name) for name in contents] == [
        "-7399,4075,15\n",
        "-7381,4065,15\n",
        "",
    ]
    assert archive.hot_cells_per_file(spark, str(source), str(output)) == []


def test_restart_preserves_arbitrary_source_filenames(spark, tmp_path, monkeypatch):
    names = ["n" * 300, "é/語=%20 *.csv" * 30, ""]
    trips = [
        (index, name, *make_trip_fields("2012-01-15 17:30:00", "(-73.985,40.755)"))
        for index, name in enumerate(names)
    ]
    run_job = archive.hot_cells_per_file

    def remove_success_marker_and_restart(session, source, output, **options):
        incomplete_report = run_job(session, source, output, **options)[1]
        Path(output.removeprefix("file:"), incomplete_report, "_SUCCESS").unlink()
        assert run_job(session, source, output, **options) == [incomplete_report]

    monkeypatch.setattr(
        archive, "hot_cells_per_file", remove_success_marker_and_restart
    )
    actual = reports.hot_cells_per_file(spark, write_tables(tmp_path, trips=trips))
    assert collect_multiset(actual) == Counter(
        (name, 1, -7399, 4075, 15) for name in names
    )
