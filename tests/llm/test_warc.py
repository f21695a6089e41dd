"""Tests for WARC archives: file format, lossless round trips and selective reads."""

from __future__ import annotations

import gzip
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_multiset
from tilewise.llm import warc
from tilewise.llm.tables import SCHEMAS
from tilewise.runtime import create_small_dataframe

LARGE, SMALL = "é" * 50, "x" * 99


def archive(spark, folder, rows, **options):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["pages"]),
        "payload",
        "offset",
        "count",
    )
    return warc.write_archives(pages_df, str(folder), **options)


def test_payload_round_trip_is_lossless(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 600)
    monkeypatch.setattr(warc, "MAX_READ_BYTES", 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        LARGE,
        LARGE,
    ]
    folder = tmp_path / "a [folder] é"
    index_df = archive(
        spark,
        folder,
        [(n, f"http://example.com/{n}", text) for n, text in enumerate(texts)],
    )
    pages = warc.read_pages(index_df, str(folder)).collect()
    assert {page.page_id: (page.url, page.payload) for page in pages} == {
        n: (f"http://example.com/{n}", (text or "").encode())
        for n, text in enumerate(texts)
    }
    assert (
        index_df.select("file").distinct().count()
        > spark.sparkContext.defaultParallelism
    )


def test_large_duplicate_payloads_become_revisit_records(spark, tmp_path, each_join):
    rows = [
        (4, LARGE),
        (2, LARGE),
        (2, LARGE),
        (None, LARGE),
        (5, SMALL),
        (6, SMALL),
        (7, None),
        (8, ""),
    ]
    rows += [(None, "n" * 100)] * 2 + [(100 + n, LARGE) for n in range(300)]
    index_df = archive(
        spark, tmp_path, [(page_id, None, html) for page_id, html in rows]
    )
    pages_df = warc.read_pages(index_df, str(tmp_path), "length(payload) AS size")
    responses = [
        (2, 100),
        (2, 100),
        (5, 99),
        (6, 99),
        (7, 0),
        (8, 0),
        (None, 100),
        (None, 100),
    ]
    assert collect_multiset(
        pages_df, "page_id", "size", "record_type", "refers_to"
    ) == Counter(
        [(*row, "response", None) for row in responses]
        + [(page_id, 100, "revisit", 2) for page_id in (4, None, *range(100, 400))]
    )


def test_files_use_standard_warc_format(spark, tmp_path):
    rows = [(1, "http://example.com/a b\r\nWARC-Type: x", LARGE), (2, None, LARGE)]
    archive(spark, tmp_path, rows, captured=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    stream = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("records/*.warc.gz")
    )
    records = {}
    while stream:
        header, stream = stream.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert (version, fields["WARC-Date"], stream[size:][:4]) == (
            "WARC/1.1",
            "2024-05-06T07:08:09Z",
            b"\r\n\r\n",
        )
        assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        records[fields["WARC-Type"]], stream = {
            **fields,
            "block": stream[:size],
        }, stream[size + 4 :]
    response = records["response"]
    revisit = records["revisit"]
    assert response["WARC-Target-URI"] == "http://example.com/a%20b%0D%0AWARC-Type:%20x"
    assert response["block"] == revisit["block"] + LARGE.encode()
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )


def test_selective_read_ignores_corruption_in_other_records(spark, tmp_path):
    index_df = archive(
        spark,
        tmp_path,
        [(n, f"http://example.com/{n}", f"{n % 40} {LARGE}") for n in range(80)],
    )
    # Simulate corruption by overwriting all but three records with zeros.
    for entry in index_df.filter("page_id NOT IN (3, 17, 57)").collect():
        with open(tmp_path / "records" / entry.file, "r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    pages_df = warc.read_pages(
        index_df.filter("url RLIKE '/(3|57)$'"),
        str(tmp_path),
        "string(payload) AS html",
    )
    assert collect_multiset(pages_df, "page_id", "refers_to", "html") == Counter(
        [(3, None, f"3 {LARGE}"), (57, 17, f"17 {LARGE}")]
    )
    with pytest.raises(PythonException):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = warc.coalesce_ranges(entries, max_gap=5, max_read=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [41, 51, 61, 71],
        [81],
    ]


def test_ignores_orphaned_files_and_never_overwrites_index(spark, tmp_path):
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "unfinished.warc.gz").write_bytes(b"\x1f\x8b")
    index_df = archive(spark, tmp_path, [(1, "http://example.com/", "page")])
    assert collect_multiset(
        warc.read_records(index_df, str(tmp_path)), "page_id"
    ) == Counter([(1,)])
    with pytest.raises(AnalysisException):
        archive(spark, tmp_path, [])
