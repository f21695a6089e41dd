"""Indexed WARC 1.1 archives that support reading selected records without scanning the files.

A folder contains ``records/*.warc.gz``, where each record is a separate gzip member, and the Parquet table
``index``. Readers only open files listed in the index, which Spark commits, so orphaned files from failed or
retried tasks are never read. Tasks access the files through PyArrow, which supports mounted file systems,
HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, repeat
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2
from pyspark.sql.pandas.types import from_arrow_schema

from tilewise.operators.balanced_join import left_join_lookup
from tilewise.runtime import (
    repartition_across_cores,
    aggregate,
    checkpoint,
    register_pickle_by_value,
    spread,
)
from tilewise.sources import files

# A task rolls over to a new file once the current one reaches this size.
FILE_BYTES = 1 << 30

# Limits for coalescing byte ranges into one read: the maximum gap between records and the maximum read size.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20

# Approximate size of the Arrow batches returned to Spark.
_BATCH_BYTES = 4 << 20

_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DESCRIPTION = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("record_id", pa.string()),
    ("response_id", pa.string()),
    ("payload_digest", pa.string()),
]
_INDEX = pa.schema(
    [
        *_DESCRIPTION,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORDS = pa.schema([*_DESCRIPTION, ("payload", pa.binary())])

register_pickle_by_value(__name__)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a folder with no existing index, and return the index.

    The payload is the UTF-8 encoded html, or empty if that is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest id becomes the response and the rest become revisits, which store no payload. Rows
    tied for the smallest id are all responses, and null ids sort last. Exact duplicate rows give identical records.
    ``captured`` is the record date (default: now) and ``level`` is the gzip compression level. Other columns are
    ignored. Payloads are never truncated, and an empty input produces an empty index and no archive files.
    """
    spark = pages.sparkSession
    payloads = spread(pages.select("page_id", "url", "html")).selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    hashed = payloads.withColumn("payload_digest", sha2("payload", 256))
    digest_counts = aggregate(
        hashed.where(f"length(payload) >= {min_revisit_bytes}").groupBy(
            "payload_digest"
        ),
        "min(struct(page_id IS NULL AS unnamed, page_id, url)) AS original",
        "count(*) AS copies",
    )
    records = left_join_lookup(
        hashed, digest_counts.where("copies > 1").drop("copies"), ["payload_digest"]
    )
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files,
        folder=_records_uri(spark, folder),
        date=date,
        level=level,
        file_bytes=FILE_BYTES,
    )
    records.mapInArrow(write, from_arrow_schema(_INDEX)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's page id, URL, type, id, payload digest, file, offset and length.

    Filter the result to select records. ``response_id`` identifies the record that stores the payload, which for
    a response is the record itself.
    """
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(
        files.escape_glob(f"{folder}/index")
    )


def read_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index entries as stored, so revisits have a null ``payload``.

    All values come from the files: ``url`` has spaces, control and non-ASCII characters percent-encoded, and is
    ``about:blank`` for a null. A corrupt record or a digest that does not match the index fails the job.
    """
    ranges = index_entries.select("file", "offset", "length", "payload_digest")
    read = partial(
        _read_ranges,
        folder=_records_uri(index_entries.sparkSession, folder),
        max_gap=MAX_GAP_BYTES,
        max_read=MAX_READ_BYTES,
    )
    return _partition_by_file_range(ranges).mapInArrow(
        read, from_arrow_schema(_RECORDS)
    )


def read_pages(index_entries: DataFrame, folder: str, *columns: str) -> DataFrame:
    """Read records like :func:`read_records`, resolving each revisit even if its response was not selected.

    ``columns`` are aliased SQL expressions over the full ``payload`` (default: the payload itself). They are
    evaluated once per response, so summarising pages does not shuffle payloads. They follow ``page_id``, ``url``,
    ``record_type`` and ``refers_to``, which is the page id of a revisit's response and otherwise null.
    """
    content_sql = f"struct(page_id AS response_page, {', '.join(columns or ['payload'])}) AS content"
    revisits = index_entries.where("record_type = 'revisit'")
    referenced_ids = revisits.selectExpr("response_id AS record_id").distinct()
    originals = read_index(index_entries.sparkSession, folder).join(
        referenced_ids, "record_id", "left_semi"
    )
    contents = read_records(originals.dropDuplicates(["record_id"]), folder).selectExpr(
        "response_id", content_sql
    )
    header_cols = ["page_id", "url", "record_type"]
    headers = checkpoint(
        read_records(revisits, folder).select(*header_cols, "response_id")
    )
    resolved_revisits = left_join_lookup(headers, contents, ["response_id"])
    responses = read_records(
        index_entries.where("record_type = 'response'"), folder
    ).selectExpr(*header_cols, content_sql)
    return (
        responses.union(resolved_revisits.drop("response_id"))
        .selectExpr(
            *header_cols,
            "IF(record_type = 'revisit', content.response_page, NULL) AS refers_to",
            "content.*",
        )
        .drop("response_page")
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so that each group can be fetched in a single read."""
    group, start, end = [], 0, 0
    for entry in entries:
        if group and (
            entry["offset"] - end > max_gap
            or entry["offset"] + entry["length"] - start > max_read
        ):
            yield group
            group = []
        if not group:
            start = entry["offset"]
        group.append(entry)
        end = entry["offset"] + entry["length"]
    if group:
        yield group


def _partition_by_file_range(ranges: DataFrame) -> DataFrame:
    """Partition ranges by file split and sort within partitions. Duplicate ranges are counted and read once."""
    splits = ranges.selectExpr("*", f"offset DIV {MAX_READ_BYTES} AS stretch")
    partitioned = repartition_across_cores(
        splits.groupBy(*splits.columns).count(), "file", "stretch"
    )
    return partitioned.sortWithinPartitions("file", "offset")


def _records_uri(spark: SparkSession, folder: str) -> str:
    """Return a PyArrow-compatible URI for the directory of archive files."""
    return files.get_qualified_uri(spark, f"{folder}/records").replace(
        "s3a://", "s3://", 1
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    pages = _rows(batches)

    def write_records() -> Iterator[dict]:
        for first_page in pages:
            filesystem.create_dir(path)
            name = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=1 << 20
            ) as file:
                for page in chain([first_page], pages):
                    metadata, record = _format_record(page, date)
                    offset = file.tell()
                    length = file.write(zlib.compress(record, level, _GZIP))
                    yield {**metadata, "file": name, "offset": offset, "length": length}
                    if offset + length >= file_bytes:
                        break

    return _to_record_batches(write_records(), _INDEX)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)

    def iter_records() -> Iterator[dict]:
        for name, entries in groupby(_rows(batches), itemgetter("file")):
            with filesystem.open_input_file(f"{path}/{name}") as file:
                for group in coalesce_ranges(entries, max_gap, max_read):
                    start = group[0]["offset"]
                    data = memoryview(
                        file.read_at(
                            group[-1]["offset"] + group[-1]["length"] - start, start
                        )
                    )
                    for entry in group:
                        member = data[entry["offset"] - start :][: entry["length"]]
                        record = _parse_record(zlib.decompress(member, _GZIP))
                        if record["payload_digest"] != entry["payload_digest"]:
                            raise ValueError(
                                f"the record at byte {entry['offset']} of {name} has another digest"
                            )
                        yield from repeat(record, entry["count"])

    return _to_record_batches(iter_records(), _RECORDS)


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    original = page["original"]
    digest = page["payload_digest"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    record_id = _record_id(page, digest)
    metadata = {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": "revisit" if is_revisit else "response",
        "record_id": record_id,
        "response_id": _record_id(original, digest) if is_revisit else record_id,
        "payload_digest": digest,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": metadata["record_type"],
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = metadata["response_id"]
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return metadata, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    is_revisit = fields["WARC-Type"] == "revisit"
    payload = (
        None
        if is_revisit
        else body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    )
    header_digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return {
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "response_id": fields["WARC-Refers-To" if is_revisit else "WARC-Record-ID"],
        "payload_digest": (
            header_digest if is_revisit else hashlib.sha256(payload).hexdigest()
        ),
        "payload": payload,
    }


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], digest))).urn}>"


def _target_uri(url: str | None) -> str:
    return "about:blank" if url is None else quote(url, safe=punctuation)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 1024 + len(row.get("payload") or b"")
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
