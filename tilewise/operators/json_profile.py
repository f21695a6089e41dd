"""Profile a column of JSON strings: which paths occur, with which types, and how often.

Each string is parsed into a VARIANT and flattened level by level within its row. Paths are pre-aggregated in each
task, so only the counts are shuffled. The rare records that exceed the maximum depth, or that may have failed only
because of the parser's size limits, fall back to a second pass in Python.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.runtime import (
    aggregate,
    checkpoint_with_metrics,
    register_pickle_by_value,
    spread,
)

# Number of nesting levels below the root that are flattened in Spark.
MAX_FLATTEN_DEPTH = 6

# Spark's parser allows 1,000 digits per number and 1,000 nesting levels, so shorter strings cannot hit either limit.
_SAFE_PARSE_LIMIT = 1000

# Characters in a key that are backslash-escaped in a path.
_ESCAPED = r"[.\[\\]"

_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
_PYTHON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

register_pickle_by_value(__name__)


def json_profile(df: DataFrame, column: str) -> DataFrame:
    """Return ``(path, json_type, occurrences, records)``: the value and row counts for each path and type.

    The root path is ``$``. An array element appends ``[]``, and an object member appends ``.`` and its key, with
    each ``.``, ``[`` and backslash in the key escaped by a backslash. The types are ``object``, ``array``, ``string``,
    ``number``, ``boolean`` and ``null``. A null input is ``missing``. An input is ``broken`` unless it is exactly one
    RFC 8259 value with no duplicate keys in any object and at most a few thousand nesting levels. Both are counted
    only under ``$``, so the occurrences of ``$`` sum to the row count.
    """
    flattened = _flatten_json(spread(df.selectExpr(f"string({column}) AS text")))
    exploded = flattened.selectExpr(
        "size(entries) AS total",
        "posexplode_outer(concat(entries, array_distinct(entries))) AS (place, entry)",
    )
    counts, metrics = checkpoint_with_metrics(
        aggregate(
            exploded.groupBy("entry"),
            "count_if(place < total) occurrences",
            "count_if(place >= total) records",
        ),
        unfinished="count_if(entry IS NULL)",
    )
    if metrics.unfinished:
        fallback = (
            flattened.filter("is_unfinished")
            .selectExpr("make_valid_utf8(text)")
            .mapInArrow(_count_entries, counts.schema)
        )
        combined = counts.filter("entry IS NOT NULL").union(fallback)
        counts = aggregate(
            combined.groupBy("entry"),
            "sum(occurrences) AS occurrences",
            "sum(records) AS records",
        )
    return counts.selectExpr(
        "substring(entry, instr(entry, '$')) AS path",
        "substring_index(entry, '$', 1) AS json_type",
        "occurrences",
        "records",
    )


def _flatten_json(df: DataFrame) -> DataFrame:
    """Add ``entries``, the concatenated type and path of each value. It is null when ``is_unfinished`` is true."""
    # The parser ignores trailing content. Only a single JSON value parses both as an object member and in an array.
    as_member = """try_parse_json(concat('{"":', text, '}'))"""
    as_element = "CAST(try_parse_json(concat('[', text, ']')) AS array<variant>)"
    root = f"transform(IF({as_member} IS NULL, NULL, {as_element}), value -> struct('$' AS path, value))"
    members, elements = (
        f"try_cast(node.value AS {dtype})"
        for dtype in ("map<string, variant>", "array<variant>")
    )
    key = rf"regexp_replace(member.key, r'{_ESCAPED}', r'\\$0')"
    children = f"""coalesce(
        transform(map_entries({members}), member -> struct(concat(node.path, '.', {key}) AS path, member.value)),
        transform({elements}, value -> struct(concat(node.path, '[]') AS path, value)),
        array())"""
    scalar_cases = " ".join(
        f"WHEN '{name}' THEN '{json_type}'" for name, json_type in _SCALAR_TYPES.items()
    )
    json_type = f"""CASE WHEN {members} IS NOT NULL THEN 'object' WHEN {elements} IS NOT NULL THEN 'array'
                         ELSE CASE schema_of_variant(node.value) {scalar_cases} ELSE 'number' END END"""
    expand_level = f"""IF(size(walk.nodes) > 0, struct(
        flatten(transform(walk.nodes, node -> {children})) AS nodes,
        concat(walk.entries, transform(walk.nodes, node -> concat({json_type}, node.path))) AS entries), walk)"""
    state_schema = "struct<nodes: array<struct<path: string, value: variant>>, entries: array<string>>"
    initial_state = f"CAST(struct({root}, array()) AS {state_schema})"
    traversal = f"aggregate(sequence(0, {MAX_FLATTEN_DEPTH}), {initial_state}, (walk, level) -> {expand_level})"
    traversed = df.selectExpr("text", f"inline(array({traversal}))").selectExpr(
        "*",
        f"coalesce(size(nodes) > 0, length(text) >= {_SAFE_PARSE_LIMIT}) AS is_unfinished",
    )
    return traversed.selectExpr(
        "text",
        "is_unfinished",
        """CASE WHEN text IS NULL THEN array('missing$') WHEN is_unfinished THEN NULL
                WHEN nodes IS NULL THEN array('broken$') ELSE entries END AS entries""",
    )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, record_counts = Counter(), Counter()
        for text in batch[0]:
            entries = Counter(
                entry.encode(errors="replace").decode()
                for entry in _iter_typed_paths(text.as_py())
            )
            occurrences.update(entries)
            record_counts.update(entries.keys())
        columns = [
            list(occurrences),
            list(occurrences.values()),
            list(record_counts.values()),
        ]
        yield pa.record_batch(columns, names=["entry", "occurrences", "records"])


def _iter_typed_paths(text: str) -> Iterator[str]:
    try:
        stack = [
            (
                "$",
                json.loads(
                    text,
                    object_pairs_hook=_require_unique_keys,
                    parse_int=float,
                    parse_constant=int,
                ),
            )
        ]
    except (ValueError, RecursionError):
        yield "broken$"
        return
    while stack:
        path, value = stack.pop()
        yield _PYTHON_TYPES[type(value)] + path
        if isinstance(value, dict):
            stack += (
                (path + "." + re.sub(_ESCAPED, r"\\\g<0>", key), member)
                for key, member in value.items()
            )
        elif isinstance(value, list):
            stack += ((path + "[]", element) for element in value)


def _require_unique_keys(pairs: list[tuple]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object names a key twice")
    return members
