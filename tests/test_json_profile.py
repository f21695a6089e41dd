"""Test JSON profiling against a pure Python traversal. Inputs are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import collect_multiset, get_physical_plan
from tilewise.operators.json_profile import json_profile
from tilewise.plans.loads import event_props_profile
from tilewise.runtime import create_small_dataframe

COMMON_INPUTS = [
    *(
        None,
        None,
        "",
        " ",
        "null",
        " true\n",
        "-0",
        "1e999",
        "1.5E-3",
        "9" * 50,
        '"12"',
        '""',
        "[]",
        "{}",
        "[[],[[]]]",
    ),
    *(
        '{"a":1,"A":"1"," a":null,"":[1,2,"x",null,{"a":true},{"A":2}]}',
        r'{"a.b":{"c[]":{"d\\":{"$":0}}},"a":{"b":1}}',
    ),
    *(
        r'{"\u00e9":1,"e\u0301":2,"\ud83d\ude95":3,"\n":4}',
        r'"{\"a\": [1]}"',
        '["[1]", "{}"]',
    ),
    *(
        '{"a":1,"a":2}',
        r'{"a":1,"\u0061":2}',
        '[{"b":{"a":1,"a":1}}]',
        "{} x",
        "{}{}",
        "1 2",
        "1,2",
        "1]",
        "1}",
        "[1",
    ),
    *(
        '1,"b":2',
        "[1,]",
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        "NaN",
        "-Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "True",
        "nul",
    ),
    *(
        '"tab\there"',
        r'"\x41"',
        "\ufeff1",
        "\x0c1",
        "1\xa0",
        "1 // note",
        "/**/1",
        '"open',
        "1\x00",
        "١",
    ),
]
EDGE_CASE_INPUTS = [
    *(
        "[" * 7 + "1" + "]" * 7,
        '{"a.":' * 1200 + "[1,2]" + "}" * 1200,
        "1" * 5000,
        '{"%s":1}' % ("k" * 60_000),
    ),
    *("x" * 2000, '{"a":1,"a":"%s"}' % ("x" * 2000), "[NaN" + " " * 2000 + "]"),
]


def reference_profile(json_strings: list[str | None]) -> Counter:
    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    def extract_path_types(text):
        try:
            nodes = [
                (
                    "$",
                    json.loads(
                        text,
                        object_pairs_hook=require_unique_keys,
                        parse_constant=reject,
                        parse_int=len,
                    ),
                )
            ]
        except (ValueError, TypeError):
            return [("$", "missing" if text is None else "broken")]
        for path, value in nodes:
            if isinstance(value, list):
                nodes.extend((f"{path}[]", element) for element in value)
            for key in value if isinstance(value, dict) else ():
                nodes.append(
                    (
                        f"{path}." + "".join("\\" * (c in ".[\\") + c for c in key),
                        value[key],
                    )
                )
        json_types = {
            "dict": "object",
            "list": "array",
            "str": "string",
            "bool": "boolean",
            "NoneType": "null",
        }
        return [
            (path, json_types.get(type(value).__name__, "number"))
            for path, value in nodes
        ]

    entries_by_record = [extract_path_types(text) for text in json_strings]
    record_counts = Counter(
        entry for record in entries_by_record for entry in set(record)
    )
    occurrences = Counter(entry for record in entries_by_record for entry in record)
    return Counter(
        (*entry, count, record_counts[entry]) for entry, count in occurrences.items()
    )


def random_json_value(rng: random.Random, depth: int):
    children = [
        random_json_value(rng, depth - 1)
        for _ in range(rng.randint(0, 3) if depth else 0)
    ]
    return rng.choice(
        [
            None,
            True,
            1.5,
            "x",
            children,
            children,
            dict(zip(rng.sample("abc.[", 3), children)),
        ]
    )


@pytest.mark.parametrize("more", [[], EDGE_CASE_INPUTS], ids=["usual", "deep_and_long"])
def test_json_profile_matches_python_reference(spark, more):
    rng = random.Random(0)
    json_strings = [
        *COMMON_INPUTS,
        *more,
        *more,
        *(json.dumps(random_json_value(rng, 5)) for _ in range(300)),
    ]
    profile_df = json_profile(
        create_small_dataframe(spark, list(zip(json_strings)), "props string"), "props"
    )
    assert collect_multiset(profile_df) == reference_profile(json_strings)
    assert ("Arrow" in get_physical_plan(profile_df)) == bool(more)


def test_event_props_profile_matches_python_reference(spark, odd_tables):
    json_strings = pq.read_table(f"{odd_tables}/events.parquet")["props"].to_pylist()
    assert collect_multiset(
        event_props_profile(spark, odd_tables)
    ) == reference_profile(json_strings)
