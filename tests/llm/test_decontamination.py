"""Test containment search against a brute-force comparison of every document with every benchmark item."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
import regex

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_docs_df,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, get_physical_plan
from tilewise.llm.decontamination import decontaminate, find_contamination
from tilewise.llm.tables import SCHEMAS
from tilewise.runtime import create_small_dataframe


def shingles(text: str | None, width: int) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), SCHEMAS["benchmark"]),
        "item",
        "doc_id",
    )


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (3, "0.5"), (5, "1")])
def test_partial_contamination_matches_brute_force(spark, width, threshold):
    rng = random.Random(width)
    items = [
        f"Which of these is true of {prose(size, size)}"
        for size in (1, 3, 4, 8, 9, 14, 15, 30, 62, 63, 200)
    ]
    texts = []
    for seed in range(400):
        words = rng.choice(items).split()
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
        excerpt = words[rng.randint(0, len(words) // 5) :][
            : rng.randint(len(words) * 3 // 4, len(words))
        ]
        texts.append(
            f"{prose(1000 + seed, 30)} {' '.join(excerpt)} {prose(2000 + seed, 30)}"
        )
    expected = Counter(
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(shingles(text, width) for text in texts)
        for item_id, item_shingles in enumerate(shingles(item, width) for item in items)
        if len(item_shingles & doc_shingles) >= Fraction(threshold) * len(item_shingles)
    )
    matches_df = find_contamination(
        make_docs_df(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        width,
        float(threshold),
    )
    assert (
        expected
        and collect_multiset(
            matches_df, "doc_id", "item_id", "item_shingles", "shared_shingles"
        )
        == expected
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(matches_df)
    )


def test_threshold_is_inclusive_and_duplicate_shingles_count_once(spark):
    item = "a b c d e f g h i"
    docs = make_docs_df(
        spark,
        [
            "a b c d e f g h",
            "a b c d e f g " * 5,
            f"{prose(1, 50_000)} A, B; C-d\ne (f) g h i!",
        ],
    )
    matches_df = find_contamination(docs, make_benchmark_df(spark, [(7, item)]))
    assert collect_multiset(matches_df, "doc_id", "containment") == Counter(
        [(0, 0.8), (2, 1.0)]
    )


def test_handles_edge_case_rows(spark, each_join):
    item = prose(5, 20)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (9, item),
            (3, item.upper()),
            (None, "two WORDS"),
            (4, None),
            (5, ""),
            (6, "?!"),
        ],
    )
    contaminated = [
        (None, item),
        (0, f"so {item}"),
        (50, item),
        (50, item),
        *((100 + n, item) for n in range(200)),
    ]
    clean = [
        (None, "harmless"),
        (60, "two other words"),
        *((n, text) for n, text in enumerate(EDGE_CASE_TEXTS) if n != 5),
    ]
    ids, texts = zip(*contaminated, (5, "Two words"), *clean)
    docs = with_conflicting_columns(make_docs_df(spark, texts, ids), "item", "start")
    assert collect_multiset(
        find_contamination(docs, benchmark_df), "doc_id", "item_id", "item_copies"
    ) == Counter([(5, None, 1), *((id_, 3, 2) for id_ in dict(contaminated))])
    clean_df = decontaminate(docs, benchmark_df)
    assert (
        collect_multiset(clean_df, "doc_id", "text") == Counter(clean)
        and clean_df.dtypes == docs.dtypes
    )
    assert_conflicting_columns_preserved(clean_df)


def test_empty_benchmark_keeps_all_documents(spark):
    docs = make_docs_df(spark, ["a b c d e f", None])
    assert collect_multiset(
        decontaminate(docs, make_benchmark_df(spark, []))
    ) == collect_multiset(docs)


def test_finds_items_shorter_than_shingle_width_in_long_documents(spark):
    items = [
        "Zebra?",
        "white whale",
        "call me Ishmael",
        "Who wrote Moby Dick",
        "it was a dark and stormy night",
    ]
    texts = [
        f"{prose(seed, 3000)} {item.lower()} {prose(9, 50)}"
        for seed, item in enumerate(items)
    ]
    texts += [
        "zebra",
        "zebras, a white big whale, call me; who wrote Dick Moby",
        "call me",
    ]
    matches_df = find_contamination(
        make_docs_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    )
    assert collect_multiset(matches_df, "doc_id", "item_id", "containment") == Counter(
        [*((n, n, 1.0) for n in range(5)), (5, 0, 1.0)]
    )
