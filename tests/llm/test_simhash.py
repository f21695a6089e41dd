"""Tests for SimHash fingerprints, similar pairs and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    reference_component_labels,
    get_physical_plan,
    tasks_per_stage,
)
from tilewise.llm import queries
from tilewise.llm.simhash import (
    drop_near_duplicates,
    find_similar_fingerprints,
    near_duplicates,
    with_fingerprints,
)
from tilewise.runtime import parallel_tasks, create_small_dataframe


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - width + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + width]).encode(), 42).intdigest()
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width", [1, 3])
def test_edge_case_fingerprints_match_reference(spark, width):
    actual = collect_by_doc_id(
        with_fingerprints(make_docs_df(spark, EDGE_CASE_TEXTS), width), "fingerprint"
    )
    assert actual == {
        index: to_signed_int64(reference_fingerprint(text, width))
        for index, text in enumerate(EDGE_CASE_TEXTS)
    }


@pytest.mark.parametrize(
    "max_distance, segments", [(0, 32), (1, 32), (2, 32), (2, 2), (3, 16), (4, 8)]
)
def test_similar_pairs_match_brute_force_hamming_distance(
    spark, max_distance, segments
):
    rng = random.Random(1)
    centers = [0, 2**64 - 1, 0x5555555555555555, 2**63, rng.getrandbits(64)]
    # Concentrate bit flips in a few segments, including the highest, so they cancel out or accumulate in the popcounts.
    bits = [0, 1, 2, 3, 30, 31, 32, 61, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4))) for _ in range(400)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks}
    )
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    pairs_df = find_similar_fingerprints(df, max_distance, segments)
    all_pairs = (
        (a, b, ((a ^ b) % 2**64).bit_count()) for a, b in combinations(fingerprints, 2)
    )
    assert collect_multiset(pairs_df) == Counter(
        pair for pair in all_pairs if pair[2] <= max_distance
    )
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(pairs_df))


def test_finds_all_pairs_in_skewed_bucket(spark, no_broadcast, many_tasks):
    # Every segment has one set bit, so all 256 fingerprints share a bucket. Each has eight neighbors at Hamming distance 2.
    fingerprints = [
        0x5555555555555555
        ^ sum(3 << 2 * segment for segment in range(8) if n >> segment & 1)
        for n in range(256)
    ]
    pairs_df = find_similar_fingerprints(
        create_small_dataframe(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        )
    )
    assert collect_multiset(pairs_df, "distance") == {(2,): 256 * 8 // 2}


def test_corpus_components_match_reference(spark, medium_tables, each_strategy):
    ids, texts, *_ = zip(*sorted(read_table_rows(medium_tables, "documents")))
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    component_labels = reference_component_labels(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    )
    sizes = np.bincount(component_labels)
    expected = [
        (doc_id, f"{value:016x}", ids[label], sizes[label])
        for doc_id, value, label in zip(ids, fingerprints, component_labels)
    ]
    assert collect_multiset(
        queries.simhash_near_duplicates(spark, medium_tables)
    ) == Counter(expected)


def test_task_count_is_bounded_for_exact_and_near_duplicates(
    spark, no_broadcast, many_tasks
):
    # Synthetic data: exact duplicates, near duplicates with different suffixes, and unrelated texts.
    texts = (
        [prose(0)] * 100
        + [f"{prose(1, 400)} ending {n}" for n in range(100)]
        + [prose(n) for n in range(2, 50)]
    )
    with tasks_per_stage(spark) as task_counts:
        actual = collect_by_doc_id(
            near_duplicates(make_docs_df(spark, texts)), "component_id"
        )
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    assert actual == dict(
        enumerate(
            reference_component_labels(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
            )
        )
    )
    assert max(task_counts) <= 2 * parallel_tasks(spark)


def test_null_and_duplicate_ids(spark):
    docs_df = make_docs_df(
        spark,
        ["a b c", "A  b\nc", "a b c", "x", None, " ", "y"],
        [None, 5, 5, None, 9, 8, 5],
    )
    components_df = near_duplicates(with_conflicting_columns(docs_df, "fingerprint"))
    assert collect_multiset(
        components_df, "doc_id", "component_id", "component_size"
    ) == Counter(
        [
            (None, 5, 3),
            (5, 5, 3),
            (5, 5, 3),
            (None, None, 1),
            (9, 8, 2),
            (8, 8, 2),
            (5, 5, 1),
        ]
    )


def test_deduplication_keeps_one_row_per_component(spark, each_join):
    long_text = prose(1, 5000)
    rows = [
        (3, long_text),
        (2, long_text + " more"),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (None, "twice"),
    ]
    rows += (
        [(None, "nameless")] * 2
        + [(11, None), (10, "")]
        + [(100 + index, "a hot text") for index in range(500)]
    )
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts, ids), "fingerprint", "keeper"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [
            (2, long_text + " more"),
            (7, "twice"),
            (7, "other"),
            (None, "nameless"),
            (10, ""),
            (100, "a hot text"),
        ]
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
