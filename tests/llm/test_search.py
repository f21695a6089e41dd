"""Tests for block-max top-k search against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_multiset, count_shuffled_rows
from tilewise.llm import search
from tilewise.llm.search import BlockIndex, quantize, top_k_search
from tilewise.runtime import create_small_dataframe

SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(queries: list, candidates: list, k: int) -> Counter:
    expected = Counter()
    for query_id, query in queries:
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        scores = sorted(
            (-max(min(product, 2**63 - 1), 1 - 2**63), vec_id)
            for product, vec_id in dot_products
        )
        expected.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )
    return expected


@pytest.mark.parametrize("magnitude", [1, 200, 10**6, 10**9])
def test_matches_brute_force_across_shards_and_batches(spark, monkeypatch, magnitude):
    monkeypatch.setattr(search, "SHARD_BYTES", 10_000)
    monkeypatch.setattr(search, "BATCH_BYTES", 2_000)
    rng = np.random.default_rng(magnitude)
    vectors = rng.integers(-magnitude, magnitude + 1, (400, 6))
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(400).tolist(), vectors.tolist()))
    result_df = top_k_search(
        create_small_dataframe(spark, rows[:60], SCHEMA),
        create_small_dataframe(spark, rows, SCHEMA),
        k=5,
        block_size=4,
    )
    assert collect_multiset(result_df) == reference_top_k(rows[:60], rows, 5)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [5]),
        (3, []),
        (4, [-1, -1, -1, 9]),
        (4, [-1, -1, -1, 9]),
        (-5, [2**62, 2**62]),
    ]
    df = create_small_dataframe(
        spark, [*valid_rows, (None, [1]), (6, None), (7, [1, None])], SCHEMA
    )
    df = with_conflicting_columns(df, "position", "shard", "score")
    assert collect_multiset(top_k_search(df, df, k=10)) == reference_top_k(
        valid_rows, valid_rows, 10
    )


def test_allows_self_matches_when_skip_own_id_is_false(spark):
    df = create_small_dataframe(spark, [(1, [3]), (2, [1])], SCHEMA)
    assert collect_multiset(top_k_search(df, df, k=1, skip_own_id=False)) == Counter(
        [(1, 1, 1, 9), (2, 1, 1, 3)]
    )


def test_empty_queries_or_candidates(spark):
    non_empty_df = create_small_dataframe(spark, [(1, [3])], SCHEMA)
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    assert (
        top_k_search(non_empty_df, empty_df, 3).collect()
        == top_k_search(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [],
    ]
    df = create_small_dataframe(
        spark, list(enumerate(vectors)), "vec_id bigint, embedding array<float>"
    )
    assert dict(quantize(df).collect()) == {0: [128, -1, 255], 5: []}


@pytest.mark.parametrize("shuffled", [False, True])
def test_prunes_blocks_from_other_clusters(shuffled):
    rng = np.random.default_rng(0)
    vectors = np.repeat(100 * np.eye(20), 160, axis=0) + rng.integers(-3, 4, (3200, 20))
    index = BlockIndex(
        np.arange(3200), rng.permutation(vectors) if shuffled else vectors, 16
    )
    _, scores = index.search(vectors[::160], 5, None)
    assert np.array_equal(scores, -np.sort(-vectors[::160] @ vectors.T)[:, :5])
    assert index.blocks_scored <= 20 * 10


def test_prunes_duplicates_that_lose_id_tiebreak():
    rng = np.random.default_rng(0)
    ids = rng.permutation(4800)
    vectors = rng.integers(-9, 10, (4800, 8)).astype(float)
    vectors[::3] = 50
    index = BlockIndex(ids, vectors, 16)
    top_ids, _ = index.search(np.array([vectors[0], np.zeros(8)]), 5, None)
    assert top_ids.tolist() == [sorted(ids[::3])[:5], [0, 1, 2, 3, 4]]
    assert index.blocks_scored <= 2 * 5


def test_empty_vectors_tie_at_zero(spark):
    rows = [(vec_id, []) for vec_id in range(40)]
    df = create_small_dataframe(spark, rows, SCHEMA)
    assert collect_multiset(top_k_search(df, df, k=3, block_size=2)) == reference_top_k(
        rows, rows, 3
    )


def test_shuffle_size_scales_linearly_for_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_BYTES", 40_000)
    monkeypatch.setattr(search, "BATCH_BYTES", 20_000)
    rng = np.random.default_rng(0)
    shuffled_rows_per_vector = []
    for n_clusters in (20, 80):
        centers = np.repeat(rng.choice([-60, 60], (n_clusters, 32)), 100, axis=0)
        vectors = rng.permutation(centers + rng.integers(-3, 4, centers.shape))
        df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
        result_df = top_k_search(
            df.filter("vec_id % 10 = 0"), df, k=3, skip_own_id=False
        )
        expected = np.argsort(-vectors[::10] @ vectors.T, axis=1, kind="stable")[:, :3]
        assert [
            row.vec_id for row in sorted(result_df.collect())
        ] == expected.ravel().tolist()
        shuffled_rows_per_vector.append(count_shuffled_rows(result_df) / len(vectors))
    # The first step shuffles each row once. Replicating every query to every shard would add 3 and 12 rows per vector.
    assert max(shuffled_rows_per_vector) < 1.5
