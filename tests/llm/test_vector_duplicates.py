"""Tests for lattice hashing and near-duplicate vector clustering against a brute-force NumPy reference."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_multiset, reference_component_labels
from tilewise.llm import vector_duplicates
from tilewise.llm.lattice import ROOTS, LatticeHash, nearest_e8
from tilewise.llm.vector_duplicates import link_recall, near_duplicate_vectors
from tilewise.runtime import create_small_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    decoded = nearest_e8(points)
    assert len(ROOTS) == 240 and (np.square(ROOTS).sum(axis=1) == 2).all()
    assert (decoded.sum(axis=1) % 2 == 0).all() and np.isin(
        (decoded % 1).sum(axis=1), (0, 4)
    ).all()
    assert ((points - decoded) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize("length", [3, 64, 768])
def test_recall_at_similarity_threshold(length):
    rng = np.random.default_rng(length)
    vectors = l2_normalize(rng.normal(size=(2000, length)))
    cells, neighbor_cells = (
        LatticeHash().cells(batch, radius=0.2)
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.98, rng))
    )
    assert (cells[:, :, None] == neighbor_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.99
    if length > 3:
        assert len(np.unique(cells)) > 0.9999 * cells.size


def test_clusters_chains_and_duplicates_match_brute_force(
    spark, monkeypatch, each_join
):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(5)
    random_vectors = l2_normalize(rng.normal(size=(200, 64)))
    cluster = make_vectors_at_cosine(
        np.repeat(random_vectors[:1], 300, axis=0), 0.9905, rng
    )
    angles = np.arange(25)[:, None] * 0.15
    chain = np.pad(np.hstack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 62)])
    above_threshold = make_vectors_at_cosine(random_vectors[1:41], 0.981, rng)
    below_threshold = make_vectors_at_cosine(random_vectors[41:81], 0.979, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                cluster,
                cluster[:30],
                cluster[:5],
                3 * cluster[:9],
                chain,
                above_threshold,
                below_threshold,
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    ids = np.arange(len(vectors))
    component_ids = reference_component_labels(adjacency)
    embeddings_df = create_small_dataframe(
        spark, list(zip(ids, vectors.tolist(), labels)), SCHEMA
    )
    assert collect_multiset(
        near_duplicate_vectors(embeddings_df, within="label")
    ) == Counter(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


@pytest.mark.parametrize("scale", [1e-300, 1e300])
def test_adjacent_dense_clusters_with_outliers_match_brute_force(
    spark, monkeypatch, scale
):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(6)
    center = l2_normalize(rng.normal(size=(1, 32)))
    cluster_specs = [
        (center, 0.999, 200),
        (center, 0.995, 60),
        (center, 0.985, 40),
        (make_vectors_at_cosine(center, 0.98, rng), 0.999, 150),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                make_vectors_at_cosine(np.repeat(centroid, n, axis=0), cosine, rng)
                for centroid, cosine, n in cluster_specs
            ]
        )
    )

    adjacency = vectors @ vectors.T >= 0.98
    ids = np.arange(len(vectors))
    component_ids = reference_component_labels(adjacency)
    embeddings_df = create_small_dataframe(
        spark,
        [
            (vec_id, vector, 0)
            for vec_id, vector in enumerate((scale * vectors).tolist())
        ],
        SCHEMA,
    )
    result_df = near_duplicate_vectors(embeddings_df, index=LatticeHash(tables=20))
    assert collect_multiset(result_df) == Counter(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    block_row_counts = []
    original_compare_blocks = vector_duplicates._compare_blocks

    def compare_blocks_spy(blocks_df, threshold):
        block_row_counts.append(blocks_df.count())
        return original_compare_blocks(blocks_df, threshold)

    monkeypatch.setattr(vector_duplicates, "_compare_blocks", compare_blocks_spy)
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(7)
    cluster = make_vectors_at_cosine(
        np.repeat(l2_normalize(rng.normal(size=(1, 64))), 2000, axis=0), 0.9999, rng
    )
    embeddings_df = create_small_dataframe(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())],
        SCHEMA,
    )
    assert collect_multiset(
        near_duplicate_vectors(embeddings_df), "n_links", "component_id"
    ) == {(1999, 0): 2000}
    assert sum(block_row_counts) < 2000


def test_link_recall_detects_undersized_index(spark, monkeypatch):
    rng = np.random.default_rng(8)
    random_vectors = l2_normalize(rng.normal(size=(150, 32)))
    vectors = np.vstack(
        [
            random_vectors,
            make_vectors_at_cosine(random_vectors, 0.981, rng),
            random_vectors[:20],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    link_counts = ((vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    invalid_rows = [
        (900, None, 0),
        (903, vectors[0].tolist(), None),
        (None, [0.0] * 32, 0),
    ]
    embeddings_df = create_small_dataframe(
        spark,
        [*zip(range(len(vectors)), vectors.tolist(), labels), *invalid_rows],
        SCHEMA,
    )
    result_df = near_duplicate_vectors(
        embeddings_df, within="label", index=LatticeHash(tables=1)
    )
    found_links = (
        result_df.filter("vec_id % 3 = 0").selectExpr("sum(n_links)").first()[0]
    )
    true_links = link_counts[::3].sum()

    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 20)
    metrics = link_recall(
        with_conflicting_columns(embeddings_df, "scope", "asked"),
        result_df,
        within="label",
        every=3,
    ).first()
    assert metrics == (
        len(link_counts[::3]) + 2,
        true_links,
        found_links,
        found_links / true_links,
    )
    assert 0 < metrics.recall < 0.9


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((100 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)),
        *((vec_id, [1.0, 2.0], None) for vec_id in (200, 201)),
        *(
            (1, [1.0, 2.0], 1),
            (1, [1.0, 2.0], 1),
            (None, [1.0, 2.0], 1),
            (2, [1e300, 2e300], 1),
        ),
        *(
            (3, [1e-300, 2e-300], 1),
            (4, [1.0, 2.0, 0.0], 1),
            (5, [-1.0, -2.0], 1),
            (6, [1.0, 2.0], 2),
            (None, None, 1),
        ),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA),
        "content",
        "scope",
        "node",
        "n_links",
        "kept",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 200, 201, 4, 5, 6)
    ]
    duplicates = [(vec_id, 4, 1, vec_id == 1) for vec_id in (1, 1, None, 2, 3)]
    expected = Counter([*singletons, *duplicates, (None, 0, None, False)])
    assert (
        collect_multiset(near_duplicate_vectors(embeddings_df, within="label"))
        == expected
    )


def test_without_labels_all_rows_are_compared(spark):
    embeddings_df = create_small_dataframe(
        spark, [(1, [1.0, 0.0], None), (2, [4.0, 3.0], 7), (3, [0.0, 1.0], 7)], SCHEMA
    )
    assert set(collect_multiset(near_duplicate_vectors(embeddings_df, 0.8))) == {
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    }


def test_empty_input(spark):
    result_df = near_duplicate_vectors(create_small_dataframe(spark, [], SCHEMA))
    assert result_df.isEmpty() and link_recall(
        create_small_dataframe(spark, [], SCHEMA), result_df
    ).first() == (0, 0, 0, None)
