"""Tests for Merkle manifests against a pure-Python reference tree built level by level."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import batched, cycle, groupby

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, with_conflicting_columns
from tests.support import collect_multiset, get_physical_plan
from tilewise.llm import merkle
from tilewise.llm.tables import SCHEMAS
from tilewise.runtime import create_small_dataframe

EDGE_CASE_ROWS = (
    [
        (doc_id, text, lang, source, n_chars)
        for doc_id, text, lang, source, n_chars in zip(
            [None, None, 5, 5, 5, -3, 2**40, *range(10, 70)],
            cycle(EDGE_CASE_TEXTS),
            cycle(["en", "en", None, "en", "", "é", "en", "\U00010348", "￿"]),
            cycle([None, "-", "web"]),
            cycle([None, -1, 7, 0]),
        )
    ]
    + [(7, "twice", "de", "web", 5)] * 2
    + [(8, "alone", "zz", None, None)]
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's inclusion proof, as (left, right) sibling hashes per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            group, position = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group][:position]),
                    "".join(groups[group][position + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 2) -> list[tuple]:
    """Return ``(row, leaf, subroot, root, proof)`` for each row of the documents table."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            reference_leaf_digest(*row),
        )

    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(sorted(rows, key=sort_key), key=lambda row: row[2])
    ]
    trees = [
        reference_merkle_tree(
            [reference_leaf_digest(*row) for row in shard_rows], arity
        )
        for shard_rows in shards
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, reference_leaf_digest(*row), subroot, root, (*proof, *subroot_proof))
        for shard_rows, (subroot, proofs), subroot_proof in zip(
            shards, trees, subroot_proofs
        )
        for row, proof in zip(shard_rows, proofs)
    ]


def assert_manifest_matches_reference(manifest_df, rows, arity=2):
    actual = Counter(
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            tuple((left.hex(), right.hex()) for left, right in row.proof),
        )
        for row in manifest_df.collect()
    )
    assert actual == Counter(
        (row[0], *rest) for row, *rest in reference_manifest(rows, arity)
    )


def documents(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["documents"])


def test_saved_manifest_verifies_only_unchanged_rows(spark, small_tables, tmp_path):
    rows = read_table_rows(small_tables, "documents")
    manifest_df = merkle.build_manifest(documents(spark, rows))
    assert "Python" not in get_physical_plan(manifest_df)
    manifest_df.write.parquet(f"{tmp_path}/manifest")
    saved_df = spark.read.parquet(f"{tmp_path}/manifest")
    assert_manifest_matches_reference(saved_df, rows)

    modified_rows = [
        (*rows[field][:field], None, *rows[field][field + 1 :]) for field in range(1, 5)
    ]
    result_df = merkle.verify_documents(
        documents(spark, [*modified_rows, (-1, *rows[0][1:]), *rows[50:70]]), saved_df
    )
    expected = (
        {row[0]: False for row in modified_rows}
        | {-1: False}
        | {row[0]: True for row in rows[50:70]}
    )
    assert collect_multiset(result_df, "doc_id", "verified") == Counter(
        expected.items()
    )


@pytest.mark.parametrize("arity, strategy", [(2, "no_broadcast"), (3, "many_tasks")])
def test_edge_case_rows_in_multi_block_trees(
    spark, monkeypatch, request, arity, strategy
):
    request.getfixturevalue(strategy)
    monkeypatch.setattr(merkle, "BLOCK_NODES", 9)
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "tree", "leaf", "copy", "rank", "proof"
    )
    verified_df = merkle.verify_documents(
        docs_df, merkle.build_manifest(docs_df, arity=arity)
    ).filter("verified")
    assert_manifest_matches_reference(verified_df, EDGE_CASE_ROWS, arity)


def test_audit_and_diff_detect_row_changes_and_forged_manifests(spark):
    last_row = EDGE_CASE_ROWS[-1]
    rows = [
        *EDGE_CASE_ROWS[:-2],
        (*last_row[:1], "edited", *last_row[2:]),
        (9, "new", "de", None, 3),
    ]
    old_manifest_df, new_manifest_df = (
        merkle.build_manifest(documents(spark, release)).cache()
        for release in (EDGE_CASE_ROWS, rows)
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "status", "claimed")
    root = reference_manifest(EDGE_CASE_ROWS)[0][3]

    expected = [
        *((row[0], "intact") for row in EDGE_CASE_ROWS[:-2]),
        (7, "missing"),
        (8, "altered"),
        (9, "unlisted"),
    ]
    assert collect_multiset(
        merkle.audit_corpus(docs_df, old_manifest_df, root.upper()), "doc_id", "status"
    ) == Counter(expected)
    assert collect_multiset(
        merkle.audit_corpus(docs_df, new_manifest_df, root), "status"
    ) == {("altered",): len(rows)}
    assert collect_multiset(
        merkle.audit_corpus(documents(spark, []), old_manifest_df, root), "status"
    ) == {("missing",): len(EDGE_CASE_ROWS)}

    assert sorted(
        merkle.diff_manifests(old_manifest_df, new_manifest_df).collect()
    ) == [(7, 1, 0), (8, 1, 1), (9, 0, 1)]
    assert merkle.diff_manifests(old_manifest_df, old_manifest_df).isEmpty()
    all_added = Counter(
        (doc_id, 0, count) for doc_id, count in Counter(row[0] for row in rows).items()
    )
    assert (
        collect_multiset(
            merkle.diff_manifests(old_manifest_df.limit(0), new_manifest_df)
        )
        == all_added
    )


def test_single_row_root_equals_leaf_digest(spark):
    (entry,) = merkle.build_manifest(documents(spark, EDGE_CASE_ROWS[-1:])).collect()
    assert (
        entry.leaf
        == entry.subroot
        == entry.root
        == digest("1:8", "-", "2:zz", "-", "5:alone")
    )
    assert entry.proof == []


def test_empty_input(spark):
    manifest_df = merkle.build_manifest(documents(spark, []))
    assert merkle.verify_documents(documents(spark, []), manifest_df).isEmpty()
    assert collect_multiset(
        merkle.verify_documents(documents(spark, EDGE_CASE_ROWS[-1:]), manifest_df),
        "root",
        "verified",
    ) == {(None, False): 1}
