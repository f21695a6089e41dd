"""Build and verify a Merkle manifest of a corpus: one root digest and an inclusion proof for each document.

Each shard, such as a language, has a tree over its documents ordered by ID. The shard roots (subroots) are the leaves
of a top-level tree. All digests are SHA-256, and each parent hashes the concatenated hex digests of its children.

Proofs are assembled by pointer jumping (Wyllie, 1979). Each node starts with a pointer to its parent and a proof
segment containing its siblings. Each self-join appends the target node's segment and doubles the jump distance. A tree
with a trillion leaves takes six joins, and no task holds more than one block at a time.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from tilewise.operators.balanced_join import left_join_lookup, balanced_join
from tilewise.operators.ordering import with_running_aggregates
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Maximum number of adjacent nodes shuffled into one block. All levels of a block's subtree are hashed in one pass.
BLOCK_NODES = 1024


def build_manifest(
    docs: DataFrame,
    shard: str = "lang",
    fields: tuple[str, ...] = DOCUMENT_FIELDS,
    arity: int = 2,
) -> DataFrame:
    """Build a manifest with ``(doc_id, copy, shard, position, leaf, subroot, root, proof)`` for each input row.

    ``leaf`` is the :func:`leaf_digest` of ``fields``; other columns are ignored. Each level is hashed in groups of
    ``arity`` nodes (the last group may be smaller) until one node remains. ``proof`` has one step per level from
    leaf to root, containing the binary digests of the siblings ``before`` and ``after`` the node on that path.

    Null shards and IDs sort first, and ties on ID are broken by leaf digest. Rows with duplicate IDs get separate
    leaves, numbered from 0 by ``copy``. Text is never truncated. A single row is its own root and has an empty
    proof. Empty input produces an empty manifest.
    """
    if not 2 <= arity <= BLOCK_NODES:
        raise ValueError(f"a node must have 2 to {BLOCK_NODES} children")
    entries_df = _with_copy_index(
        docs.selectExpr(
            "doc_id", f"struct(`{shard}` AS shard) AS tree", _leaf_expr(fields)
        )
    )
    leaves_df = with_running_aggregates(
        entries_df, ["tree"], ["doc_id", "leaf", "copy"], rank=("sum", "1")
    ).selectExpr(
        "tree",
        "rank - 1 AS position",
        f"{_hex('leaf')} AS digest",
        "struct(doc_id, copy, leaf) AS entry",
    )
    doc_proofs_df, subroots_df = _build_proofs(leaves_df, arity)
    shard_leaves_df = with_running_aggregates(
        subroots_df, [], ["tree"], rank=("sum", "1")
    ).selectExpr(
        "0 AS tree",
        "rank - 1 AS position",
        "digest",
        "struct(tree, digest AS subroot) AS entry",
    )
    shard_proofs_df, root_df = _build_proofs(shard_leaves_df, arity)
    shard_lookup_df = shard_proofs_df.select(
        "entry.*",
        col("segment").alias("top"),
        root_df.select("digest").scalar().alias("root"),
    )
    return left_join_lookup(doc_proofs_df, shard_lookup_df, ["tree"]).selectExpr(
        "entry.doc_id",
        "entry.copy",
        "tree.shard",
        "position",
        f"{_hex('entry.leaf')} AS leaf",
        "subroot",
        "root",
        "concat(segment, top) AS proof",
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS
) -> DataFrame:
    """Return each row's manifest entry with ``folded_root`` and ``verified`` (whether it equals ``root``).

    ``folded_root`` is recomputed from the row's current contents and its proof, so any subset of a corpus can be
    verified independently. Callers should compare ``root`` with a trusted copy. Rows with duplicate or null IDs are
    matched to that ID's entries in leaf digest order. Unmatched rows have null manifest columns and fail
    verification. Other columns are ignored, and empty input returns no rows.
    """
    proof_roots_df = _compute_proof_roots(docs, manifest, fields, "left")
    return proof_roots_df.selectExpr(
        "* EXCEPT (claimed)", "coalesce(folded_root = root, false) AS verified"
    )


def audit_corpus(
    docs: DataFrame,
    manifest: DataFrame,
    trusted_root: str,
    fields: tuple[str, ...] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Audit a full corpus, returning ``(doc_id, copy, shard, status)`` for each row and unmatched manifest entry.

    A row is ``intact`` if its proof yields ``trusted_root`` and ``altered`` otherwise, so a manifest forged along with
    the rows validates none of them. A row without an entry is ``unlisted``, and an entry without a row is ``missing``.
    Deleting both a row and its entry can only be detected by rebuilding the manifest and comparing roots.
    Rows are matched to entries as in :func:`verify_documents`. If both inputs are empty, the result is empty.
    """
    status = (
        when(isnull("claimed"), "missing")
        .when(isnull("leaf"), "unlisted")
        .when(col("folded_root") == trusted_root.lower(), "intact")
        .otherwise("altered")
    )
    return _compute_proof_roots(docs, manifest, fields, "full").select(
        "doc_id", "copy", "shard", status.alias("status")
    )


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(doc_id, removed, added)``, counting the rows removed and added per ID between two manifests.

    An edited document counts as one removal and one addition. Unchanged IDs are omitted, and null IDs form one group.
    No document text is read, and shards with an unchanged subroot are skipped. Either manifest may be empty.
    """
    columns = ("doc_id", "leaf", "subroot")
    deltas_df = old.selectExpr(*columns, "-1 AS change").union(
        new.selectExpr(*columns, "1")
    )
    changed_shards_df = aggregate(
        deltas_df.groupBy("subroot"), "sum(change) AS change"
    ).filter("change != 0")
    changed_shards_df, metrics = checkpoint_with_metrics(
        changed_shards_df.select("subroot")
    )
    candidates_df = balanced_join(
        deltas_df, changed_shards_df, ["subroot"], metrics.bytes
    )
    net_changes_df = aggregate(
        candidates_df.groupBy("doc_id", "leaf"), "sum(change) AS change"
    ).filter("change != 0")
    return aggregate(
        net_changes_df.groupBy("doc_id"),
        "sum(greatest(-change, 0)) AS removed",
        "sum(greatest(change, 0)) AS added",
    )


def leaf_digest(fields: tuple[str, ...] = DOCUMENT_FIELDS) -> str:
    """Return SQL that hashes a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = (f"string(`{name}`)" for name in fields)
    encoded_fields = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def proof_digest(proof: str = "proof") -> str:
    """Return SQL that hashes all sibling digests in a proof, level by level and from left to right."""
    return f"sha2(array_join(transform({proof}, step -> {_hex('concat(step.before, step.after)')}), ''), 256)"


def _leaf_expr(fields: tuple[str, ...]) -> str:
    return f"unhex({leaf_digest(fields)}) AS leaf"


def _hex(binary_expr: str) -> str:
    return f"lower(hex({binary_expr}))"


def _compute_proof_roots(
    docs: DataFrame, manifest: DataFrame, fields: tuple[str, ...], how: str
) -> DataFrame:
    """Join rows to their manifest entries and recompute each root from the row's ``claimed`` leaf and its proof."""
    claimed_leaves_df = _with_copy_index(
        docs.selectExpr("doc_id", _leaf_expr(fields))
    ).selectExpr("struct(doc_id, copy) AS place", f"{_hex('leaf')} AS claimed")
    entries_df = manifest.selectExpr(
        "struct(doc_id, copy) AS place",
        *"shard position leaf subroot root proof".split(),
    )
    parent_digest = (
        f"sha2(concat({_hex('step.before')}, node, {_hex('step.after')}), 256)"
    )
    return claimed_leaves_df.join(entries_df.hint("merge"), "place", how).selectExpr(
        "place.*",
        "* EXCEPT (place)",
        f"aggregate(proof, claimed, (node, step) -> {parent_digest}) AS folded_root",
    )


def _with_copy_index(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based row number per ID ordered by leaf. Skip the sort in the common case of unique IDs."""
    rows = checkpoint(rows)
    if rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows.selectExpr("*", "0L AS copy")
    ranked_df = with_running_aggregates(rows, ["doc_id"], ["leaf"], rank=("sum", "1"))
    return ranked_df.selectExpr("* EXCEPT (rank)", "rank - 1 AS copy")


def _build_proofs(leaves_df: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Return the full proof ``segment`` of each ``(tree, position, digest, entry)`` leaf and ``(tree, digest)`` roots."""
    layers, roots_df, height = _build_trees(leaves_df, arity)
    proofs_df = _nodes(layers[0], arity, "slice(levels, 1, 1)")
    internal_df = reduce(
        DataFrame.union,
        (
            _nodes(layer_df, arity, "slice(levels, 1, size(levels) - 1)")
            for layer_df in layers
        ),
    )
    internal_df = internal_df.filter("level > 0").drop("entry")
    stride = 1
    while stride < height:
        # Only extend segments at levels that the leaves will join to, so the set of internal nodes shrinks quickly.
        ancestors_df = internal_df.filter(f"level % {2 * stride} = {stride}")
        proofs_df = _append_ancestor_segments(proofs_df, ancestors_df, stride, arity)
        if 2 * stride < height:
            internal_df = checkpoint(
                _append_ancestor_segments(
                    internal_df.filter(f"level % {2 * stride} = 0"),
                    ancestors_df,
                    stride,
                    arity,
                )
            )
        stride *= 2
    return proofs_df, roots_df


def _build_trees(
    nodes_df: DataFrame, arity: int
) -> tuple[list[DataFrame], DataFrame, int]:
    """Build the trees bottom-up and return their layers of blocks, their roots and the maximum height.

    A block's ``levels`` column holds the digests at each level of its subtree, from its input nodes to its root.
    """
    levels_per_block = int(math.log2(BLOCK_NODES) / math.log2(arity))
    group_starts = f"sequence(1, size(element_at(levels, -1)), {arity})"
    parent_digests = f"transform({group_starts}, start -> sha2(array_join(slice(element_at(levels, -1), start, {arity}), ''), 256))"
    extended_levels = f"IF(is_only AND size(element_at(levels, -1)) = 1, levels, concat(levels, array({parent_digests})))"
    initial_levels = "CAST(array(members.digest) AS array<array<string>>)"
    layers = []
    while True:
        blocks_df = checkpoint(
            aggregate(
                nodes_df.groupBy(
                    "tree", expr(f"position DIV {arity**levels_per_block} AS block")
                ),
                "sort_array(collect_list(struct(position, digest, entry))) AS members",
            )
        )
        multi_block_df, multi_block_metrics = checkpoint_with_metrics(
            blocks_df.filter("block = 1").selectExpr("tree", "true AS is_wide")
        )
        flagged_df = balanced_join(
            blocks_df, multi_block_df, ["tree"], multi_block_metrics.bytes, how="left"
        )
        layer_df, layer_metrics = checkpoint_with_metrics(
            flagged_df.selectExpr("*", "is_wide IS NULL AS is_only").selectExpr(
                "tree",
                "is_only",
                f"{len(layers) * levels_per_block} AS base",
                f"block * {arity**levels_per_block} AS start",
                "members.entry AS entries",
                f"aggregate(sequence(1, {levels_per_block}), {initial_levels}, (levels, step) -> {extended_levels}) AS levels",
            ),
            height="coalesce(max(base + size(levels) - 1), 0)",
        )
        layers.append(layer_df)
        if not multi_block_metrics.rows:
            root_blocks_df = reduce(DataFrame.union, layers).filter("is_only")
            return (
                layers,
                root_blocks_df.selectExpr(
                    "tree", "element_at(levels, -1)[0] AS digest"
                ),
                layer_metrics.height,
            )
        nodes_df = layer_df.filter("NOT is_only").selectExpr(
            "tree",
            f"start DIV {arity**levels_per_block} AS position",
            f"levels[{levels_per_block}][0] AS digest",
            "get(entries, -1) AS entry",
        )


def _nodes(blocks_df: DataFrame, arity: int, levels: str) -> DataFrame:
    """Explode ``levels`` into ``(tree, level, position, entry, segment)``, with one proof step per non-root node."""
    exploded_df = blocks_df.selectExpr(
        "* EXCEPT (levels)", f"posexplode({levels}) AS (rise, digests)"
    ).selectExpr("*", "explode(sequence(0, size(digests) - 1)) AS index")
    child_index = f"(index % {arity})"
    left_siblings, right_siblings = (
        f"unhex(array_join(slice(digests, {start}, {count}), ''))"
        for start, count in (
            (f"index - {child_index} + 1", child_index),
            ("index + 2", f"{arity - 1} - {child_index}"),
        )
    )
    return exploded_df.selectExpr(
        "tree",
        "base + rise AS level",
        f"start DIV bigint(rint(pow({arity}, rise))) + index AS position",
        "entries[index] AS entry",
        f"IF(is_only AND size(digests) = 1, array(), array(struct({left_siblings} AS before, {right_siblings} AS after))) AS segment",
    )


def _append_ancestor_segments(
    nodes_df: DataFrame, ancestors_df: DataFrame, stride: int, arity: int
) -> DataFrame:
    """Extend each node's proof segment with that of its ancestor ``stride`` levels up, if one exists."""
    join_keys = ["tree", "ancestor_level", "ancestor"]
    keyed_df = nodes_df.selectExpr(
        "*",
        f"level + {stride} AS ancestor_level",
        f"position DIV {arity**stride} AS ancestor",
    )
    lookup_df = ancestors_df.select("tree", "level", "position", "segment").toDF(
        *join_keys, "further"
    )
    if arity**stride <= BLOCK_NODES:
        joined_df = keyed_df.join(lookup_df.hint("merge"), join_keys, "left")
    else:
        joined_df = left_join_lookup(keyed_df, lookup_df, join_keys)
    return joined_df.withColumn(
        "segment", expr("concat(segment, coalesce(further, array()))")
    ).select(*nodes_df.columns)
