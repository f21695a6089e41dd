"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.operators.balanced_join import left_join_lookup
from tilewise.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# Approximate number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``(node, component)`` for each node in the edges ``(a, b)``; ``component`` is a representative node id.

    Each task contracts the edges in its partition. Nodes shared between tasks link their local components,
    and those links form the graph for the next pass. With randomly chosen representatives, the node count
    shrinks by a constant factor per pass (Łącki, Mirrokni and Włodarczyk, 2018), and much faster when
    neighbours are in the same partition. Every pass is checkpointed.
    """
    local_components = edges.selectExpr(
        "CAST(a AS BIGINT)", "CAST(b AS BIGINT)"
    ).mapInArrow(
        partial(_contract_chunks, seed=depth, chunk_edges=EDGES_PER_CHUNK),
        "node bigint, piece bigint",
    )
    # Chunking depends on edge order, so a retried task could assign different labels.
    # Checkpoint first to avoid mixing the output of different task attempts.
    local_components = checkpoint(local_components)
    # A node has at most one row per chunk, so this window stays small even for high-degree nodes.
    labelled, metrics = checkpoint_with_metrics(
        local_components.selectExpr(
            "*",
            "first(piece) OVER (PARTITION BY node ORDER BY piece) AS component",
            "row_number() OVER (PARTITION BY node ORDER BY piece) = 1 AS is_first",
        ),
        links="count_if(piece != component)",
    )
    labels = labelled.filter("is_first").select("node", "component")
    if not metrics.links:
        return labels
    links = (
        labelled.filter("piece != component")
        .selectExpr("component AS a", "piece AS b")
        .distinct()
    )
    merged = connected_components(
        links.repartitionByRange(math.ceil(metrics.links / EDGES_PER_CHUNK), "a", "b"),
        depth + 1,
    )
    mapping = merged.selectExpr("node AS component", "component AS merged")
    return left_join_lookup(labels, mapping, ["component"]).selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], seed: int, chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= chunk_edges:
            yield _contract(chunk, seed)
            chunk, num_edges = [], 0
    if num_edges:
        yield _contract(chunk, seed)


def _contract(edges: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    """Use union-find to label each node with its local component's root: the first node in a seeded random order."""
    ids = np.concatenate(
        [batch.column(i).to_numpy() for i in (0, 1) for batch in edges]
    )
    odd_multiplier = np.uint64(int(np.random.default_rng(seed).integers(2**63)) * 2 + 1)
    _, first_idx, endpoints = np.unique(
        ids.view(np.uint64) * odd_multiplier, return_index=True, return_inverse=True
    )
    nodes = ids[first_idx]
    parent = np.arange(len(first_idx))
    a, b = np.split(endpoints, 2)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.record_batch({"node": nodes, "piece": nodes[parent]})
