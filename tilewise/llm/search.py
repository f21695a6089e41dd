"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Candidates are ordered so that similar ones are adjacent, then split into small blocks. Each dimension is treated as
a term, whose maximum and minimum in a block bound its contribution to any score in that block. A query scans blocks
in descending order of upper bound, scores each using the block's forward index, and stops when the next bound is
below its k-th best score.

The same pruning applies to whole shards. A query first searches its most promising (home) shard, and is then routed
only to shards whose upper bound is at least the k-th best score found there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Row

from tilewise.llm.batches import apply_sliced_udf
from tilewise.llm.shards import (
    ShardDirectory,
    as_matrix,
    shard_by_similarity,
    nearest_neighbor_order,
)
from tilewise.operators.balanced_join import balanced_join
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    parallel_tasks,
    register_pickle_by_value,
    create_small_dataframe,
)

# Approximate sizes of the candidate shard and the query batch that a task holds in memory.
SHARD_BYTES = 16 << 20
BATCH_BYTES = 4 << 20

# Number of queries processed per vectorised step.
_QUERIES_AT_ONCE = 256

# Maximum number of pivots used to cluster a shard, and number of candidates assigned to pivots per step.
_PIVOTS = 256
_GROUPED_AT_ONCE = 4096

_HIGHEST = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min
_HITS = pa.schema(
    (name, pa.int64()) for name in ("query_row", "query_id", "vec_id", "score")
)
_QUERY = ("vec_id", "vector", "position")

register_pickle_by_value(__name__)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component x of ``embedding`` to ``floor(scale * x)``.

    Vectors that are null, or contain a null or non-finite component, are dropped.
    """
    finite = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    return finite.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = 16,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products, or all if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the
    smaller id. Rows with a null id, vector or component are dropped. Duplicate rows count as separate candidates and
    separate queries. Shorter vectors are zero-padded, and scores saturate at ±(2⁶³ - 1). If either
    input is empty, so is the result.

    Neither side is broadcast: each candidate shard is cogrouped with each of its query batches in a task of bounded
    size.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and the block size must be positive")
    spark = candidates.sparkSession
    candidates, candidate_metrics = _assign_positions(candidates)
    queries, query_metrics = _assign_positions(queries)
    if not candidate_metrics.rows or not query_metrics.rows:
        return create_small_dataframe(
            spark, [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    shard_rows = math.ceil(
        candidate_metrics.rows
        / max(
            candidate_metrics.bytes / SHARD_BYTES, spark.sparkContext.defaultParallelism
        )
    )
    shards, directory = shard_by_similarity(
        candidates,
        candidate_metrics.rows,
        min(candidate_metrics.terms, query_metrics.terms),
        shard_rows,
    )
    directory = spark.sparkContext.broadcast(tuple(directory))
    batch_rows = math.ceil(query_metrics.rows * BATCH_BYTES / query_metrics.bytes)
    search = partial(_search_shards, shards, batch_rows, k, block_size, skip_own_id)

    best_span = apply_sliced_udf(
        partial(_select_candidate_spans, directory=directory), "array<bigint>", "vector"
    )
    assigned_queries = queries.withColumn("span", best_span).selectExpr(
        *_QUERY, "span[0] + pmod(position, span[1]) AS home"
    )
    assigned_queries = checkpoint(assigned_queries)
    initial_hits = checkpoint(
        search(
            assigned_queries.selectExpr(
                *_QUERY, "home AS shard", f"{-_HIGHEST}L AS floor"
            )
        )
    )

    thresholds = aggregate(
        initial_hits.groupBy("query_row"), f"IF(count(*) = {k}, min(score), NULL)"
    ).toDF("position", "floor")
    with_thresholds = assigned_queries.join(thresholds, "position", "left").selectExpr(
        *_QUERY, "home", f"coalesce(floor, {-_HIGHEST}L) AS floor"
    )
    routed = with_thresholds.mapInArrow(
        partial(_route_queries, directory=directory),
        f"{with_thresholds.schema.toDDL()}, spans array<bigint>",
    )
    spans = (
        checkpoint(routed)
        .selectExpr("*", "explode(sequence(0, size(spans), 2)) AS i")
        .filter("i < size(spans)")
    )
    visits = spans.selectExpr(
        "*", "explode(sequence(spans[i], spans[i] + spans[i + 1] - 1)) AS shard"
    )
    hits = initial_hits.union(
        search(visits.filter("shard != home").select(*_QUERY, "shard", "floor"))
    )
    rank_expr = "row_number() OVER (PARTITION BY query_row ORDER BY score DESC, vec_id)"
    return hits.selectExpr(
        "query_id", f"{rank_expr} AS rank", "vec_id", "score"
    ).filter(f"rank <= {k}")


def _search_shards(
    shards: DataFrame,
    batch_rows: int,
    k: int,
    block_size: int,
    skip_own_id: bool,
    visits: DataFrame,
) -> DataFrame:
    """Return each query's top hits in its ``shard`` that score at least ``floor``, skipping shards with no queries."""
    batch_counts = aggregate(
        visits.groupBy("shard"), f"ceil(count(*) / {batch_rows}) AS batches"
    )
    batch_counts, metrics = checkpoint_with_metrics(batch_counts)
    num_tasks = parallel_tasks(shards.sparkSession)

    def group_by_tile(vectors: DataFrame, batch_expr: str) -> GroupedData:
        batched = balanced_join(
            vectors, batch_counts, ["shard"], metrics.bytes
        ).selectExpr("*", f"{batch_expr} AS batch")
        # Tiles are few and expensive, so assign them round-robin; hash partitioning would leave some tasks idle.
        assigned = batched.selectExpr(
            "* EXCEPT (batches)", f"int((shard + batch) % {num_tasks}) AS task"
        )
        return assigned.repartitionById(num_tasks, "task").groupBy(
            "task", "shard", "batch"
        )

    return (
        group_by_tile(shards, "explode(sequence(0, batches - 1))")
        .cogroup(group_by_tile(visits, "pmod(xxhash64(position), batches)"))
        .applyInArrow(
            lambda shard, batch: _search_tile(shard, batch, k, block_size, skip_own_id),
            ", ".join(f"{name} bigint" for name in _HITS.names),
        )
    )


def _select_candidate_spans(
    slices: Iterator[pa.Array], directory: Broadcast
) -> Iterator[pa.Array]:
    for queries in slices:
        yield pa.array(
            ShardDirectory(*directory.value).likeliest(queries).tolist(),
            pa.list_(pa.int64()),
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch], directory: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Add ``spans``, the shard ranges that each query must search, as flattened (first shard, shard count) pairs."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_AT_ONCE):
            queries = batch[start : start + _QUERIES_AT_ONCE]
            thresholds = queries["floor"].to_numpy()
            # Scores below the int64 range saturate and tie at the minimum, so that threshold must not prune anything.
            thresholds = np.where(thresholds > -_HIGHEST, thresholds, -np.inf)
            spans = ShardDirectory(*directory.value).reaching(
                queries["vector"], thresholds
            )
            yield queries.append_column(
                "spans", pa.array(map(np.ravel, spans), pa.list_(pa.int64()))
            )


class BlockIndex:
    """A block-max index of one shard, storing each block's forward index and per-dimension maximum and minimum."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        slots = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        rows = _order_by_similarity(ids, vectors, block_size)[
            np.minimum(slots, len(ids) - 1)
        ]
        block_order = np.argsort(ids[rows].min(axis=1))
        slots = slots[block_order]
        rows = rows[block_order]
        self.ids = ids[rows]
        self.forward = vectors[rows]
        self.is_padding = slots >= len(ids)
        self.lowest_ids = self.ids.min(axis=1)
        self.extremes = np.hstack([self.forward.max(axis=1), self.forward.min(axis=1)])
        self.blocks_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        thresholds: np.ndarray | int = _NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores that meet its threshold, padding scores with ``_NO_SCORE``."""
        thresholds = np.broadcast_to(thresholds, len(queries))
        bounds = _to_long(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
            @ self.extremes.T
        )
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full_like(top_ids, _NO_SCORE)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            # A block that can at best tie the k-th score matters only if it has a smaller id; such blocks sort first.
            bound = bounds[active, next_blocks[active]]
            kth_score = top_scores[active, -1]
            may_win_tie = (bound == kth_score) & (
                self.lowest_ids[next_blocks[active]] < top_ids[active, -1]
            )
            active = active[
                ((bound > kth_score) | may_win_tie) & (bound >= thresholds[active])
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            ids = self.ids[blocks]
            scores = _to_long(
                (self.forward[blocks] @ queries[active, :, None])[:, :, 0]
            )
            scores[self.is_padding[blocks] | (scores < thresholds[active, None])] = (
                _NO_SCORE
            )
            if excluded_ids is not None:
                scores[ids == excluded_ids[active, None]] = _NO_SCORE
            needs_merge = scores.max(axis=1) >= top_scores[active, -1]
            rows = active[needs_merge]
            ids = np.hstack([top_ids[rows], ids[needs_merge]])
            scores = np.hstack([top_scores[rows], scores[needs_merge]])
            order = np.lexsort((ids, ~scores))[:, :k]
            top_ids[rows], top_scores[rows] = np.take_along_axis(
                ids, order, 1
            ), np.take_along_axis(scores, order, 1)
        return top_ids, top_scores


def _order_by_similarity(
    ids: np.ndarray, vectors: np.ndarray, block_size: int
) -> np.ndarray:
    """Return row indices sorted by nearest pivot, distance to it and id, so that duplicates fill whole blocks.

    The ordering only tightens the bounds; it does not affect results.
    """
    points = vectors.astype(float)
    num_pivots = min(_PIVOTS, math.ceil(len(ids) / block_size))
    pivots = nearest_neighbor_order(
        points[np.random.default_rng(0).choice(len(ids), num_pivots, replace=False)]
    )
    half_sq_norms = np.square(pivots).sum(axis=1) / 2
    batches = np.array_split(points, math.ceil(len(ids) / _GROUPED_AT_ONCE))
    nearest_pivot = np.concatenate(
        [(batch @ pivots.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )
    return np.lexsort(
        (ids, np.square(points - pivots[nearest_pivot]).sum(axis=1), nearest_pivot)
    )


def _assign_positions(vectors: DataFrame) -> tuple[DataFrame, Row]:
    """Return the valid rows with a unique ``position``, checkpointed to keep it stable, and their size metrics."""
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    indexed = valid.selectExpr("*", "monotonically_increasing_id() AS position")
    return checkpoint_with_metrics(indexed, terms="max(size(vector))")


def _search_tile(
    shard: pa.Table, batch: pa.Table, k: int, block_size: int, skip_own_id: bool
) -> pa.Table:
    if not shard.num_rows or not batch.num_rows:
        return _HITS.empty_table()
    num_dims = min(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, batch)
    )
    vectors = as_matrix(shard["vector"], num_dims)
    queries = as_matrix(batch["vector"], num_dims)
    # Floats are faster than integers, and exact as long as every sum fits in the mantissa.
    score_bound = np.abs(vectors, dtype=float).max(initial=1) * np.abs(
        queries, dtype=float
    ).sum(axis=1).max(initial=1)
    exact_dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    index = BlockIndex(
        shard["vec_id"].to_numpy(), vectors.astype(exact_dtype), block_size
    )
    query_rows, query_ids, thresholds = (
        batch[name].to_numpy() for name in ("position", "vec_id", "floor")
    )
    hits = []
    for rows in np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERIES_AT_ONCE)
    ):
        excluded_ids = query_ids[rows] if skip_own_id else None
        ids, scores = index.search(
            queries[rows].astype(exact_dtype),
            min(k, len(vectors)),
            excluded_ids,
            thresholds[rows],
        )
        is_hit = scores != _NO_SCORE
        hit_rows = rows[is_hit.nonzero()[0]]
        hits.append(
            pa.table(
                [
                    query_rows[hit_rows],
                    query_ids[hit_rows],
                    ids[is_hit],
                    scores[is_hit],
                ],
                schema=_HITS,
            )
        )
    return pa.concat_tables(hits)


def _to_long(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, -_HIGHEST, _HIGHEST) if scores.dtype == object else scores
    ).astype(np.int64)
