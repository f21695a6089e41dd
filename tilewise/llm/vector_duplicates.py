"""Find near-duplicate embeddings: generate candidates by E8 lattice hashing, then verify by exact cosine similarity.

Only cell hashes and row ids are shuffled to find the cells that several vectors share. Similar vectors share many
cells, so cells with the same first member are merged into one candidate *bucket* (the ``meeting`` column). Each vector
is then shuffled to a few buckets, or to none if it shares no cell. An oversized bucket is split into tiles of bounded
size. Each tile is one matrix product and returns a row per vector, so candidate pairs are never materialised as rows.

The vectors within half the threshold angle of an oversized bucket's mean direction form its *core*. By the triangle
inequality any two of them are linked, so they are counted without being compared. A tight cluster of near-duplicates
therefore takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tilewise.functions.geometry import double
from tilewise.llm.batches import apply_sliced_udf
from tilewise.llm.lattice import LatticeHash
from tilewise.operators.balanced_join import left_join_lookup, balanced_join
from tilewise.operators.components import connected_components
from tilewise.runtime import (
    repartition_across_cores,
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# Approximate number of vectors per block. Each tile compares two blocks.
BLOCK_VECTORS = 1024

# Number of vector components hashed per slice.
_SLICE_COMPONENTS = 1 << 18

# Pairs within a core exceed the threshold by this margin, which is far larger than any rounding error.
_CORE_MARGIN = 1e-9

_TILE = ("scope", "meeting", "low_block", "high_block")
_EACH_MEETING = "posexplode(meetings) AS (place, meeting)"

register_pickle_by_value(__name__)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    index: LatticeHash = LatticeHash(),
) -> DataFrame:
    """Group near-duplicates, returning ``(vec_id, n_links, component_id, kept)`` per ``(vec_id, embedding)`` row.

    Two rows are linked if ``index`` makes them a candidate pair and their double-precision cosine similarity is at
    least ``threshold``. They must have the same dimension and, if ``within`` names a column, the same value in it.
    Each connected component is identified by its smallest id, and the row with that id is marked as ``kept``.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or has a null in
    ``within``. Identical vectors are always linked and are deduplicated before the search, so they add no search cost.
    Duplicate rows count as identical vectors and are all returned. A row with a null id is linked like any other but
    is never marked as ``kept``. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = _with_scope_and_hash(embeddings, f"`{within}`" if within else "0")
    deduplicated = aggregate(
        rows.filter("content IS NOT NULL").groupBy("content", "scope", "embedding"),
        "min(vec_id) AS lowest",
        "count(*) AS copies",
    )
    vectors = checkpoint(
        repartition_across_cores(deduplicated, "content").selectExpr(
            "*", "monotonically_increasing_id() AS node"
        )
    )
    buckets = _assign_buckets(vectors, index, radius=math.sqrt(2 - 2 * threshold))
    verified = checkpoint(
        _verify_candidates(vectors.join(buckets.hint("merge"), "node"), threshold)
    )

    link_counts = aggregate(verified.groupBy("node"), "sum(links) AS links")
    components = connected_components(
        verified.filter("node != leader").selectExpr("node AS a", "leader AS b")
    )
    members = checkpoint(
        vectors.join(link_counts.join(components, "node").hint("merge"), "node", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "content",
            "lowest",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    component_ids = aggregate(members.groupBy("component"), "min(lowest) AS name")
    component_lookup = left_join_lookup(members, component_ids, ["component"]).select(
        "content", "n_links", "name"
    )
    return left_join_lookup(
        rows.select("vec_id", "content"), component_lookup, ["content"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(name, vec_id), false) AS kept",
    )


def link_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    every: int = 100,
) -> DataFrame:
    """Estimate the recall of :func:`near_duplicate_vectors` as one ``(queries, true_links, found_links, recall)`` row.

    Use this to check whether the index suits the data. Rows whose id is divisible by ``every`` are compared with all
    others by brute force, in tiles of bounded size, so the cost is quadratic unless ``every`` grows with the table.
    Invalid and duplicate rows are handled as in :func:`near_duplicate_vectors`. ``recall`` is null if the queries have
    no true links.
    """
    is_query = f"vec_id % {every} = 0"
    valid_rows = _with_scope_and_hash(
        embeddings, f"`{within}`" if within else "0"
    ).filter("content IS NOT NULL")
    vectors = checkpoint(
        aggregate(
            valid_rows.groupBy("content", "scope", "embedding"),
            "count(*) copies",
            f"count_if({is_query}) asked",
        )
    )
    block_counts = aggregate(
        vectors.groupBy("scope"),
        f"ceil(count_if(asked > 0) / {BLOCK_VECTORS}) AS query_blocks",
        f"ceil(count(*) / {BLOCK_VECTORS}) AS row_blocks",
    )
    with_block_counts = left_join_lookup(vectors, block_counts, ["scope"]).filter(
        "query_blocks > 0"
    )

    def group_by_tile(side: str, other_side: str, weight_col: str) -> GroupedData:
        replicated = with_block_counts.filter(f"{weight_col} > 0").selectExpr(
            "struct(scope.*) AS scope",
            "content.high AS name",
            "embedding AS vector",
            f"{weight_col} AS weight",
            f"pmod(content.low, {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        tile_keys = ("scope", "query_block", "row_block")
        return repartition_across_cores(replicated, *tile_keys).groupBy(*tile_keys)

    def count_pairs(queries: pa.Table, rows: pa.Table) -> pa.Table:
        left, right = (
            _to_scaled_matrix(side["vector"].combine_chunks())
            for side in (queries, rows)
        )
        norm_products = np.sqrt(
            np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1))
        )
        is_distinct = queries["name"].to_numpy()[:, None] != rows["name"].to_numpy()
        is_linked = is_distinct & (left @ right.T / norm_products >= threshold)
        return pa.table(
            {
                "pairs": [
                    queries["weight"].to_numpy() @ is_linked @ rows["weight"].to_numpy()
                ]
            }
        )

    cogrouped = group_by_tile("query", "row", "asked").cogroup(
        group_by_tile("row", "query", "copies")
    )
    totals = results.filter(is_query).selectExpr(
        "count(*) AS queries", "coalesce(sum(n_links), 0) AS found_links"
    )
    pair_counts = cogrouped.applyInArrow(count_pairs, "pairs bigint").union(
        vectors.selectExpr("asked * (copies - 1)")
    )
    return totals.withColumn(
        "true_links",
        checkpoint(pair_counts.selectExpr("coalesce(sum(pairs), 0)")).scalar(),
    ).selectExpr(
        "queries",
        "true_links",
        "found_links",
        "try_divide(found_links, true_links) AS recall",
    )


def _with_scope_and_hash(embeddings: DataFrame, label: str) -> DataFrame:
    """Add ``scope``, the key within which vectors are compared, and ``content``, a 128-bit hash (null if invalid)."""
    is_valid = (
        f"{label} IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
        " AND exists(embedding, x -> x != 0)"
    )
    hash_exprs = (
        f"xxhash64({seed}, {label}, embedding) AS {field}"
        for seed, field in enumerate(("high", "low"))
    )
    return embeddings.selectExpr(
        "vec_id",
        "embedding",
        f"struct({label} AS label, size(embedding) AS length) AS scope",
        f"IF({is_valid}, struct({', '.join(hash_exprs)}), NULL) AS content",
    )


def _assign_buckets(vectors: DataFrame, index: LatticeHash, radius: float) -> DataFrame:
    """Return each node's candidate buckets as ``(node, meetings)``.

    A bucket's id is its smallest member hash, so it does not depend on row order.
    """
    hash_vectors = partial(_hash_vectors, index=index, radius=radius)
    cells = apply_sliced_udf(
        hash_vectors, "array<bigint>", "embedding", _SLICE_COMPONENTS
    ).alias("cells")
    exploded = checkpoint(
        vectors.select("node", "scope", "content.high", cells)
    ).selectExpr("*", "explode(cells)")
    node_cells = exploded.selectExpr("node", "high", "xxhash64(scope, col) AS cell")
    shared_cells = aggregate(
        node_cells.groupBy("cell"), "min(high) AS meeting", "count(*) AS visitors"
    ).filter("visitors > 1")
    candidates = left_join_lookup(
        node_cells.select("node", "cell"), shared_cells.drop("visitors"), ["cell"]
    ).filter("meeting IS NOT NULL")
    return aggregate(
        candidates.groupBy("node"), "sort_array(collect_set(meeting)) AS meetings"
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, links, leader)`` for each core and tile in which a node has links.

    ``leader`` is the root of the node's connected component within that core or tile.
    """
    candidates = checkpoint(candidates)
    bucket_sizes = aggregate(
        candidates.selectExpr("explode(meetings) AS meeting").groupBy("meeting"),
        "count(*) AS guests",
    )
    oversized_buckets, metrics = checkpoint_with_metrics(
        bucket_sizes.filter(f"guests > {BLOCK_VECTORS}")
    )
    if not metrics.rows:
        single_block_buckets = candidates.selectExpr(
            "*",
            _EACH_MEETING,
            "bigint(NULL) AS core",
            "0L AS block",
            "0L AS other_block",
        )
        return _compare_blocks(single_block_buckets, threshold)

    core_members = checkpoint(
        _find_core_members(candidates, oversized_buckets, metrics.bytes, threshold)
    )
    cores = aggregate(
        core_members.groupBy("core"),
        "sum(copies) AS core_copies",
        "min(node) AS leader",
    )
    core_links = left_join_lookup(core_members, cores, ["core"]).selectExpr(
        "node", "core_copies - copies AS links", "leader"
    )
    with_cores = checkpoint(
        candidates.join(
            core_members.select("node", "core").hint("merge"), "node", "left"
        )
    )
    tile_links = _compare_blocks(
        _assign_and_replicate_blocks(with_cores.selectExpr("*", _EACH_MEETING)),
        threshold,
    )
    return tile_links.union(core_links.filter("links > 0"))


def _find_core_members(
    candidates: DataFrame,
    oversized_buckets: DataFrame,
    bucket_table_bytes: int,
    threshold: float,
) -> DataFrame:
    """Return ``(node, copies, core)`` for each vector that lies in the core of its largest oversized bucket."""
    node_buckets = candidates.selectExpr("node", "explode(meetings) AS meeting")
    largest_buckets = aggregate(
        balanced_join(
            node_buckets, oversized_buckets, ["meeting"], bucket_table_bytes
        ).groupBy("node"),
        "max_by(meeting, struct(guests, meeting)) AS home",
    )
    core_candidates = candidates.join(largest_buckets.hint("merge"), "node").selectExpr(
        "node", "copies", "xxhash64(scope, home) AS core", "embedding AS direction"
    )
    unit_vectors = checkpoint(_normalize_vectors(core_candidates, "direction"))
    coordinates = unit_vectors.selectExpr("core", "posexplode(direction) AS (axis, x)")
    axis_sums = aggregate(coordinates.groupBy("core", "axis"), "sum(x) AS x")
    centroids = aggregate(
        axis_sums.groupBy("core"),
        "sort_array(collect_list(struct(axis, x))).x AS center",
    )
    cosine = "aggregate(zip_with(direction, center, (a, b) -> a * b), 0D, (total, product) -> total + product)"
    half_angle_cosine = math.sqrt((1 + threshold + _CORE_MARGIN) / 2)
    with_centroids = left_join_lookup(
        unit_vectors, _normalize_vectors(centroids, "center"), ["core"]
    )
    return with_centroids.filter(f"{cosine} >= {double(half_angle_cosine)}").select(
        "node", "copies", "core"
    )


def _normalize_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """L2-normalise a vector column, dividing by the largest absolute value first to avoid overflow when squaring."""
    max_abs = f"array_max(transform({vector_col}, x -> abs(double(x))))"
    norm = f"sqrt(aggregate({vector_col}, 0D, (total, x) -> total + x * x))"
    for divisor in (max_abs, norm):
        scaled = f"zip_with({vector_col}, array_repeat({divisor}, size({vector_col})), (x, by) -> try_divide(double(x), by))"
        rows = rows.selectExpr(f"* EXCEPT ({vector_col})", f"{scaled} AS {vector_col}")
    return rows


def _assign_and_replicate_blocks(bucket_members: DataFrame) -> DataFrame:
    """Assign each bucket member a ``block``, and replicate it for each ``other_block`` it is compared with.

    An oversized bucket's largest core gets dedicated blocks. They are numbered after the remaining ("loose") blocks
    and are compared only with those.
    """
    core_sizes = aggregate(
        bucket_members.groupBy("meeting", "core"),
        "count(*) AS guests",
        "count(core) AS in_core",
    )
    bucket_sizes = aggregate(
        core_sizes.groupBy("meeting"),
        "sum(guests) AS guests",
        "max(struct(in_core, core)) AS largest",
    )
    block_counts = bucket_sizes.filter(f"guests > {BLOCK_VECTORS}").selectExpr(
        "meeting",
        "largest.core AS largest_core",
        f"ceil(largest.in_core / {BLOCK_VECTORS}) AS core_blocks",
        f"ceil((guests - largest.in_core) / {BLOCK_VECTORS}) AS loose_blocks",
    )
    n_non_core_blocks = "coalesce(loose_blocks, 1)"
    in_core = "core = largest_core"
    n_replicas = f"{n_non_core_blocks} + IF({in_core}, 0, coalesce(core_blocks, 0))"
    return (
        left_join_lookup(bucket_members, block_counts, ["meeting"])
        .filter(f"{n_non_core_blocks} > 0")
        .selectExpr(
            "*",
            f"IF({in_core}, {n_non_core_blocks} + pmod(content.low, core_blocks), pmod(content.low, {n_non_core_blocks})) AS block",
            f"explode(sequence(0, {n_replicas} - 1)) AS other_block",
        )
    )


def _compare_blocks(dealt: DataFrame, threshold: float) -> DataFrame:
    """Verify the candidate pairs in each tile. A core acts as the earliest bucket, so its pairs are not counted twice."""
    tile_rows = dealt.selectExpr(
        "scope",
        "meeting",
        "least(block, other_block) AS low_block",
        "greatest(block, other_block) AS high_block",
        "block",
        "node",
        "copies",
        "embedding",
        "array_compact(array_append(slice(meetings, 1, place), core)) AS earlier",
    )
    numbered_rows = repartition_across_cores(tile_rows, *_TILE).selectExpr(
        f"* EXCEPT ({', '.join(_TILE)})",
        f"row_number() OVER (PARTITION BY {', '.join(_TILE)} ORDER BY block) AS seat",
    )
    return numbered_rows.mapInArrow(
        partial(_verify_tiles, threshold=threshold),
        "node bigint, links bigint, leader bigint",
    )


def _hash_vectors(
    slices: Iterator[pa.Array], index: LatticeHash, radius: float
) -> Iterator[pa.Array]:
    for vectors in slices:
        dims = pc.list_value_length(vectors).to_numpy()
        cells = np.empty((len(vectors), index.tables * (1 + index.probes)), np.int64)
        for dim in np.unique(dims):
            matrix = _to_scaled_matrix(vectors.filter(dims == dim))
            cells[dims == dim] = index.cells(
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True), radius
            )
        yield pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, cells.shape[1]), cells.ravel()
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension, scaling each losslessly by a power of two to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for tiles in _iter_complete_tiles(batches):
        columns = zip(*(_verify_tile(tile, threshold) for tile in tiles))
        yield pa.record_batch(
            list(map(np.concatenate, columns)), ["node", "links", "leader"]
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the tiles completed by each batch, buffering the last tile because it may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(rows["seat"].to_numpy() == 1)
        pending = [rows[starts[-1] :]]
        if len(starts) > 1:
            yield [rows[start:stop] for start, stop in pairwise(starts)]
    if pending:
        yield pending


def _verify_tile(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the tile's two blocks, or all pairs within the block if it has only one."""
    blocks, nodes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    left = blocks == blocks[0]
    right = blocks == blocks[-1]
    matrix = _to_scaled_matrix(tile["embedding"])
    squared_norms = np.square(matrix).sum(axis=1)
    is_linked = (
        matrix[left]
        @ matrix[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        >= threshold
    )
    if left.all():
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        is_linked &= ~_shares_earlier_bucket(tile["earlier"], left, right)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked
    has_links = link_counts > 0
    return (
        nodes[has_links],
        link_counts[has_links],
        nodes[_find_component_roots(is_linked, left, right)[has_links]],
    )


def _shares_earlier_bucket(
    earlier_buckets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share an earlier bucket and are therefore counted there.

    Each bucket's right-side members are stored as a bitset.
    """
    parent_rows = pc.list_parent_indices(earlier_buckets).to_numpy()
    bucket_ids, bucket_indices = np.unique(
        earlier_buckets.flatten().to_numpy(), return_inverse=True
    )
    on_left = left[parent_rows]
    on_right = right[parent_rows]
    columns = parent_rows[on_right] - right.argmax()
    member_bits = np.zeros((len(bucket_ids), math.ceil(right.sum() / 8)), np.uint8)
    np.bitwise_or.at(
        member_bits,
        (bucket_indices[on_right], columns // 8),
        (128 >> columns % 8).astype(np.uint8),
    )
    shared_bits = np.zeros((left.sum(), member_bits.shape[1]), np.uint8)
    rows, starts = np.unique(parent_rows[on_left], return_index=True)
    shared_bits[rows] = np.bitwise_or.reduceat(
        member_bits[bucket_indices[on_left]], starts
    )
    return np.unpackbits(shared_bits, axis=1, count=right.sum()).view(bool)


def _find_component_roots(
    is_linked: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each row of a tile, the smallest row index in its connected component within the tile."""
    roots = np.arange(len(left), dtype=np.int32)
    while (is_linked := is_linked & (roots[left, None] != roots[right])).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots, left_roots, np.where(is_linked, right_roots, len(left)).min(axis=1)
        )
        np.minimum.at(
            roots,
            right_roots,
            np.where(is_linked, left_roots[:, None], len(left)).min(axis=0),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
