"""Similarity-based vector sharding, with a small directory that bounds a query's score in each shard.

Each vector is assigned to the region of its nearest pivot. Small regions share a shard, and large ones are split
across several. Pivots come from a bounded sample and only affect how tight the bounds are; the bounds themselves are
computed over all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tilewise.llm.batches import apply_sliced_udf
from tilewise.runtime import (
    aggregate,
    checkpoint,
    register_pickle_by_value,
    create_small_dataframe,
)

# Target number of vectors per region, subject to caps on the number of regions and the total number of bounds.
_VECTORS_PER_REGION = 32
MAX_REGIONS, _MAX_BOUNDS = 2048, 1 << 21
_SAMPLED_PER_REGION = 4

# Number of vectors compared against all regions per step.
_VECTOR_BATCH_SIZE = 1024

# Bounds are computed in doubles, so each term is widened by this relative tolerance to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9

register_pickle_by_value(__name__)


class ShardDirectory(NamedTuple):
    """Per-region metadata: the maximum and minimum of each dimension, and the span (first shard, shard count)."""

    highest: np.ndarray
    lowest: np.ndarray
    spans: np.ndarray

    def likeliest(self, queries: pa.Array) -> np.ndarray:
        """Return, for each query, the span of the region whose midpoint scores highest."""
        midpoints = (self.highest + self.lowest).T
        return self.spans[
            np.concatenate(
                [
                    (batch @ midpoints).argmax(axis=1)
                    for batch in _iter_matrix_batches(queries, len(midpoints))
                ]
            )
        ]

    def reaching(
        self, queries: pa.Array, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the distinct spans whose score upper bound meets the query's threshold."""
        tolerance = _ROUNDING_TOLERANCE * np.maximum(
            np.abs(self.highest), np.abs(self.lowest)
        )
        extremes = np.hstack([self.highest + tolerance, self.lowest - tolerance]).T
        spans, starts = np.unique(self.spans, axis=0, return_index=True)
        bound_batches = (
            np.maximum.reduceat(
                np.hstack([np.maximum(batch, 0), np.minimum(batch, 0)]) @ extremes,
                starts,
                axis=1,
            )
            for batch in _iter_matrix_batches(queries, self.highest.shape[1])
        )
        return (
            spans[bounds >= threshold]
            for bounds, threshold in zip(
                (row for batch in bound_batches for row in batch), thresholds
            )
        )


def shard_by_similarity(
    vectors: DataFrame, rows: int, num_dims: int, shard_rows: int
) -> tuple[DataFrame, ShardDirectory]:
    """Add ``shard`` based on each vector's first ``num_dims`` dimensions, and build the shard directory.

    ``vectors`` needs a ``vector`` column and a unique ``position`` column; ``rows`` is its row count.
    """
    spark = vectors.sparkSession
    num_regions = max(
        min(
            rows // _VECTORS_PER_REGION,
            MAX_REGIONS,
            _MAX_BOUNDS // max(2 * num_dims, 1),
        ),
        1,
    )
    sample_df = vectors.orderBy(xxhash64("position")).limit(
        _SAMPLED_PER_REGION * num_regions
    )
    sample = as_matrix(
        sample_df.selectExpr(f"slice(vector, 1, {num_dims})").toArrow()[0], num_dims
    )
    pivots = nearest_neighbor_order(
        _kmeans_plus_plus_init(sample.astype(float), num_regions)
    )
    assign_regions = partial(
        _assign_nearest_pivots, pivots=spark.sparkContext.broadcast(pivots)
    )
    assigned = checkpoint(
        vectors.withColumn(
            "region", apply_sliced_udf(assign_regions, "bigint", "vector")
        )
    )

    padded_expr = f"concat(slice(vector, 1, {num_dims}), array_repeat(0L, greatest({num_dims} - size(vector), 0)))"
    grouped = assigned.selectExpr(
        "region", f"posexplode_outer({padded_expr}) AS (term, value)"
    ).groupBy("region", "term")
    stats = aggregate(
        grouped, "count(*) AS rows", "double(max(value))", "double(min(value))"
    ).toArrow()
    stats = stats.sort_by(
        [("region", "ascending"), ("term", "ascending")]
    ).drop_columns("term")
    regions, sizes, maxima, minima = (
        column.to_numpy().reshape(-1, max(num_dims, 1)) for column in stats.columns
    )

    spans = np.array(list(_pack_regions_into_shards(sizes[:, 0], shard_rows)))
    region_spans = create_small_dataframe(
        spark,
        np.hstack([regions[:, :1], spans]).tolist(),
        "region long, first long, shards long",
    )
    sharded = assigned.join(broadcast(region_spans), "region").selectExpr(
        *vectors.columns, "first + pmod(xxhash64(position), shards) AS shard"
    )
    return sharded, ShardDirectory(maxima[:, :num_dims], minima[:, :num_dims], spans)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to ``num_dims`` components."""
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    if num_dims:
        is_present = (
            np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[is_present] = pc.list_flatten(
            pc.list_slice(vectors, 0, num_dims)
        ).to_numpy()
    return matrix


def nearest_neighbor_order(points: np.ndarray) -> np.ndarray:
    """Order points greedily by nearest unvisited neighbour, so a block or shard spanning several has tight bounds."""
    sq_norms = np.square(points).sum(axis=1)
    distances = sq_norms[:, None] + sq_norms - 2 * points @ points.T
    order = [0]
    for _ in range(len(points) - 1):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return points[order]


def _iter_matrix_batches(vectors: pa.Array, num_dims: int) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        yield as_matrix(vectors[start : start + _VECTOR_BATCH_SIZE], num_dims).astype(
            float
        )


def _kmeans_plus_plus_init(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` points by k-means++ seeding (Arthur and Vassilvitskii, 2007).

    Points are sampled in proportion to their squared distance from the nearest point already selected.
    """
    rng = np.random.default_rng(0)
    sq_norms = np.square(points).sum(axis=1)
    selected = [0]
    distances = np.full(len(points), np.inf)
    while len(selected) < num_pivots:
        distances = np.clip(
            sq_norms + sq_norms[selected[-1]] - 2 * (points @ points[selected[-1]]),
            0,
            distances,
        )
        if not distances.any():
            break
        selected.append(rng.choice(len(points), p=distances / distances.sum()))
    return points[selected]


def _assign_nearest_pivots(
    slices: Iterator[pa.Array], pivots: Broadcast
) -> Iterator[pa.Array]:
    half_sq_norms = np.square(pivots.value).sum(axis=1) / 2
    for vectors in slices:
        for batch in _iter_matrix_batches(vectors, pivots.value.shape[1]):
            yield pa.array((batch @ pivots.value.T - half_sq_norms).argmax(axis=1))


def _pack_regions_into_shards(
    region_sizes: np.ndarray, shard_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield each region's (first shard, shard count), reusing the previous region's shard if it has room."""
    first_shard = 0
    num_shards = 0
    packed_rows = math.inf
    for size in region_sizes:
        if packed_rows + size > shard_rows:
            first_shard = first_shard + num_shards
            num_shards = math.ceil(size / shard_rows)
            packed_rows = 0
        packed_rows += size
        yield first_shard, num_shards
