"""The local outlier factor (Breunig, Kriegel, Ng and Sander, 2000)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions.geometry import POINT
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.chunks import PAIRS_AT_ONCE, expand, in_chunks
from tilewise.operators.nearest import nearest_join
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# Approximate number of locations per strip. Each task scores one strip at a time.
PLACES_PER_STRIP = 250_000

# The tile size doubles at each step, from 2 ** -24 to 2 ** 8.
_TILE_EXPONENTS = range(-24, 9)

# Locations with more than this multiple of k candidates in nearby tiles fall back to the nearest-neighbour join.
_MOST_CANDIDATES = 64

_SCORED = "place bigint, x double, y double, radius double, neighbors int, spread double, ratio double"

register_pickle_by_value(__name__)


def outlier_scores(points: DataFrame, k: int, key: str) -> DataFrame:
    """Return ``(key, radius, neighbors, score)``, measuring how isolated each point is relative to its neighbours.

    Locations are deduplicated. A location's ``radius`` is the distance to its k-th nearest other location, and all
    locations within it are its neighbours. Its ``spread`` is its mean reachability distance: the distance to each
    neighbour or that neighbour's radius, whichever is greater. The score is the mean ratio of its spread to theirs:
    about 1 in both dense and sparse regions, much higher for an outlier, and null if undefined or infinite.

    Tasks score vertical strips of the map independently. Neighbour pairs are materialised and shuffled only for
    locations whose score may depend on another strip.
    """
    points, metrics = checkpoint_with_metrics(
        points.filter(is_finite(*POINT)).select(key, *POINT)
    )
    num_tasks = max(
        points.sparkSession.sparkContext.defaultParallelism,
        5 * metrics.rows // (4 * PLACES_PER_STRIP),
    )
    strips = (
        points.selectExpr("double(x) AS x", "double(y) AS y")
        .distinct()
        .repartitionByRange(num_tasks, *POINT)
    )
    with_ids = strips.sortWithinPartitions(*POINT).selectExpr(
        "monotonically_increasing_id() AS place", *POINT
    )
    first_pass = checkpoint(
        with_ids.mapInArrow(partial(_score_strips, k=k, rows=PLACES_PER_STRIP), _SCORED)
    )
    scored = first_pass.filter("ratio IS NOT NULL")
    unscored = first_pass.filter("ratio IS NULL").select("place", *POINT)
    nearest = nearest_join(
        unscored,
        first_pass.selectExpr("place AS other", *POINT),
        k + 1,
        "place",
        "other",
        with_ties=True,
    )
    pairs = checkpoint(
        nearest.filter("place != other").select("place", *POINT, "other", "distance")
    )

    def join_neighbor_value(df: DataFrame, name: str, fallback: DataFrame) -> DataFrame:
        return left_join_lookup(
            df,
            fallback.union(scored.select("place", name)).toDF("other", f"other_{name}"),
            ["other"],
        )

    with_radii = join_neighbor_value(
        pairs, "radius", aggregate(pairs.groupBy("place"), "max(distance)")
    )
    spreads = checkpoint(
        aggregate(
            with_radii.groupBy("place"),
            "avg(greatest(distance, other_radius)) AS spread",
        )
    )
    scores = aggregate(
        join_neighbor_value(pairs.join(spreads, "place"), "spread", spreads).groupBy(
            *POINT
        ),
        "max(distance) AS radius",
        "int(count(*)) AS neighbors",
        "IF(min(other_spread) > 0, avg(try_divide(spread, other_spread)), NULL) AS ratio",
    ).unionByName(scored.drop("place", "spread"))
    return left_join_lookup(points, scores, POINT).selectExpr(
        key,
        "radius",
        "coalesce(neighbors, 0) AS neighbors",
        f"IF({is_finite('ratio')}, ratio, NULL) AS score",
    )


def _score_strips(
    batches: Iterator[pa.RecordBatch], k: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``_SCORED`` schema. An unknown radius is NaN, which propagates and gives null ratios."""
    for strip in in_chunks(batches, rows):
        with np.errstate(all="ignore"):
            radii, (src, dst, distances) = _find_neighborhoods(
                strip["x"].to_numpy(), strip["y"].to_numpy(), k
            )
            counts = np.bincount(src, minlength=len(strip))
            spreads = (
                np.bincount(src, np.maximum(distances, radii[dst]), len(strip)) / counts
            )
            ratios = np.bincount(src, spreads[src] / spreads[dst], len(strip)) / counts
        columns = [
            radii,
            counts.astype(np.int32),
            spreads,
            pa.array(ratios, mask=~np.isfinite(ratios)),
        ]
        names = [*strip.schema.names, "radius", "neighbors", "spread", "ratio"]
        yield pa.record_batch([*strip.columns, *columns], names=names)


def _find_neighborhoods(
    x: np.ndarray, y: np.ndarray, k: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return radii and ``(row, other, distance)`` arrays for locations whose neighbours all lie within the strip.

    The input must be sorted by x. Each location searches the surrounding 3 x 3 tiles, and the tile size doubles
    until it exceeds the location's radius.
    """
    margins = np.minimum(x - x[0], x[-1] - x)
    radii = np.full(len(x), np.nan)
    is_pending = np.ones(len(x), bool)
    pairs = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))]
    for tile_size in (
        2.0**exponent for exponent in _TILE_EXPONENTS if is_pending.any()
    ):
        tile_x, tile_y = (np.floor(axis / tile_size) for axis in (x, y))
        tile_x, tile_y = (
            np.nan_to_num(index - np.floor(np.median(index)))
            .clip(-(2**30), 2**30)
            .astype(np.int64)
            for index in (tile_x, tile_y)
        )
        tile_keys = (tile_x << 32) + tile_y
        tile_order = np.argsort(tile_keys)
        sorted_keys = tile_keys[tile_order]
        pending_rows = tile_order[is_pending[tile_order]]
        adjacent_keys = tile_keys[pending_rows] + (np.arange(-1, 2)[:, None] << 32)
        starts = sorted_keys.searchsorted(adjacent_keys - 1).T
        ends = sorted_keys.searchsorted(adjacent_keys + 2).T
        counts = (ends - starts).sum(axis=1)
        # Batch locations with similar candidate counts as the rows of one padded matrix.
        widths = np.where(
            (counts > k) & (counts <= _MOST_CANDIDATES * k), -(-counts // 16) * 16, 0
        )
        for width in np.unique(widths[widths > 0]):
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, len(bucket) * width // PAIRS_AT_ONCE + 1
            ):
                src = pending_rows[batch]
                is_valid = np.arange(width) < counts[batch, None]
                dst = np.zeros(is_valid.shape, np.int32)
                dst[is_valid] = tile_order[
                    expand(src.repeat(3), starts[batch].ravel(), ends[batch].ravel())[1]
                ]
                dx = x[dst] - x[src, None]
                dy = y[dst] - y[src, None]
                distances = np.where(is_valid, np.sqrt(dx * dx + dy * dy), np.inf)
                radius = np.partition(distances, k, axis=1)[:, k]
                padded_radius = radius * 1.000001 + 1e-150
                is_pending[src[padded_radius < tile_size]] = False
                is_exact = padded_radius < np.minimum(margins[src], tile_size)
                radii[src[is_exact]] = radius[is_exact]
                matches = (
                    (distances <= radius[:, None])
                    & is_exact[:, None]
                    & (dst != src[:, None])
                ).nonzero()
                pairs.append(
                    (src[matches[0]].astype(np.int32), dst[matches], distances[matches])
                )
        is_pending &= margins > tile_size
    return radii, [np.concatenate(parts) for parts in zip(*pairs)]
