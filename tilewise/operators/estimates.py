"""Sampling and sketch-based approximations with known error bounds. Sampling is deterministic for a given input."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tilewise.functions.geometry import BOUNDS, POINT, Box, double
from tilewise.functions.stats import CRITICAL_SCORE, uniform
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.counting import (
    CENTER,
    count_in_clipped_circles,
    weighted_places,
)
from tilewise.operators.grid import (
    CELL,
    SQUARE,
    Area,
    Grid,
    assign_squares,
    block_sums,
    cell_counts,
    square_counts,
)
from tilewise.operators.hotspots import getis_ord, top_cells
from tilewise.operators.ordering import top_rows
from tilewise.operators.zones import tile_zones, count_pickups_by_zone
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# The HyperLogLog sketch uses 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Approximate number of locations sampled to estimate join cardinality. This gives a standard error of
# about 1% regardless of table size.
PROBES_PER_RADIUS = 10_000

_TILE = ("tile_x", "tile_y")

register_pickle_by_value(__name__)


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each value of ``key`` with equal probability, independently of partitioning."""
    return df.filter(f"{uniform(key, str(seed))} < {double(fraction)}")


def estimate_zone_counts(
    sample: DataFrame, zones: DataFrame, fraction: float
) -> DataFrame:
    """Return ``(rectangle, estimate, low, high)`` for every zone, given a sampled ``fraction`` of the pickups.

    The bounds are a 95% score interval, which remains valid for zones with few or no sampled pickups.
    """
    rate = double(fraction)
    z2_fpc = double(CRITICAL_SCORE**2 * (1 - fraction))
    margin = f"sqrt({z2_fpc} * (pickups + {z2_fpc} / 4))"
    return count_pickups_by_zone(sample, zones).selectExpr(
        "rectangle",
        f"pickups / {rate} AS estimate",
        f"least(greatest((pickups + {z2_fpc} / 2 - {margin}) / {rate}, pickups), estimate) AS low",
        f"(pickups + {z2_fpc} / 2 + {margin}) / {rate} AS high",
    )


def estimate_hot_cells(
    sample: DataFrame, fraction: float, grid: Grid = Grid(), k: int = 50
) -> DataFrame:
    """Return the top ``k`` cells by Gi* in a sampled ``fraction`` of the pickups, with estimated full block sums."""
    top_k = top_cells(getis_ord(cell_counts(sample, grid), grid), k)
    return top_k.selectExpr(
        "position", *CELL, f"block_sum / {double(fraction)} AS block_estimate"
    )


def estimate_zone_locations(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``(rectangle, pickups, places)``: each zone's exact pickup count and approximate distinct locations."""
    # Adding zero normalizes -0.0 to 0.0 so that both hash to the same value.
    hashed = pickups.selectExpr(*POINT, "xxhash64(x + 0D, y + 0D) AS place")
    return aggregate(
        tile_zones(zones).join(hashed).groupBy("rectangle"),
        "count(*) AS pickups",
        f"least(hll_sketch_estimate(hll_sketch_agg(place, {_SKETCH_BITS})), count(*)) AS places",
    )


def find_frequent_locations(pickups: DataFrame, share: float) -> DataFrame:
    """Return ``(x, y, estimate)`` for the exact locations that account for at least ``share`` of all pickups.

    Uses single-pass lossy counting (Manku and Motwani, 2002). Each batch emits only the locations above
    ``0.4 * share`` of its rows, which keeps the shuffle small and limits undercounting to ``0.4 * share``
    of the total. Locations below ``0.6 * share`` are never returned.
    """
    epsilon = 0.4 * share
    locations = pickups.filter(is_finite(*POINT)).selectExpr(
        "x + 0D AS x", "y + 0D AS y"
    )
    candidates = locations.mapInArrow(
        partial(_count_frequent_per_batch, share=epsilon),
        "x double, y double, n bigint",
    )
    counts, metrics = checkpoint_with_metrics(
        aggregate(candidates.groupBy(*POINT), "sum(n) AS estimate"),
        total="coalesce(max(estimate), 0)",
    )
    return counts.filter(
        f"x IS NOT NULL AND estimate >= {double((share - epsilon) * metrics.total * (1 - 1e-9))}"
    )


def _count_frequent_per_batch(
    batches: Iterator[pa.RecordBatch], share: float
) -> Iterator[pa.RecordBatch]:
    """Yield the location counts above ``share`` of each batch, plus a rollup total with null coordinates."""
    for batch in batches:
        locations, counts = np.unique(
            batch["x"].to_numpy() + 1j * batch["y"].to_numpy(), return_counts=True
        )
        is_frequent = counts > share * batch.num_rows
        x, y = (
            pa.array([*axis[is_frequent], None], pa.float64())
            for axis in (locations.real, locations.imag)
        )
        yield pa.record_batch(
            {"x": x, "y": y, "n": np.append(counts[is_frequent], batch.num_rows)}
        )


def estimate_distance_pairs(
    points: DataFrame, radii: Sequence[float], seed: int = 0
) -> DataFrame:
    """Estimate the cardinality of the distance self-join at each positive radius, as ``(radius, estimate)``.

    Neighbors of sampled locations are counted exactly and weighted by inverse sampling probability, so the estimate
    is unbiased. The probability is proportional to a location's weight times that of its 3x3 tile block, an upper
    bound on its pair count. This keeps the error small even when a few locations produce most of the pairs.
    """
    if not all(radius > 0 for radius in radii):
        raise ValueError(f"radii must be positive, got {radii}")
    radius_expr = (
        f"explode(array({', '.join(map(double, sorted(set(radii))))})) AS radius"
    )
    locations = checkpoint(weighted_places(points))
    probes = checkpoint(_sample_probes(locations.selectExpr("*", radius_expr), seed))
    pairs = count_in_clipped_circles(locations, probes, weight="weight").selectExpr(
        "radius", "stands_for * n AS pairs"
    )
    zero_counts = points.sparkSession.range(1).selectExpr(radius_expr, "0D AS pairs")
    totals = aggregate(
        pairs.unionByName(zero_counts).groupBy("radius"), "sum(pairs) AS pairs"
    )
    return totals.selectExpr("radius", "max(pairs) OVER (ORDER BY radius) AS estimate")


def _sample_probes(locations: DataFrame, seed: int) -> DataFrame:
    """Sample locations and return the query circle around each, with its sampling weight in ``stands_for``."""
    tiled = locations.selectExpr(
        "*",
        *(
            f"floor(greatest(least({axis} / radius, 1e18D), -1e18D)) AS {tile}"
            for axis, tile in zip(POINT, _TILE)
        ),
    )
    counts = aggregate(tiled.groupBy("radius", *_TILE), "sum(weight) AS n")
    blocks = checkpoint(block_sums(counts, _TILE, by=["radius"]).filter("n > 0"))
    scales = aggregate(
        blocks.groupBy("radius"),
        f"{PROBES_PER_RADIUS} / sum(double(n) * block_sum) AS scale",
    )
    candidates = left_join_lookup(
        tiled, blocks.join(broadcast(scales), "radius"), ["radius", *_TILE]
    ).selectExpr("*", "least(scale * weight * block_sum, 1D) AS chance")
    return candidates.filter(
        f"{uniform('radius', *POINT, str(seed))} < chance"
    ).selectExpr(
        "radius",
        *(f"{axis} AS {name}" for axis, name in zip(POINT, CENTER)),
        *(
            f"{bound} AS {name}"
            for bound, name in zip(Box.around(POINT, "radius"), BOUNDS)
        ),
        "weight / chance AS stands_for",
    )


def sample_per_square(
    pickups: DataFrame, sample_size: int, city: Area = Area(), seed: int = 0
) -> DataFrame:
    """Return a stratified sample ``(x, y, slot, trip_id, weight)`` of up to ``sample_size`` pickups per square.

    The pickups with the lowest uniform random keys are selected. Each square's weights sum to its pickup count.
    """
    keyed = assign_squares(
        pickups.selectExpr(
            "trip_id", *POINT, f"{uniform('trip_id', str(seed))} AS lot"
        ),
        city,
    )
    sampled = top_rows(keyed, sample_size, ["lot", "trip_id"], by=SQUARE)
    return left_join_lookup(sampled, square_counts(pickups, city), SQUARE).selectExpr(
        *SQUARE,
        "row_number() OVER (PARTITION BY x, y ORDER BY trip_id) AS slot",
        "trip_id",
        f"n / least(n, {sample_size}) AS weight",
    )
