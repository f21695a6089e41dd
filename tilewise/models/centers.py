"""Find demand centres with k-means over distinct locations, weighted by row count.

MLlib's initialisation ignores row weights and would miss high-demand locations, so centres are initialised with
weighted k-means|| (Bahmani et al., 2012). Each sampling round and Lloyd iteration is a Spark pass over all locations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, expr

from tilewise.functions.geometry import POINT, Point, double, squared_distance
from tilewise.functions.stats import uniform
from tilewise.operators.counting import weighted_places
from tilewise.runtime import (
    aggregate,
    checkpoint,
    register_pickle_by_value,
    create_small_dataframe,
)

SCHEMA = "center_id int, x double, y double, pickups bigint, sse double"

# Number of initialisation passes; each samples 2 * k candidates.
_SEEDING_PASSES = 3

# Lloyd's algorithm stops when another iteration would reduce the sum of squared errors by less than this fraction.
_TOLERANCE = 0.005

# Inlining a distance expression for more centres than this makes the generated method too large for the JVM to compile.
_MAX_UNROLLED_CENTERS = 24

register_pickle_by_value(__name__)


def fit_centers(points: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Fit up to ``k`` distinct centres, numbered in (x, y) order, with the exact ``pickups`` and ``sse`` of each."""
    centers, stats = k_means(checkpoint(weighted_places(points)), k, seed)
    rows = [
        (center_id, x, y, int(n), sse)
        for center_id, ((x, y), (n, sse)) in enumerate(zip(centers, stats), 1)
    ]
    return create_small_dataframe(points.sparkSession, rows, SCHEMA)


def assign_centers(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``center_id`` of each point's nearest centre, breaking ties by lowest id."""
    centers = np.array([(row.x, row.y) for row in model.orderBy("center_id").collect()])
    return _with_nearest_center(points, centers).drop("_squared")


def k_means(locations: DataFrame, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster distinct weighted locations and return the sorted centres with the weight and ``sse`` of each.

    There is no iteration limit: the loop only continues while the SSE falls by at least a fixed fraction.
    """
    centers = _init_centers(locations, k, seed)
    previous_sse = np.inf
    if not len(centers):
        return centers, np.empty((0, 2))
    while True:
        centers = np.unique(centers, axis=0)
        stats = _compute_cluster_stats(locations, centers)
        weight = stats[:, 0]
        sse = stats[:, 1].sum()
        shift = stats[:, 2:]
        if (
            not _TOLERANCE * sse < weight @ (shift**2).sum(axis=1)
            or not sse < previous_sse
        ):
            return centers, stats[:, :2]
        centers, previous_sse = centers + shift, sse


def find_max_weight_location(locations: DataFrame) -> np.ndarray:
    """Return the location with the highest weight as a one-row array, or an empty array for empty input."""
    return np.array(
        locations.orderBy(desc("weight"), *POINT).select(*POINT).take(1)
    ).reshape(-1, 2)


def _init_centers(locations: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample candidates by weight times squared distance to the nearest existing one, then prune them to ``k``."""
    candidates = find_max_weight_location(locations)
    for iteration in range(_SEEDING_PASSES if len(candidates) else 0):
        priority = expr(
            f"weight * _squared / (1 - {uniform(*POINT, str(seed), str(iteration))})"
        )
        sample = (
            _with_nearest_center(locations, candidates)
            .orderBy(priority.desc(), *POINT)
            .select(*POINT)
            .take(2 * k)
        )
        candidates = np.unique(np.vstack([candidates, sample]), axis=0)
    if len(candidates) <= k:
        return candidates
    weights = _compute_cluster_stats(locations, candidates)[:, 0]
    sq_dists = ((candidates[:, None] - candidates) ** 2).sum(axis=2)
    # Greedily drop the candidate whose cluster costs the least to reassign, until k remain.
    retained = np.arange(len(candidates))
    while len(retained) > k:
        nearest_two = np.sort(sq_dists[:, retained], axis=1)[:, :2]
        costs = np.bincount(
            sq_dists[:, retained].argmin(axis=1),
            weights * np.diff(nearest_two)[:, 0],
            len(retained),
        )
        retained = np.delete(retained, costs.argmin())
    return candidates[retained]


def _compute_cluster_stats(locations: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's total weight, ``sse``, and weighted mean x and y offset from its centre."""
    center_exprs = [
        f"element_at(array({', '.join(map(double, axis))}), center_id)"
        for axis in centers.T
    ]
    sums = aggregate(
        _with_nearest_center(locations, centers).groupBy("center_id"),
        "sum(weight)",
        "sum(weight * _squared)",
        *(
            f"sum(weight * ({axis} - {center})) / sum(weight)"
            for axis, center in zip(POINT, center_exprs)
        ),
    )
    stats = np.zeros((len(centers), 4))
    for center_id, *values in sums.collect():
        stats[center_id - 1] = values
    return stats


def _with_nearest_center(points: DataFrame, centers: np.ndarray) -> DataFrame:
    if len(centers) > _MAX_UNROLLED_CENTERS:

        @arrow_udf("_squared double, center_id int")
        def find_nearest(x: pa.Array, y: pa.Array) -> pa.Array:
            return _nearest(x, y, centers)

        assigned = points.withColumn(
            "_nearest", find_nearest(*(col(axis).cast("double") for axis in POINT))
        )
        return assigned.selectExpr("* EXCEPT (_nearest)", "_nearest.*")
    sq_dists_sql = f"array({', '.join(squared_distance(POINT, Point.at(x, y)) for x, y in centers)})"
    return points.selectExpr("*", f"{sq_dists_sql} AS _all").selectExpr(
        "* EXCEPT (_all)",
        "array_min(_all) AS _squared",
        "int(array_position(_all, _squared)) AS center_id",
    )


def _nearest(x: pa.Array, y: pa.Array, centers: np.ndarray) -> pa.Array:
    """Return the nearest centre's squared distance and id (lowest id on ties), or nulls if a coordinate is null."""
    is_null = x.is_null().to_numpy(False) | y.is_null().to_numpy(False)
    x, y = x.to_numpy(False), y.to_numpy(False)
    min_sq_dists, center_ids = np.full(len(x), np.inf), np.ones(len(x), np.int32)
    for center_id, (center_x, center_y) in enumerate(centers, 1):
        with np.errstate(over="ignore"):
            sq_dists = (x - center_x) ** 2 + (y - center_y) ** 2
        center_ids[sq_dists < min_sq_dists] = center_id
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
    columns = [pa.array(values, mask=is_null) for values in (min_sq_dists, center_ids)]
    return pa.StructArray.from_arrays(columns, ["_squared", "center_id"])
