"""A two-dimensional Gaussian mixture model, fitted by expectation-maximisation (EM).

MLlib's implementation has no variance floor, so a component collapses onto a location shared by many pickups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions.geometry import double
from tilewise.models.centers import find_max_weight_location, k_means
from tilewise.operators.counting import weighted_places
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
    create_small_dataframe,
)

SCHEMA = "component int, weight double, mean_x double, mean_y double, var_x double, var_y double, cov_xy double"

# Variance floor in any direction: about (100 m) squared, with a margin for rounding.
MIN_VARIANCE = 1.000001e-6

# Per-component statistics accumulated by the E-step; dx and dy are offsets from the component's current mean.
_SUFFICIENT_STATS = ("n", "dx", "dy", "dx_dx", "dx_dy", "dy_dy", "log_density")

# Pack multiple locations into each row, since reading a row costs more than the arithmetic for one location.
_LOCATIONS_PER_ROW = 128

# Sized so that the E-step's arrays fit in the CPU cache.
_LOCATION_BATCH_SIZE = 2000

# The weights (k), means (k, 2) and covariances (k, 2, 2) of the components.
Parameters = tuple[np.ndarray, np.ndarray, np.ndarray]

register_pickle_by_value(__name__)


def fit_mixture(
    points: DataFrame, num_components: int, seed: int = 0, tolerance: float = 0.001
) -> DataFrame:
    """Fit the mixture and return one row per component, numbered by descending weight, or no rows for empty input.

    Fitting stops when an iteration improves the mean log density by less than ``tolerance``, which must be positive.
    Each iteration scans every distinct weighted location, and tasks reduce their locations to seven sums per
    component. There is no iteration limit: the log density keeps increasing and the variance floor bounds it.
    """
    locations, metrics = checkpoint_with_metrics(weighted_places(points))
    if not metrics.rows:
        return create_small_dataframe(points.sparkSession, [], SCHEMA)
    model = _init_parameters(locations, num_components, seed)
    packed = checkpoint(locations.mapInArrow(_pack_locations, "places binary"))
    mean_log_density, improvement = -np.inf, np.inf
    while improvement >= tolerance:
        partial_stats = packed.mapInArrow(
            partial(_e_step_batches, model=model),
            f"component bigint, {', '.join(f'{name} double' for name in _SUFFICIENT_STATS)}",
        )
        rows = aggregate(
            partial_stats.groupBy("component"),
            *(f"sum({name})" for name in _SUFFICIENT_STATS),
        ).collect()
        stats = np.array(sorted(rows))[:, 1:].T
        model = _m_step(stats, model)
        previous_log_density = mean_log_density
        mean_log_density = stats[-1].sum() / stats[0].sum()
        improvement = mean_log_density - previous_log_density
    components = sorted(zip(*model), key=lambda component: -component[0])
    rows = [
        (i, weight, *mean, cov[0, 0], cov[1, 1], cov[0, 1])
        for i, (weight, mean, cov) in enumerate(components, 1)
    ]
    return create_small_dataframe(points.sparkSession, rows, SCHEMA)


def with_log_density(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add each point's ``log_density`` (natural log) under a fitted mixture."""
    log_terms = []
    for component in model.collect():
        determinant = component.var_x * component.var_y - component.cov_xy**2
        dx = f"(x - {double(component.mean_x)})"
        dy = f"(y - {double(component.mean_y)})"
        products = (
            (component.var_y, dx, dx),
            (-2 * component.cov_xy, dx, dy),
            (component.var_x, dy, dy),
        )
        quadratic_form = " + ".join(
            f"{double(factor)} * {a} * {b}" for factor, a, b in products
        )
        log_coefficient = np.log(component.weight / (2 * np.pi * determinant**0.5))
        log_terms.append(
            f"{double(log_coefficient)} - ({quadratic_form}) / {double(2 * determinant)}"
        )
    sum_exp = " + ".join(
        f"exp(_terms[{index}] - array_max(_terms))" for index in range(len(log_terms))
    )
    return points.selectExpr(
        "*", f"array({', '.join(log_terms)}) AS _terms"
    ).selectExpr(
        "* EXCEPT (_terms)", f"array_max(_terms) + ln({sum_exp}) AS log_density"
    )


def _init_parameters(
    locations: DataFrame, num_components: int, seed: int
) -> Parameters:
    """Initialise isotropic components at the k-means centres, plus a low-variance one at the busiest location."""
    centers, cluster_stats = k_means(locations, max(num_components - 1, 1), seed)
    weight, sse = cluster_stats.sum(axis=0)
    means = np.vstack(
        [
            find_max_weight_location(locations),
            np.resize(centers, (num_components - 1, 2)),
        ]
    )
    variances = np.array(
        [MIN_VARIANCE] + [sse / weight / 2 + MIN_VARIANCE] * (num_components - 1)
    )
    return (
        np.full(num_components, 1 / num_components),
        means,
        variances[:, None, None] * np.eye(2),
    )


def _pack_locations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the x, y and weight of consecutive locations into binary rows of doubles."""
    for batch in batches:
        locations = np.column_stack(
            [column.to_numpy() for column in batch.columns]
        ).astype(float)
        rows = [
            locations[start : start + _LOCATIONS_PER_ROW].tobytes()
            for start in range(0, len(locations), _LOCATIONS_PER_ROW)
        ]
        yield pa.record_batch({"places": pa.array(rows, pa.binary())})


def _e_step_batches(
    batches: Iterator[pa.RecordBatch], model: Parameters
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        locations = np.frombuffer(b"".join(batch["places"].to_pylist())).reshape(-1, 3)
        chunks = np.array_split(locations, len(locations) // _LOCATION_BATCH_SIZE + 1)
        stats = sum(_e_step(*chunk.T.copy(), model) for chunk in chunks)
        yield pa.record_batch(
            {
                "component": np.arange(stats.shape[1]),
                **dict(zip(_SUFFICIENT_STATS, stats)),
            }
        )


def _e_step(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, model: Parameters
) -> np.ndarray:
    """Compute each location's weighted responsibilities and return ``_SUFFICIENT_STATS`` as a (7, k) array."""
    mixture_weights, means, covariances = model
    half_precision = np.linalg.inv(covariances)[..., None] / 2
    dx, dy = x - means[:, :1], y - means[:, 1:]
    log_coefficients = np.log(
        mixture_weights / (2 * np.pi * np.sqrt(np.linalg.det(covariances)))
    )
    log_terms = (
        log_coefficients[:, None]
        - (half_precision[:, 0, 0] * dx + 2 * half_precision[:, 0, 1] * dy) * dx
        - half_precision[:, 1, 1] * dy * dy
    )
    max_log_term = log_terms.max(axis=0)
    # Clamp the exponent: smaller terms are negligible in the sums, and arithmetic that underflows is much slower.
    exp_terms = np.exp(np.maximum(log_terms - max_log_term, -300))
    sum_exp = exp_terms.sum(axis=0)
    responsibilities = exp_terms * (weights / sum_exp)
    weighted_dx = responsibilities * dx
    weighted_dy = responsibilities * dy
    products = (
        (weighted_dx, dx),
        (weighted_dx, dy),
        (weighted_dy, dy),
        (responsibilities, max_log_term + np.log(sum_exp)),
    )
    linear_sums = [
        values.sum(axis=1) for values in (responsibilities, weighted_dx, weighted_dy)
    ]
    return np.array(linear_sums + [np.einsum("...n,...n", a, b) for a, b in products])


def _m_step(stats: np.ndarray, model: Parameters) -> Parameters:
    """Return the maximum-likelihood parameters with a variance of at least ``MIN_VARIANCE`` in every direction."""
    n = stats[0] + 1e-12 * stats[0].sum()
    dx, dy, dx_dx, dx_dy, dy_dy = stats[1:6] / n
    covariances = np.array(
        [[dx_dx - dx * dx, dx_dy - dx * dy], [dx_dy - dx * dy, dy_dy - dy * dy]]
    ).transpose(2, 0, 1)
    eigvals, eigvecs = np.linalg.eigh(covariances)
    floored_covariances = (
        eigvecs
        * np.maximum(eigvals, MIN_VARIANCE)[:, None, :]
        @ eigvecs.transpose(0, 2, 1)
    )
    return n / n.sum(), model[1] + np.column_stack([dx, dy]), floored_covariances
