"""Compute the geometric median of each zone's pickups: the point that minimises the mean distance to them."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions import geometry
from tilewise.functions.geometry import BOUNDS, POINT
from tilewise.operators.counting import CENTER
from tilewise.operators.range_join import TiledRectangles
from tilewise.operators.zones import deduplicate_zones
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
)

# A centre has converged once its mean distance is provably within these tolerances of the minimum.
RELATIVE_TOLERANCE = 0.001
ABSOLUTE_TOLERANCE = 1e-7

# Pickups are binned into cells whose side is a tenth of their distance from the candidate centre. Near that
# centre this underestimates the mean distance by less than 0.05%, which leaves headroom within the tolerance.
_CELLS_PER_RADIAN = 10

_MAX_PASSES = 12
_MAX_CUTS = 400

register_pickle_by_value(__name__)


def zone_median_centers(pickups: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``(rectangle, pickups, x, y, mean_distance)`` for each zone with at least one pickup.

    Each pass computes the exact mean distance from each zone's candidate centre and bins the pickups into
    a few thousand weighted cells around it. Binning never increases a mean distance, so the optimum over
    the cells is a lower bound. Solving for it either confirms that the candidate has converged or yields
    a better one. Most zones converge in two passes.
    """
    candidates = checkpoint(
        deduplicate_zones(zones).selectExpr(
            "rectangle",
            *BOUNDS,
            "monotonically_increasing_id() AS zone",
            "min_x / 2 + max_x / 2 AS center_x",
            "min_y / 2 + max_y / 2 AS center_y",
        )
    )
    converged = f"mean_distance <= lower_bound * (1 + {RELATIVE_TOLERANCE}D) + {ABSOLUTE_TOLERANCE}D"
    pickups = checkpoint(pickups.select(*POINT))
    results = []
    for iteration in range(_MAX_PASSES):
        cells = _aggregate_polar_cells(
            pickups, candidates, _CELLS_PER_RADIAN * max(iteration, 1)
        )
        solutions = cells.groupBy("zone").applyInArrow(
            _solve_zone_median,
            "zone bigint, pickups bigint, mean_distance double, lower_bound double, move_x double, move_y double",
        )
        scored, metrics = checkpoint_with_metrics(
            candidates.join(solutions, "zone"), open=f"count_if(NOT ({converged}))"
        )
        results.append(
            scored.filter(converged).selectExpr(
                "rectangle",
                "pickups",
                "center_x AS x",
                "center_y AS y",
                "mean_distance",
            )
        )
        if not metrics.open:
            return reduce(DataFrame.unionByName, results)
        candidates = scored.filter(f"NOT ({converged})").selectExpr(
            "rectangle",
            *BOUNDS,
            "zone",
            "center_x + move_x AS center_x",
            "center_y + move_y AS center_y",
        )
    raise RuntimeError(
        f"{metrics.open} zone centres are still unproven after {_MAX_PASSES} passes"
    )


def _aggregate_polar_cells(
    pickups: DataFrame, candidates: DataFrame, resolution: int
) -> DataFrame:
    """Aggregate each zone's pickups into log-polar cells, with its candidate centre as the origin."""
    pairs = TiledRectangles(candidates.drop("rectangle")).join(pickups.select(*POINT))
    polar = pairs.selectExpr(
        "zone",
        "x - center_x AS dx",
        "y - center_y AS dy",
        f"{geometry.distance(POINT, CENTER)} AS away",
        f"floor(ln(greatest(away, {ABSOLUTE_TOLERANCE / 10}D)) * {resolution}) AS ring",
        f"floor(atan2(dy, dx) * {resolution}) AS sector",
    )
    cells = aggregate(
        polar.groupBy("zone", "ring", "sector"),
        "count(*) AS n",
        "avg(dx) AS x",
        "avg(dy) AS y",
        "sum(away) AS travel",
    )
    return cells.drop("ring", "sector")


def _solve_zone_median(cells: pa.Table) -> pa.Table:
    n, x, y, distance_sums = (
        cells[name].to_numpy() for name in ("n", "x", "y", "travel")
    )
    median, lower_bound = weighted_median(x + 1j * y, n / n.sum())
    result = {
        "zone": cells["zone"][0].as_py(),
        "pickups": int(n.sum()),
        "mean_distance": distance_sums.sum() / n.sum(),
        "lower_bound": lower_bound,
        "move_x": median.real,
        "move_y": median.imag,
    }
    return pa.Table.from_pylist([result])


def weighted_median(points: np.ndarray, weights: np.ndarray) -> tuple[complex, float]:
    """Return the geometric median of points given as complex numbers, and a lower bound on its mean distance.

    The ellipsoid method maintains an ellipse containing the optimum and uses the gradient to cut it in half.
    Unlike Weiszfeld's algorithm, it does not stall when the optimum is a location shared by many pickups.
    """
    center = best = complex(weights @ points)
    radius = float(np.abs(points - center).max())
    axes = (complex(radius), radius * 1j)
    upper_bound, lower_bound = np.inf, 0.0
    for _ in range(_MAX_CUTS):
        offsets = center - points
        distances = np.abs(offsets)
        mean_distance = float(weights @ distances)
        gradient = complex(
            (weights / np.where(distances > 0, distances, np.inf)) @ offsets
        )
        projections = [(axis * gradient.conjugate()).real for axis in axes]
        max_decrease = float(np.hypot(*projections))
        if mean_distance < upper_bound:
            best, upper_bound = center, mean_distance
        lower_bound = max(lower_bound, mean_distance - max_decrease)
        if (
            upper_bound - lower_bound
            <= (RELATIVE_TOLERANCE * lower_bound + ABSOLUTE_TOLERANCE) / 20
        ):
            break
        cos = projections[0] / max_decrease
        sin = projections[1] / max_decrease
        ascent_axis = axes[0] * cos + axes[1] * sin
        tangent_axis = axes[1] * cos - axes[0] * sin
        center, axes = center - ascent_axis / 3, (
            ascent_axis * 2 / 3,
            tangent_axis * 2 / 3**0.5,
        )
    return best, lower_bound
