"""Statistical significance tests for hot cells."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tilewise.functions.geometry import double
from tilewise.functions.stats import normal_survival_function
from tilewise.operators.grid import CELL, Grid
from tilewise.operators.hotspots import getis_ord_of_all_cells, neighbor_sums
from tilewise.operators.ordering import count_at_or_above
from tilewise.runtime import aggregate, checkpoint

_MAX_BLOCK_CELLS = 27

# The draws of a permutation test are broadcast, at about 7 kB each.
MAX_DRAWS = 9_999


def find_significant_cells(
    counts: DataFrame, grid: Grid = Grid(), confidences: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Return the cells whose Gi* passes a one-sided test with the Benjamini-Hochberg correction.

    All grid cells are tested, including empty ones. Each row has ``n``, ``gi_star`` and the highest
    level in ``confidences`` (percentages) at which the cell is significant.
    """
    if not all(50 < confidence < 100 for confidence in confidences):
        raise ValueError(f"confidences must lie between 50 and 100, got {confidences}")
    # Prefiltering is safe: a cell that fails the uncorrected test also fails the corrected one,
    # and ranks below every remaining candidate.
    uncorrected_cutoff = NormalDist().inv_cdf(min(confidences) / 100) * (1 - 1e-9)
    scores = getis_ord_of_all_cells(counts, grid).select(*CELL, "n", "gi_star")
    candidates = checkpoint(scores.filter(f"gi_star >= {double(uncorrected_cutoff)}"))
    ranked = count_at_or_above(candidates, "gi_star").selectExpr(
        "*", f"{normal_survival_function('gi_star')} AS p"
    )
    cutoffs = ", ".join(
        f"min(IF(p <= {double((100 - level) / 100)} * at_or_above / {grid.size}, gi_star, NULL)) AS at_{level}"
        for level in confidences
    )
    cases = " ".join(
        f"WHEN gi_star >= _cutoff.at_{level} THEN {level}"
        for level in sorted(confidences, reverse=True)
    )
    with_cutoffs = candidates.withColumn(
        "_cutoff", ranked.selectExpr(f"struct({cutoffs})").scalar()
    )
    return with_cutoffs.selectExpr(
        "* EXCEPT (_cutoff)", f"CASE {cases} END AS confidence"
    ).filter("confidence IS NOT NULL")


def permutation_test(
    counts: DataFrame, grid: Grid = Grid(), num_draws: int = 999, seed: int = 0
) -> DataFrame:
    """Run a conditional permutation test and return ``(x, y, z, block_sum, p_value)`` for each non-empty cell.

    The cell's count is held fixed and its neighbours are sampled without replacement from all other cells.
    ``p_value`` is ``(successes + 1) / (num_draws + 1)``, where a success is a draw whose block sum is at least
    the observed one. Draws are shared across cells, so each cell needs one binary search. Each draw includes
    one extra cell, which replaces the tested cell if that cell was itself sampled.
    """
    if not 1 <= num_draws <= MAX_DRAWS:
        raise ValueError(f"draws must be from 1 to {MAX_DRAWS}, got {num_draws}")
    counts = checkpoint(counts)
    samples = checkpoint(_sample_cells(counts, grid, num_draws, seed))

    def prefix_sum(values: str, length: str) -> str:
        return f"aggregate(slice({values}, 1, {length}), 0L, (so_far, value) -> so_far + value)"

    by_size = samples.selectExpr(
        "picks.n AS values", f"explode(sequence(1, {_MAX_BLOCK_CELLS})) AS block_cells"
    )
    simulated_sums = aggregate(
        by_size.groupBy("block_cells"),
        f"sort_array(collect_list({prefix_sum('values', 'block_cells - 1')}), false) AS totals",
    )
    sampled_cells = samples.selectExpr("picks.n AS values", "inline(picks)").filter(
        "n > 0"
    )
    draws_by_cell = aggregate(
        sampled_cells.groupBy("cell"), "collect_list(struct(slot, values)) AS own_draws"
    )

    search_steps = ", ".join(
        str(2**bit) for bit in reversed(range(num_draws.bit_length()))
    )
    successes = (
        f"aggregate(array({search_steps}), 0,"
        " (seen, step) -> IF(get(totals, seen + step - 1) + n >= block_sum, seen + step, seen))"
    )
    correction = f"""
        aggregate(filter(own_draws, draw -> draw.slot < block_cells - 1), 0, (change, draw) -> change
            + int({prefix_sum("draw.values", "block_cells")} >= block_sum)
            - int({prefix_sum("draw.values", "block_cells - 1")} + n >= block_sum))
    """
    blocks = neighbor_sums(counts, grid).selectExpr(
        "*", f"{grid.cell_number()} AS cell"
    )
    joined = blocks.join(broadcast(simulated_sums), "block_cells").join(
        broadcast(draws_by_cell), "cell", "left"
    )
    return joined.selectExpr(
        *CELL,
        "block_sum",
        f"({successes} + coalesce({correction}, 0) + 1) / {num_draws + 1} AS p_value",
    )


def _sample_cells(
    counts: DataFrame, grid: Grid, num_draws: int, seed: int
) -> DataFrame:
    """Return one row per draw, where ``picks`` holds ``(slot, cell, n)`` for distinct random cells in slot order."""
    rng = np.random.default_rng(seed)
    sample_size = min(_MAX_BLOCK_CELLS, grid.size)
    cells = np.concatenate(
        [rng.choice(grid.size, sample_size, replace=False) for _ in range(num_draws)]
    )
    draw_ids, slots = np.divmod(np.arange(len(cells)), sample_size)
    samples = counts.sparkSession.createDataFrame(
        pa.table({"draw": draw_ids, "slot": slots, "cell": cells})
    )
    with_counts = samples.join(
        counts.selectExpr(f"{grid.cell_number()} AS cell", "n"), "cell", "left"
    )
    return aggregate(
        with_counts.groupBy("draw"),
        "sort_array(collect_list(struct(slot, cell, coalesce(n, 0) AS n))) AS picks",
    )
