"""Getis-Ord Gi* scoring and hotspot ranking for a sparse space-time cube.

The input is the result of ``cell_counts``, where a missing cell has a count of 0. Grid and block sizes
come from the grid definition, never from the rows present. Functions that take ``by`` treat each group
as a separate cube.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tilewise.functions import stats
from tilewise.operators.grid import CELL, Grid, block_sums, cell_counts
from tilewise.operators.ordering import top_rows
from tilewise.operators.tiles import Extent, explode_tiles, tile_key
from tilewise.runtime import aggregate, checkpoint

# Up to this grid size a task's partial aggregates fit in memory, so exploding counts to their neighbors
# adds little to the shuffle. On a larger grid it could increase the shuffle size 27-fold.
SMALL_GRID_CELLS = 2_000_000

# Side length, in cells, of the cubic tiles (bricks) used to self-join larger grids.
_BRICK_SIDE = 4


def grid_statistics(
    counts: DataFrame, grid: Grid = Grid(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(*by, cells, occupied, pickups, mean, stddev)`` over all grid cells, including empty ones."""
    return aggregate(
        counts.groupBy(*by),
        f"{grid.size}L AS cells",
        "count(*) AS occupied",
        "coalesce(sum(n), 0) AS pickups",
        *stats.mean_and_stddev("n", str(grid.size)),
    )


def neighbor_weights(cells: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Add ``block_cells``: 27 inside the grid, 18 on a face, 12 on an edge and 8 at a corner."""
    return cells.selectExpr("*", f"{grid.block_size()} AS block_cells")


def neighbor_sums(
    counts: DataFrame, grid: Grid = Grid(), by: Sequence[str] = ()
) -> DataFrame:
    """Add ``block_sum`` and ``block_cells`` for the 3x3x3 block around each occupied cell."""
    if grid.size <= SMALL_GRID_CELLS:
        sums = block_sums(counts, CELL, grid.has_cell(), by).filter("n != 0")
    else:
        sums = _join_within_bricks(counts, by)
    return neighbor_weights(sums, grid)


def getis_ord(
    counts: DataFrame, grid: Grid = Grid(), by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`neighbor_sums` with a ``gi_star`` score column, which is null where undefined."""
    counts = checkpoint(counts)
    return _with_gi_star(neighbor_sums(counts, grid, by), counts, grid, by)


def getis_ord_of_all_cells(counts: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compute :func:`getis_ord` for every grid cell, since an empty cell can still be part of a hotspot."""
    counts = checkpoint(counts)
    sums = block_sums(
        counts, CELL, grid.has_cell(), also=grid.cells(counts.sparkSession)
    )
    return _with_gi_star(neighbor_weights(sums, grid), counts, grid, ())


def top_cells(scores: DataFrame, k: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` cells by score with their ``position``; ties and null scores are ordered by x, y and z."""
    return top_rows(scores, k, [desc("gi_star"), *CELL], by)


def hot_cells(
    pickups: DataFrame,
    grid: Grid = Grid(),
    k: int = 50,
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return the ``k`` occupied cells with the highest Gi*, as ``(*by, position, x, y, z, n, gi_star)``."""
    scores = getis_ord(cell_counts(pickups, grid, by, weight), grid, by)
    return top_cells(scores, k, by).select(*by, "position", *CELL, "n", "gi_star")


def _join_within_bricks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute block sums with a self-join that replicates each cell only to the tiles it borders.

    A tile and its halo contain at most 216 cells, so the join key cannot be skewed.
    """
    tile_size = str(_BRICK_SIDE)
    centers = counts.selectExpr("*", f"{tile_key(CELL, [tile_size] * 3)} AS _tile")
    neighbors = explode_tiles(
        counts.selectExpr(*by, *(f"{name} AS other_{name}" for name in (*CELL, "n"))),
        [
            Extent(f"(other_{axis} - 1)", f"(other_{axis} + 1)", tile_size)
            for axis in CELL
        ],
    )
    is_adjacent = " AND ".join(f"abs({axis} - other_{axis}) <= 1" for axis in CELL)
    pairs = centers.join(neighbors.hint("merge"), [*by, "_tile"]).filter(is_adjacent)
    # Including the join keys in the grouping lets the aggregation reuse the join's shuffle.
    return aggregate(
        pairs.groupBy(*by, "_tile", *CELL, "n"), "sum(other_n) AS block_sum"
    ).drop("_tile")


def _with_gi_star(
    blocks: DataFrame, counts: DataFrame, grid: Grid, by: Sequence[str]
) -> DataFrame:
    moments = grid_statistics(counts, grid, by).selectExpr(
        *by, "struct(mean, stddev) AS _cube"
    )
    blocks = (
        blocks.join(moments, list(by))
        if by
        else blocks.withColumn("_cube", moments.scalar())
    )
    score = stats.getis_ord(
        "block_sum", "block_cells", str(grid.size), "_cube.mean", "_cube.stddev"
    )
    return blocks.selectExpr("* EXCEPT (_cube)", f"{score} AS gi_star")
