"""Find clusters of widely varying density without a radius parameter.

This follows HDBSCAN (Campello, Moulavi and Sander, 2013) on a raster. As the density threshold rises, dense
regions shrink and split to form a hierarchy, and the most stable regions are selected as clusters. Only the
initial count and the final join process every pickup; all other work is bounded by the raster size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tilewise.functions.geometry import POINT, double
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.components import connected_components
from tilewise.operators.grid import SQUARE, Area, Grid, square_counts
from tilewise.runtime import (
    repartition_across_cores,
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)

# A square's density is estimated from the smallest of these windows that contains enough pickups for a
# relative error of about 20%. Each value is a window radius in squares.
_WINDOW_RADII = (1, 2, 4, 8)
_MIN_WINDOW_PICKUPS = 24

# The threshold starts at the lowest measurable density and doubles with each level.
_MIN_DENSITY = _MIN_WINDOW_PICKUPS / (2 * _WINDOW_RADII[-1] + 1) ** 2
_MAX_LEVEL = 64


def variable_density_clusters(
    pickups: DataFrame, raster: Area, min_share: float = 0.004
) -> DataFrame:
    """Return the pickups within the raster, each with its ``cluster_id`` and that cluster's ``edge_density``.

    Clusters are numbered from 1, largest first, and contain at least ``min_share`` of the pickups.
    ``edge_density`` is the density threshold at the cluster boundary, in pickups per square degree. Both
    columns are null for noise.
    """
    counts, metrics = checkpoint_with_metrics(
        square_counts(pickups, raster), total="coalesce(sum(n), 0)"
    )
    members = checkpoint(_regions_by_level(_with_density(counts, raster), raster))
    regions = aggregate(
        members.groupBy("level", "region", "parent"),
        "sum(n) AS pickups",
        "sum(mass) AS mass",
        "min(node) AS node",
    )
    # At most 1 / min_share regions per level are large enough, which bounds the rows collected to the driver.
    candidates = regions.filter(
        f"pickups >= {double(max(min_share * metrics.total, _MIN_WINDOW_PICKUPS))}"
    ).collect()
    selected = sorted(
        _select_stable_clusters(candidates),
        key=lambda region: (-region.pickups, region.node),
    )
    clusters = create_small_dataframe(
        pickups.sparkSession,
        [
            (row.region, cluster_id, _MIN_DENSITY * 2**row.level / raster.step**2)
            for cluster_id, row in enumerate(selected, 1)
        ],
        "region bigint, cluster_id int, edge_density double",
    )
    labels = members.join(clusters, "region").selectExpr(
        "x AS _x", "y AS _y", "cluster_id", "edge_density"
    )
    x, y = raster.square_of(POINT)
    binned_pickups = pickups.filter(raster.holds(POINT)).selectExpr(
        "*", f"{x} AS _x", f"{y} AS _y"
    )
    return left_join_lookup(binned_pickups, labels, ["_x", "_y"]).drop("_x", "_y")


def _with_density(counts: DataFrame, raster: Area) -> DataFrame:
    """Return the squares, including empty ones, that have a measurable ``density`` in pickups per square.

    A square's ``mass`` is its count, capped at the total count of its eight neighbours. This lets an isolated
    high-volume address form a cluster, but prevents one from splitting a dense region that surrounds it.
    """
    squares = (
        raster.squares(counts.sparkSession)
        .join(counts, list(SQUARE), "left")
        .fillna({"n": 0})
    )

    def build_window(order_col: str, partition_col: str, radius: int) -> str:
        return f"OVER (PARTITION BY {partition_col} ORDER BY {order_col} ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"

    strip_sums = squares.selectExpr(
        "*",
        *(f"sum(n) {build_window('x', 'y', r)} AS strip_{r}" for r in _WINDOW_RADII),
    )
    block_sums = strip_sums.selectExpr(
        "*",
        *(
            f"sum(strip_{r}) {build_window('y', 'x', r)} AS block_{r}"
            for r in _WINDOW_RADII
        ),
    )
    density_cases = " ".join(
        f"WHEN block_{r} >= {_MIN_WINDOW_PICKUPS} THEN block_{r} / {(2 * r + 1) ** 2}"
        for r in _WINDOW_RADII
    )
    densities = block_sums.selectExpr(
        *SQUARE,
        "n",
        "least(n, block_1 - n) AS mass",
        f"CASE {density_cases} END AS density",
    )
    return densities.filter("density IS NOT NULL")


def _regions_by_level(squares: DataFrame, raster: Area) -> DataFrame:
    """Label each square, at every level it reaches, with its connected ``region`` and the ``parent`` one level down."""
    node_id = Grid(raster, (0, _MAX_LEVEL)).cell_number()
    max_level = f"greatest(int(log2(density / {double(_MIN_DENSITY)})), 0)"
    levels = squares.selectExpr(
        "* EXCEPT (density)", f"explode(sequence(0, {max_level})) AS z"
    )
    cells = checkpoint(levels.selectExpr("*", f"{node_id} AS node"))
    neighbors = cells.selectExpr(
        "node AS a", "z", "stack(2, x + 1, y, x, y + 1) AS (x, y)"
    )
    edges = neighbors.join(
        cells.selectExpr("node AS b", "x", "y", "z"), ["x", "y", "z"]
    )
    # Edges never cross levels, so partitioning by level lets connected components finish in a single pass.
    labelled = cells.join(
        connected_components(repartition_across_cores(edges, "z")), "node", "left"
    ).selectExpr(
        *SQUARE,
        "n",
        "mass",
        "node",
        "z AS level",
        "coalesce(component, node) AS region",
    )
    return labelled.selectExpr(
        "*", "lag(region) OVER (PARTITION BY x, y ORDER BY level) AS parent"
    )


def _select_stable_clusters(regions: Sequence[Row]) -> list[Row]:
    """Select one branch on every root-to-leaf path by excess of mass: the mass above the branch's starting density.

    A branch runs from one split to the next. As in HDBSCAN, density is measured as an inverse length.
    """
    children = defaultdict(list)
    for region in regions:
        children[region.parent].append(region)

    def select_in_subtree(
        start: Row, is_selectable: bool = True
    ) -> tuple[float, list[Row]]:
        branch = [start]
        while len(children[branch[-1].region]) == 1:
            branch += children[branch[-1].region]
        branch_stability = sum(
            region.mass * 2 ** (region.level / 2) for region in branch
        )
        child_results = [
            select_in_subtree(child) for child in children[branch[-1].region]
        ]
        child_stability = sum(stability for stability, _ in child_results)
        if not child_results or (is_selectable and branch_stability >= child_stability):
            return branch_stability, [start]
        return child_stability, [
            region for _, selected in child_results for region in selected
        ]

    # A single root represents the whole map, so it is only selected if it never splits.
    roots = children[None]
    return [
        region
        for root in roots
        for region in select_in_subtree(root, is_selectable=len(roots) > 1)[1]
    ]
