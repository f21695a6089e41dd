"""A packed R-tree for searches where tiling would produce too many candidates.

Rows are sorted along a Z-order curve and each group of 16 is summarised by its bounding box, then each
group of 16 boxes, and so on. A search traverses the tree top-down with one join per level. Because nodes
are grouped by rank, each join has a fan-out of at most 16 regardless of the data distribution, and
the number of joins is logarithmic in the table size.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tilewise.functions.geometry import Box, z_order
from tilewise.operators.balanced_join import balanced_join
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    fits_broadcast,
    spread,
)

# Z-order resolution along a coordinate axis: less than a centimetre for coordinates in degrees.
COORDINATE_UNIT = 2.0**-24

# Bounding box columns of a node in a tree indexed on x and y.
NODE = Box("_low_x", "_low_y", "_high_x", "_high_y")

_RUN_BITS = 4
_SORT_BITS = 60

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_BITS = 33


class BoxTree:
    """A bounding box index over ``items``; ``axes`` maps each indexed column to its resolution.

    Every node has ``_low_<axis>`` and ``_high_<axis>``. Leaves (height 0) are the items themselves,
    with all their columns. Internal nodes have the ``summaries`` instead: aggregates over their items,
    which can use ``_rank``, an item's zero-based position within the node.
    """

    def __init__(
        self, items: DataFrame, axes: Mapping[str, float], summaries: Mapping[str, str]
    ) -> None:
        self._described = [
            *(f"_{bound}_{axis}" for axis in axes for bound in ("low", "high")),
            *summaries,
        ]
        leaves, self._leaf_bytes, rank_bits = _rank_by_z_order(items, axes)
        self.top = max(rank_bits - 1, 0) // _RUN_BITS
        self._leaves = leaves.selectExpr(
            f"* EXCEPT ({', '.join(axes)})",
            *(
                f"{axis} AS _{bound}_{axis}"
                for axis in axes
                for bound in ("low", "high")
            ),
        )
        if self.top:
            shift = f"{_RUN_BITS} * _height"
            members = leaves.selectExpr(
                "*", f"explode(sequence(1, {self.top})) AS _height"
            ).selectExpr(
                "* EXCEPT (_node)",
                f"_node & (shiftleft(1L, {shift}) - 1) AS _rank",
                f"shiftright(_node, {shift}) AS _node",
            )
            nodes = aggregate(
                members.groupBy("_height", "_node"),
                *(f"min({axis}) AS _low_{axis}" for axis in axes),
                *(f"max({axis}) AS _high_{axis}" for axis in axes),
                *(f"{sql} AS {name}" for name, sql in summaries.items()),
            )
            count_exprs = {
                f"height_{height}": f"count_if(_height = {height})"
                for height in self.heights()
            }
            self._nodes, self._sizes = checkpoint_with_metrics(nodes, **count_exprs)

    def heights(self) -> range:
        """Return the node heights from the top level down to the leaves."""
        return range(self.top, -1, -1)

    def at_root(self, probes: DataFrame) -> DataFrame:
        """Start probes at the root. ``explode`` stops Catalyst from constant-folding the ``_node`` join key."""
        return probes.selectExpr("*", "explode(array(0L)) AS _node")

    def descend(self, probes: DataFrame, height: int, condition: str) -> DataFrame:
        """Join each probe to the children of its ``_node`` that satisfy ``condition``.

        ``height`` is the level of the children. In the result, ``_node`` identifies the child.
        """
        if height:
            nodes = self._nodes.filter(f"_height = {height}").drop("_height")
            level_bytes = (
                self._sizes.bytes * self._sizes[f"height_{height}"] / self._sizes.rows
            )
        else:
            nodes = self._leaves
            level_bytes = self._leaf_bytes
        if not fits_broadcast(probes.sparkSession, level_bytes):
            probes = checkpoint(probes)
        children = nodes.selectExpr("*", f"shiftright(_node, {_RUN_BITS}) AS _parent")
        probes = probes.withColumnRenamed("_node", "_parent")
        return balanced_join(
            probes, children, ["_parent"], level_bytes, condition
        ).drop("_parent")

    def cover(self, probes: DataFrame, may_match: str, all_match: str) -> DataFrame:
        """Join each probe to a set of disjoint nodes that covers exactly its matching items.

        ``may_match`` tests whether a node can contain a match, and ``all_match`` whether all its items match.
        The two must agree on leaves. Each summary must have the same name as the item column it aggregates.
        """
        matches = []
        frontier = self.at_root(spread(probes))
        for height in self.heights():
            candidates = self.descend(frontier, height, may_match)
            matches.append(
                (candidates.filter(all_match) if height else candidates).select(
                    *probes.columns, *self._described
                )
            )
            frontier = candidates.filter(f"NOT ({all_match})").select(
                *probes.columns, "_node"
            )
        return reduce(DataFrame.unionByName, matches)


def _rank_by_z_order(
    items: DataFrame, axes: Mapping[str, float]
) -> tuple[DataFrame, int, int]:
    """Return the items with their Z-order rank as ``_node``, their size in bytes, and the rank's bit width.

    Ranks are consecutive within each range partition, and each partition starts at a multiple of a power of
    two. This avoids a second pass and leaves only the last node of each partition underfilled.
    """
    sort_keys = {f"_curve_{i}": sql for i, sql in enumerate(z_order(axes, _SORT_BITS))}
    keyed = items.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in sort_keys.items())
    )
    ordered = keyed.repartitionByRange(*sort_keys, *axes).sortWithinPartitions(
        *sort_keys, *axes
    )
    partition_id = f"shiftright(_id, {_ROW_BITS})"
    offset = f"(_id & {2**_ROW_BITS - 1})"
    numbered, metrics = checkpoint_with_metrics(
        ordered.selectExpr(*items.columns, "monotonically_increasing_id() AS _id"),
        last_piece=f"coalesce(max({partition_id}), 0)",
        last_place=f"coalesce(max({offset}), 0)",
    )
    offset_bits = metrics.last_place.bit_length()
    ranked = numbered.selectExpr(
        *items.columns, f"shiftleft({partition_id}, {offset_bits}) + {offset} AS _node"
    )
    return (
        ranked,
        metrics.bytes + metrics.rows * 8 * len(axes),
        offset_bits + metrics.last_piece.bit_length(),
    )
