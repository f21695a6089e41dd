"""Tile keys, which turn a spatial join into an equi-join.

A point has one key and an extent has the key of every tile it touches. Tile indices are monotonic in the
coordinate, so no matches are missed, and one key per point means the join produces no duplicate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions.geometry import Segment
from tilewise.operators.balanced_join import JoinType, balanced_join
from tilewise.runtime import (
    broadcast_limit,
    checkpoint_with_metrics,
    fits_broadcast,
    spread,
)

# The smallest tile side is 2 ** -20 degrees, about ten centimetres.
MIN_TILE_EXPONENT = -20

# A broadcast side this large can cause high join fan-out, so distribute the other side across all cores.
_HIGH_FANOUT_BYTES = 2 << 20

_LAYER_BIT_OFFSET = 48

# Use only every third level above the median, because each level costs one lookup per point.
_LEVEL_STEP = 3

# Levels below the median can be sparser, as an oversized tile adds comparisons but no row replication.
_FINER_LEVEL_STEP = 6


class Extent(NamedTuple):
    """SQL expressions for a row's bounds and the tile side length along one axis."""

    low: str
    high: str
    side: str


def replication_budget_bytes(spark: SparkSession) -> float:
    """Return the total size up to which a table is worth replicating for finer tiles and fewer false positives."""
    return broadcast_limit(spark) / 8


def tile_key(
    coordinates: Sequence[str], sides: Sequence[str], layer: str | None = None
) -> str:
    """Return SQL for the key of the tile containing a point. Keys are distinct across layers (0 to 65535)."""
    return _pack_tile_key(
        [f"floor({value} / {side})" for value, side in zip(coordinates, sides)], layer
    )


def explode_tiles(
    df: DataFrame, extents: Sequence[Extent], layer: str | None = None
) -> DataFrame:
    """Replicate each row for every tile it touches, adding the join key ``_tile``."""
    index_cols = [f"_index_{axis}" for axis in range(len(extents))]
    for index_col, (low, high, side) in zip(index_cols, extents):
        df = df.selectExpr(
            "*",
            f"explode(sequence(floor({low} / {side}), floor({high} / {side}))) AS {index_col}",
        )
    return df.selectExpr(
        f"* EXCEPT ({', '.join(index_cols)})",
        f"{_pack_tile_key(index_cols, layer)} AS _tile",
    )


def explode_segment_tiles(
    df: DataFrame, segment: Segment, side: str, pad: str
) -> DataFrame:
    """Replicate each row for every tile ``(_column, _band)`` within ``pad`` of its segment."""
    (ax, ay), (bx, by) = segment

    def tile_range(a: str, b: str) -> str:
        return f"sequence(floor((least({a}, {b}) - {pad}) / {side}), floor((greatest({a}, {b}) + {pad}) / {side}))"

    def interpolate_y(x: str, fraction_if_vertical: int) -> str:
        fraction = (
            f"coalesce(try_divide({x} - {ax}, {bx} - {ax}), {fraction_if_vertical})"
        )
        return f"{ay} + ({by} - {ay}) * least(greatest({fraction}, 0), 1)"

    strips = df.selectExpr("*", f"explode({tile_range(ax, bx)}) AS _column").selectExpr(
        "*",
        f"{interpolate_y(f'_column * {side} - {pad}', 0)} AS _enters",
        f"{interpolate_y(f'(_column + 1) * {side} + {pad}', 1)} AS _leaves",
    )
    return strips.selectExpr(
        "* EXCEPT (_enters, _leaves)",
        f"explode({tile_range('_enters', '_leaves')}) AS _band",
    )


def assign_tile_levels(df: DataFrame, level_col: str, finer: bool = False) -> DataFrame:
    """Checkpoint ``df`` and replace the requested level in ``level_col`` with a quantized ``_level``.

    Both are exponents of the tile side length. A row gets the median level, or one at most two below its requested
    level. With ``finer``, it is also at most five above the requested level, which prevents many tiny extents
    from skewing a median-sized tile.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        df, typical=f"int(greatest(median({level_col}), 0))"
    )
    above = f"greatest({level_col} - {metrics.typical}, 0) DIV {_LEVEL_STEP} * {_LEVEL_STEP}"
    below = (
        f"greatest({metrics.typical} - {level_col}, 0) DIV {_FINER_LEVEL_STEP} * {_FINER_LEVEL_STEP}"
        if finer
        else "0"
    )
    return checkpointed.selectExpr(
        f"* EXCEPT ({level_col})",
        f"int({metrics.typical} + {above} - {below}) AS _level",
    )


def join_on_tiles(
    left: DataFrame,
    right: DataFrame,
    right_bytes: float,
    condition: str,
    how: JoinType = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`balanced_join` on ``_tile`` and any ``by`` columns, then drop ``_tile``."""
    if (
        how == "inner"
        and right_bytes >= _HIGH_FANOUT_BYTES
        and fits_broadcast(left.sparkSession, right_bytes)
    ):
        left = spread(left)
    return balanced_join(left, right, ["_tile", *by], right_bytes, condition, how).drop(
        "_tile"
    )


def _pack_tile_key(indices: Sequence[str], layer: str | None) -> str:
    """Pack the low bits of each index into one long, as Spark hashes and sorts a single long fastest.

    Keys of very distant tiles can collide; the exact join condition filters out those false matches.
    """
    bits = (_LAYER_BIT_OFFSET if layer else 63) // len(indices)
    fields = [
        f"shiftleft({index} & {2**bits - 1}L, {bits * axis})"
        for axis, index in enumerate(indices)
    ]
    if layer:
        fields.append(f"shiftleft(CAST({layer} AS BIGINT), {_LAYER_BIT_OFFSET})")
    return f"({' | '.join(fields)})"
