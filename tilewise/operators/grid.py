"""Grid squares, space-time cells and sparse cubes of per-cell counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions import clock
from tilewise.functions.clock import Period
from tilewise.functions.geometry import POINT, Point, neighbor_offsets, tile_index
from tilewise.functions.text import is_finite
from tilewise.runtime import aggregate

Span = tuple[int, int]

SQUARE = ("x", "y")
CELL = ("x", "y", "z")

# Number of 3x3 blocks that overlap a given block, including itself.
OVERLAPPING_BLOCKS = 25


def _span_length(span: Span) -> int:
    return span[1] - span[0] + 1


def _in_span(index: str, span: Span) -> str:
    return f"{index} >= {span[0]} AND {index} <= {span[1]}"


def _block_length(index: str, span: Span) -> str:
    """Return SQL for the number of indices in the span that are within one step of ``index``."""
    return f"(least({index} + 1, {span[1]}) - greatest({index} - 1, {span[0]}) + 1)"


@dataclass(frozen=True)
class Area:
    """A study area of squares with side ``step``, bounded by two inclusive index ranges.

    A point maps to the square ``floor(coordinate / step)``, using double-precision division. The default is
    New York City: longitude -74.50 to -73.70 and latitude 40.50 to 40.90 in hundredths of a degree.
    """

    step: float = 0.01
    x: Span = (-7450, -7370)
    y: Span = (4050, 4090)

    def __post_init__(self) -> None:
        if not self.step > 0 or min(_span_length(self.x), _span_length(self.y)) < 1:
            raise ValueError(f"{self} needs a positive step and spans that run upwards")

    @property
    def size(self) -> int:
        return _span_length(self.x) * _span_length(self.y)

    def square_of(self, point: Point) -> Point:
        return Point(tile_index(point.x, self.step), tile_index(point.y, self.step))

    def has_square(self, x: str = "x", y: str = "y") -> str:
        return f"({_in_span(x, self.x)} AND {_in_span(y, self.y)})"

    def holds(self, point: Point) -> str:
        """Return a SQL predicate that tests whether the point is inside the area."""
        return f"({is_finite(*point)} AND {self.has_square(*self.square_of(point))})"

    def block_size(self) -> str:
        """Return SQL for the number of in-bounds squares in the 3x3 block around ``(x, y)``."""
        return f"({_block_length('x', self.x)} * {_block_length('y', self.y)})"

    @property
    def neighbor_pairs(self) -> int:
        """The number of ordered pairs of distinct squares that share an edge or a corner."""
        return (3 * _span_length(self.x) - 2) * (
            3 * _span_length(self.y) - 2
        ) - self.size

    def squares(self, spark: SparkSession) -> DataFrame:
        """Return every square in the area as ``(x, y)``."""
        height = _span_length(self.y)
        return spark.range(self.size).selectExpr(
            f"CAST({self.x[0]} + id DIV {height} AS INT) AS x",
            f"CAST({self.y[0]} + id % {height} AS INT) AS y",
        )


@dataclass(frozen=True)
class Grid:
    """A space-time cube defined by an area, an inclusive layer range, and SQL that maps ``ts`` to a layer.

    By default the layer is the day of the month, so all months map to the same 31 layers.
    """

    area: Area = Area()
    z: Span = (1, 31)
    layer: str = "dayofmonth(ts)"

    def __post_init__(self) -> None:
        if _span_length(self.z) < 1:
            raise ValueError(f"{self} needs at least one layer")

    @classmethod
    def by_day_of_year(cls, area: Area = Area()) -> Grid:
        return cls(area, (1, 366), "dayofyear(ts)")

    @classmethod
    def by_day(cls, period: Period, area: Area = Area()) -> Grid:
        """Create a grid with one layer per day of the period, numbered from 1."""
        return cls(area, (1, period.days), period.day_sql("ts"))

    @classmethod
    def by_hour(cls, period: Period, area: Area = Area()) -> Grid:
        """Create a grid with one layer per wall-clock hour of the period, numbered from 0."""
        elapsed = clock.seconds_between(
            f"TIMESTAMP_NTZ '{period.first} 00:00:00'", "ts"
        )
        return cls(
            area, (0, period.days * 24 - 1), f"CAST(floor({elapsed} / 3600) AS INT)"
        )

    @property
    def layers(self) -> int:
        return _span_length(self.z)

    @property
    def size(self) -> int:
        return self.area.size * self.layers

    def has_cell(self) -> str:
        return f"({self.area.has_square()} AND {_in_span('z', self.z)})"

    def block_size(self) -> str:
        """Return SQL for the number of in-bounds cells in the 3x3x3 block around ``(x, y, z)``."""
        return f"({self.area.block_size()} * {_block_length('z', self.z)})"

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return every cell in the grid as ``(x, y, z)``."""
        return self.area.squares(spark).selectExpr(
            "*", f"explode(sequence({self.z[0]}, {self.z[1]})) AS z"
        )

    def cell_number(self) -> str:
        """Return SQL for the zero-based linear index of ``(x, y, z)``, ordered by z, then x, then y."""
        (min_x, _), (min_y, _) = self.area.x, self.area.y
        return f"((z - {self.z[0]}L) * {self.area.size} + (x - {min_x}L) * {_span_length(self.area.y)} + y - {min_y})"


def assign_cells(pickups: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Replace ``x``, ``y`` and ``ts`` with cell indices ``(x, y, z)``, which may fall outside the grid."""
    x, y = grid.area.square_of(POINT)
    valid_pickups = pickups.filter(f"{is_finite(*POINT)} AND ts IS NOT NULL")
    return valid_pickups.selectExpr(
        "* EXCEPT (x, y, ts)", f"{x} AS x", f"{y} AS y", f"{grid.layer} AS z"
    )


def clip_to_grid(cells: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Keep the rows whose cell is in the grid. Bounds apply to indices, so the last cell is fully included."""
    return cells.filter(grid.has_cell())


def assign_squares(points: DataFrame, area: Area = Area()) -> DataFrame:
    """Filter points to the area and replace ``x`` and ``y`` with square indices."""
    x, y = area.square_of(POINT)
    return points.filter(area.holds(POINT)).selectExpr(
        "* EXCEPT (x, y)", f"{x} AS x", f"{y} AS y"
    )


def square_counts(points: DataFrame, area: Area = Area()) -> DataFrame:
    """Return the point count ``(x, y, n)`` for each non-empty square in the area."""
    return aggregate(assign_squares(points, area).groupBy(*SQUARE), "count(*) AS n")


def tile_counts(points: DataFrame, tile_size: float) -> DataFrame:
    """Return the point count ``(x, y, n)`` for each non-empty tile of side ``tile_size``, with no area filter."""
    tiles = points.filter(is_finite(*POINT)).selectExpr(
        *(f"{tile_index(axis, tile_size)} AS {axis}" for axis in POINT)
    )
    return aggregate(tiles.groupBy(*SQUARE), "count(*) AS n")


def cell_counts(
    pickups: DataFrame, grid: Grid = Grid(), by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Sum the integer ``weight`` per occupied cell, returning the sparse cube ``(*by, x, y, z, n)``.

    With map-side partial aggregation, the shuffle is bounded by the grid size rather than the trip count.
    """
    cells = clip_to_grid(assign_cells(pickups, grid), grid)
    return aggregate(cells.groupBy(*by, *CELL), f"sum({weight}) AS n")


def occupied_cells(pickups: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return the distinct grid cells that contain a pickup."""
    return clip_to_grid(assign_cells(pickups, grid), grid).select(*CELL).distinct()


def block_sums(
    counts: DataFrame,
    axes: Sequence[str],
    where: str = "true",
    by: Sequence[str] = (),
    also: DataFrame | None = None,
) -> DataFrame:
    """Return ``(*by, *axes, n, block_sum)``: each cell's count and the sum within one step along the axes.

    Each count is exploded to its neighbors, which avoids a join and scales with the number of occupied cells.
    The result has a row for each cell that satisfies ``where`` and is within one step of an input cell, and for
    each cell in ``also``.
    """
    offset_cols = [f"_step_{axis}" for axis in axes]
    contributions = counts.selectExpr("*", neighbor_offsets(*offset_cols)).selectExpr(
        *by,
        *(f"{axis} + {offset} AS {axis}" for axis, offset in zip(axes, offset_cols)),
        f"IF({' AND '.join(f'{offset} = 0' for offset in offset_cols)}, n, 0) AS own",
        "n AS share",
    )
    contributions = contributions.filter(where)
    if also is not None:
        contributions = contributions.unionByName(
            also.selectExpr(*by, *axes, "0L AS own", "0L AS share")
        )
    return aggregate(
        contributions.groupBy(*by, *axes), "sum(own) AS n", "sum(share) AS block_sum"
    )
