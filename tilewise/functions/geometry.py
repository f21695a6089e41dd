"""Planar and spherical geometry on doubles. Boundaries are inclusive and coordinates do not wrap around."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping
from itertools import product
from typing import NamedTuple

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def double(value: float) -> str:
    """Format a finite number as a double literal. A bare ``0.01`` would be a decimal and divide differently."""
    if not math.isfinite(value):
        raise ValueError(f"expected a finite number, got {value!r}")
    return f"({float(value)!r}D)"


class Point(NamedTuple):
    """SQL expressions for a point's coordinates."""

    x: str
    y: str

    @classmethod
    def columns(cls, prefix: str = "") -> Point:
        return cls(prefix + "x", prefix + "y")

    @classmethod
    def at(cls, x: float, y: float) -> Point:
        return cls(double(x), double(y))


class Box(NamedTuple):
    """SQL expressions for a rectangle's minimum and maximum bounds."""

    min_x: str
    min_y: str
    max_x: str
    max_y: str

    @classmethod
    def columns(cls, prefix: str = "") -> Box:
        return cls(*(prefix + name for name in cls._fields))

    @classmethod
    def between(cls, x1: float, y1: float, x2: float, y2: float) -> Box:
        """Build a box from two opposite corners, given in any order."""
        (min_x, max_x), (min_y, max_y) = sorted((x1, x2)), sorted((y1, y2))
        return cls(*map(double, (min_x, min_y, max_x, max_y)))

    @classmethod
    def around(cls, center: Point, radius: str) -> Box:
        """Build a box containing every point whose computed distance from ``center`` is at most ``radius``."""
        pad = pad_radius(radius)
        return cls(
            *(finite(f"{axis} {sign} {pad}") for sign in "-+" for axis in center)
        )


class Segment(NamedTuple):
    """SQL expressions for a line segment's endpoints."""

    a: Point
    b: Point

    @classmethod
    def columns(cls, prefix: str = "") -> Segment:
        return cls(*(Point(f"{prefix}x{end}", f"{prefix}y{end}") for end in (1, 2)))

    @property
    def bounds(self) -> Box:
        return Box(
            *(
                f"{func}({a}, {b})"
                for func in ("least", "greatest")
                for a, b in zip(self.a, self.b)
            )
        )


# The point and rectangle columns that operators expect.
POINT = Point.columns()
BOUNDS = Box.columns()


def finite(value: str) -> str:
    """Clamp the value to the finite double range in case it has overflowed."""
    return f"greatest(least({value}, {double(sys.float_info.max)}), {double(-sys.float_info.max)})"


def pad_radius(radius: str) -> str:
    """Pad ``radius`` enough to cover rounding error and underflow in :func:`distance`."""
    return f"({radius} * 1.000000001D + 1e-150D)"


def contains(box: Box, point: Point) -> str:
    return (
        f"({point.x} >= {box.min_x} AND {point.x} <= {box.max_x}"
        f" AND {point.y} >= {box.min_y} AND {point.y} <= {box.max_y})"
    )


def covers(outer: Box, inner: Box) -> str:
    return (
        f"({inner.min_x} >= {outer.min_x} AND {inner.max_x} <= {outer.max_x}"
        f" AND {inner.min_y} >= {outer.min_y} AND {inner.max_y} <= {outer.max_y})"
    )


def intersects(a: Box, b: Box) -> str:
    return (
        f"({a.min_x} <= {b.max_x} AND {b.min_x} <= {a.max_x}"
        f" AND {a.min_y} <= {b.max_y} AND {b.min_y} <= {a.max_y})"
    )


def intersection(a: Box, b: Box) -> Box:
    """Return the intersection of two boxes, assuming they intersect."""
    return Box(
        f"greatest({a.min_x}, {b.min_x})",
        f"greatest({a.min_y}, {b.min_y})",
        f"least({a.max_x}, {b.max_x})",
        f"least({a.max_y}, {b.max_y})",
    )


def area(box: Box) -> str:
    return f"(({box.max_x} - {box.min_x}) * ({box.max_y} - {box.min_y}))"


def turn(segment: Segment, point: Point) -> str:
    """Return twice the triangle's signed area: positive if the point is left of the segment, 0 if collinear."""
    a, b = segment
    return f"(({b.x} - {a.x}) * ({point.y} - {a.y}) - ({b.y} - {a.y}) * ({point.x} - {a.x}))"


def is_left_when_nudged(segment: Segment, point: Point, backwards: bool = False) -> str:
    """Test whether an integer point is left of the segment, breaking ties by symbolic perturbation.

    The point is perturbed east, and north by a much smaller amount, so it is never collinear with the segment
    (Edelsbrunner and Mücke, 1990). ``backwards`` reverses the perturbation.
    """
    (ax, ay), (bx, by) = reversed(segment) if backwards else segment
    return f"({turn(segment, point)} >= IF({by} < {ay} OR {by} = {ay} AND {bx} > {ax}, 0, 1))"


def squared_distance(a: Point, b: Point) -> str:
    dx, dy = f"({a.x} - {b.x})", f"({a.y} - {b.y})"
    return f"({dx} * {dx} + {dy} * {dy})"


def distance(a: Point, b: Point) -> str:
    """Return the Euclidean distance. Use this for radius checks; comparing squares differs at the boundary."""
    return f"sqrt{squared_distance(a, b)}"


def segment_distance(point: Point, segment: Segment) -> str:
    """Return the Euclidean distance to the closest point on a segment, which may have zero length."""
    offset, span = (
        Point(*(f"double({coord} - {origin})" for coord, origin in zip(end, segment.a)))
        for end in (point, segment.b)
    )
    projection = f"try_divide({offset.x} * {span.x} + {offset.y} * {span.y}, {span.x} * {span.x} + {span.y} * {span.y})"
    fraction = f"least(greatest({projection}, 0D), 1D)"
    return f"sqrt(pow({offset.x} - {fraction} * {span.x}, 2) + pow({offset.y} - {fraction} * {span.y}, 2))"


def min_distance_to_box(point: Point, box: Box) -> str:
    """Return a lower bound on the :func:`distance` to any point in the box. The bound holds under rounding."""
    dx = f"greatest({box.min_x} - {point.x}, {point.x} - {box.max_x}, 0D)"
    dy = f"greatest({box.min_y} - {point.y}, {point.y} - {box.max_y}, 0D)"
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def max_distance_to_box(point: Point, box: Box) -> str:
    """Return an upper bound on the :func:`distance` to any point in the box. The bound holds under rounding."""
    dx = f"greatest({point.x} - {box.min_x}, {box.max_x} - {point.x})"
    dy = f"greatest({point.y} - {box.min_y}, {box.max_y} - {point.y})"
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def is_valid_lon_lat(point: Point) -> str:
    """Test whether the point is a valid longitude and latitude."""
    return f"(abs({point.x}) <= 180 AND abs({point.y}) <= 90)"


def unit_vector(point: Point) -> tuple[str, str, str]:
    """Convert a longitude and latitude to Cartesian coordinates on the unit sphere."""
    lon = f"radians({point.x})"
    lat = f"radians({point.y})"
    return f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"


def tile_index(coordinate: str, tile_size: float) -> str:
    """Compute ``floor(coordinate / tile_size)`` in doubles, clamped to the int range to avoid overflow."""
    return f"IF({coordinate} IS NULL, NULL, {_clamp_to_int(f'floor({coordinate} / {double(tile_size)})')})"


def _clamp_to_int(index: str) -> str:
    return f"CAST(greatest(least({index}, {_INT_MAX}), {_INT_MIN}) AS INT)"


def neighbor_offsets(*names: str, max_offset: int = 1) -> str:
    """Build a SQL generator with one row per offset of up to ``max_offset`` tiles along the named axes."""
    offsets = product(range(-max_offset, max_offset + 1), repeat=len(names))
    rows = ", ".join(f"struct({', '.join(map(str, offset))})" for offset in offsets)
    return f"inline(array({rows})) AS ({', '.join(names)})"


def z_order(resolutions: Mapping[str, float], bits: int) -> list[str]:
    """Build Z-order sort keys, which cluster nearby rows together.

    ``resolutions`` maps each of two to five axes to its resolution. Each axis is quantized to ``bits`` bits
    centered on zero, and out-of-range values are clamped. The bits are interleaved by parsing each value's
    binary digits in base ``2 ** axes``, which leaves room for the bits of the other axes.
    """
    half = 2 ** (bits - 1)
    indices = [
        f"(greatest(least(floor({axis} / {double(resolution)}), {half - 1}L), {-half}L) + {half}L)"
        for axis, resolution in resolutions.items()
    ]
    chunk_bits = 62 // len(indices)
    return [
        " + ".join(
            f"shiftleft(CAST(conv(bin(shiftright({index}, {shift}) & {2**chunk_bits - 1}L),"
            f" {2 ** len(indices)}, 10) AS BIGINT), {bit_offset})"
            for bit_offset, index in enumerate(indices)
        )
        for shift in reversed(range(0, bits, chunk_bits))
    ]
