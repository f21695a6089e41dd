"""Parse and format polygons as well-known text (WKT), the interchange format of maps and boundary files."""

from __future__ import annotations

from tilewise.functions.geometry import POINT, double
from tilewise.functions.text import BLANKS_PATTERN, NUMBER_PATTERN


def _list_pattern(item: str) -> str:
    return rf"{BLANKS_PATTERN}\({item}(?:,{item})*+\){BLANKS_PATTERN}"


_POLYGON_PATTERN = _list_pattern(
    _list_pattern(rf"{NUMBER_PATTERN}(?<=[\x00-\x20]){NUMBER_PATTERN}")
)
_WKT_PATTERN = rf"{BLANKS_PATTERN}(?i:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON{_list_pattern(_POLYGON_PATTERN)}|(?:MULTI)?POLYGON {BLANKS_PATTERN}EMPTY{BLANKS_PATTERN})"


def snap_to_grid(coordinate: str, units_per_degree: float) -> str:
    """Convert a coordinate to integer grid units, rounding halves up."""
    return f"floor({coordinate} * {double(units_per_degree)} + 0.5D)"


def rings(text: str, units_per_degree: float) -> str:
    """Parse a 2D ``POLYGON`` or ``MULTIPOLYGON`` into rings, or return null for any other text.

    Each ring is an array of vertices rounded with :func:`snap_to_grid`. The closing vertex is optional
    and is dropped if present.
    """
    axes = (
        f"{snap_to_grid(f'double(pair[{index}])', units_per_degree)} AS {axis}"
        for index, axis in enumerate(POINT)
    )
    pairs = r"transform(split(listed, ','), corner -> regexp_extract_all(corner, r'[^\x00-\x20]++', 0))"
    vertices = f"transform({pairs}, pair -> struct({', '.join(axes)}))"
    parsed_rings = rf"transform(regexp_extract_all({text}, r'\(([^()]++)\)', 1), listed -> {vertices})"
    open_ring = (
        "filter(ring, (corner, i) -> i = 0 OR i < size(ring) - 1 OR corner != ring[0])"
    )
    return rf"IF({text} RLIKE r'\A{_WKT_PATTERN}\z', transform({parsed_rings}, ring -> {open_ring}), NULL)"


def polygon_to_wkt(shell_and_holes: str, units_per_degree: float) -> str:
    """Format an array of rings with integer vertices as a WKT ``POLYGON`` in degrees."""
    x, y = (f"corner.{axis} / {double(units_per_degree)}" for axis in POINT)
    ring_text = f"array_join(transform(concat(ring, slice(ring, 1, 1)), corner -> concat({x}, ' ', {y})), ', ')"
    return f"concat('POLYGON ((', array_join(transform({shell_and_holes}, ring -> {ring_text}), '), ('), '))')"
