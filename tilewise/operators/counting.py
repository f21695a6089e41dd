"""Count spatial join matches without materializing the pairs.

Duplicate points or rectangles are first aggregated into one weighted row. If no tile is skewed after that, a tile
join has few candidates per row and its matches are summed directly. Dense groups of distinct rows are indexed in
a :class:`BoxTree` instead, which uses a node's aggregate weight when the node is entirely within range.
Both strategies are exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tilewise.functions import clock, geometry
from tilewise.functions.geometry import (
    BOUNDS,
    POINT,
    Point,
    double,
    max_distance_to_box,
    min_distance_to_box,
)
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.box_tree import COORDINATE_UNIT, NODE, BoxTree
from tilewise.operators.distance_join import (
    Axis,
    planar_axes,
    proximity_join,
    within_distance,
)
from tilewise.operators.range_join import TiledRectangles
from tilewise.operators.tiles import MIN_TILE_EXPONENT, tile_key
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    shuffle_partitions,
    min_shuffle_partitions,
    total_bytes,
)

# A tile with more distinct rows than this is skewed: scanning it costs more than traversing a tree.
CROWDED_TILE_ROWS = 2000

# Time is bucketed into spans. A location is busy in a span if it has events in more than BUSY_SECONDS distinct seconds.
_SPAN_SECONDS = 256
BUSY_SECONDS = 8

# An event expands to about five rows in a tile join, so a task with this many events sorts about 50 MB.
EVENTS_PER_TASK = 200_000

# Partitioning by span is only balanced if at least this many spans fit in one task.
_SPANS_PER_TASK = 4

_SPAN_START = f"second - pmod(second, {_SPAN_SECONDS}) AS span_start"

CENTER = Point.columns("center_")


def weighted_places(
    points: DataFrame, *other_axes: str, weight: str = "1"
) -> DataFrame:
    """Return one row per distinct finite location, with the total ``weight`` of its rows."""
    return aggregate(
        points.filter(is_finite(*POINT)).groupBy(*POINT, *other_axes),
        f"sum({weight}) AS weight",
    )


def is_crowded(tiled: TiledRectangles) -> bool:
    return tiled.has_tile_above(CROWDED_TILE_ROWS)


def count_in_rectangles(
    points: DataFrame, rectangles: DataFrame, weight: str = "1"
) -> DataFrame:
    """Return the rectangles that contain a point, with the total ``weight`` of their points as ``n``.

    The rectangle rows must be distinct; ``weight`` is an expression over the points.
    """
    matches = _weights_in_regions(
        points.selectExpr(*POINT, f"{weight} AS weight"), rectangles
    )
    return aggregate(matches.groupBy(*rectangles.columns), "sum(weight) AS n")


def with_point_counts(
    rectangles: DataFrame, points: DataFrame, weight: str = "1"
) -> DataFrame:
    """Add ``n`` to every rectangle: the total ``weight`` of the points it contains, or 0 if there are none."""
    counts = count_in_rectangles(
        points, checkpoint(rectangles.select(*BOUNDS).distinct()), weight
    )
    return left_join_lookup(rectangles, counts, BOUNDS).fillna({"n": 0})


def count_in_clipped_circles(
    points: DataFrame, regions: DataFrame, weight: str = "1"
) -> DataFrame:
    """Like :func:`count_in_rectangles`, but points must also be within ``radius`` of the region's centre.

    The centre is given by ``center_x`` and ``center_y``. An infinite radius matches the whole rectangle.
    """
    matches = _weights_in_regions(
        points.selectExpr(*POINT, f"{weight} AS weight"),
        regions,
        holds_point=f"{geometry.distance(POINT, CENTER)} <= radius",
        touches_node=f"{min_distance_to_box(CENTER, NODE)} <= radius",
        holds_node=f"{max_distance_to_box(CENTER, NODE)} <= radius",
    )
    return aggregate(matches.groupBy(*regions.columns), "sum(weight) AS n")


def count_range_pairs(points: DataFrame, rectangles: DataFrame) -> DataFrame:
    """Return a single row ``(n)`` with the number of rows that ``range_join`` would produce."""
    boxes = checkpoint(aggregate(rectangles.groupBy(*BOUNDS), "count(*) AS copies"))
    matches = _weights_in_regions(points.selectExpr(*POINT, "1L AS weight"), boxes)
    return matches.selectExpr("coalesce(sum(copies * weight), 0) AS n")


def count_distance_pairs(
    left: DataFrame, right: DataFrame, distance: float
) -> DataFrame:
    """Return a single row ``(n)`` with the number of rows that ``distance_join`` would produce."""
    places = checkpoint(weighted_places(right))
    matches = _neighbor_weights(
        places if left is right else weighted_places(left),
        places,
        {"partners": distance},
    )
    return matches.selectExpr("coalesce(sum(weight * partners), 0) AS n")


def neighbor_counts(places: DataFrame, distance: float) -> DataFrame:
    """Add ``neighbors`` to each distinct location: the total ``weight`` within ``distance``, including its own."""
    matches = _neighbor_weights(places, places, {"neighbors": distance})
    return aggregate(matches.groupBy(*places.columns), "sum(neighbors) AS neighbors")


def distance_band_counts(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Return the pair counts for Ripley's K as ``(radius, pairs, mean_neighbors)``.

    ``pairs`` counts the unordered pairs of different rows within the radius. All radii share one join.
    """
    places = checkpoint(weighted_places(points))
    bands = {f"band_{index}": radius for index, radius in enumerate(radii)}
    totals = ", ".join(
        f"struct({double(radius)}, coalesce(sum(weight * {band}), 0))"
        for band, radius in bands.items()
    )
    pair_counts = _neighbor_weights(places, places, bands).selectExpr(
        f"inline(array({totals})) AS (radius, ordered_pairs)"
    )
    # The ordered counts include self-pairs and count every other pair twice.
    return pair_counts.withColumn(
        "rows", places.selectExpr("coalesce(sum(weight), 0)").scalar()
    ).selectExpr(
        "radius",
        "greatest(ordered_pairs - rows, 0) DIV 2 AS pairs",
        "try_divide(2 * pairs, rows) AS mean_neighbors",
    )


def space_time_neighbors(
    events: DataFrame, distance: float, seconds: int, key: str
) -> DataFrame:
    """Count the other events within ``distance`` and ``seconds`` of each event, as ``(key, neighbors)``.

    Events with the same location and second are pre-aggregated on both sides of the join. A busy location is reduced
    to one row of prefix sums per span of a few minutes, so counting any interval in the span takes one subtraction.

    Large inputs are evaluated eagerly, with a task count that scales with the input size.
    """
    spark = events.sparkSession
    valid_events = events.filter(f"ts IS NOT NULL AND {is_finite(*POINT)}")
    timed_events, metrics = checkpoint_with_metrics(
        valid_events.selectExpr(key, *POINT, f"{clock.seconds('ts')} AS second")
    )
    num_tasks = math.ceil(metrics.rows / EVENTS_PER_TASK)
    if num_tasks <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return _count_space_time_neighbors(timed_events, distance, seconds, key)
    # An input partition may hold millions of distinct events, so repartition before aggregating. Partition by span,
    # which busy-location detection can reuse, or by all columns if the spans are too skewed.
    with min_shuffle_partitions(spark, num_tasks):
        span_counts = timed_events.selectExpr(_SPAN_START).groupBy("span_start").count()
        partition_by_span = span_counts.filter(
            f"count > {EVENTS_PER_TASK // _SPANS_PER_TASK}"
        ).isEmpty()
        if not partition_by_span:
            timed_events = checkpoint(timed_events.repartition(*timed_events.columns))
        return checkpoint(
            _count_space_time_neighbors(
                timed_events, distance, seconds, key, partition_by_span
            )
        )


def _count_space_time_neighbors(
    events: DataFrame,
    distance: float,
    seconds: int,
    key: str,
    partition_by_span: bool = False,
) -> DataFrame:
    if partition_by_span:
        aggregated = weighted_places(
            events.selectExpr("*", _SPAN_START).repartition("span_start"),
            "second",
            "span_start",
        )
    else:
        aggregated = weighted_places(events, "second").selectExpr("*", _SPAN_START)
    weighted_events, metrics = checkpoint_with_metrics(
        aggregated.selectExpr(
            "*",
            f"count(*) OVER (PARTITION BY x, y, span_start) > {BUSY_SECONDS} AS is_busy",
        ),
        busy="count_if(is_busy)",
    )
    probes = weighted_events.select(*POINT, "second")
    matches = _neighbor_weights(
        probes, weighted_events.filter("NOT is_busy"), {"nearby": distance}, seconds
    )
    if metrics.busy:
        matches = matches.unionByName(
            _neighbor_weights_by_prefix_sums(
                probes, weighted_events.filter("is_busy"), distance, seconds
            )
        )
    totals = aggregate(matches.groupBy(*probes.columns), "sum(nearby) - 1 AS neighbors")
    return left_join_lookup(events, totals, probes.columns).select(key, "neighbors")


def _neighbor_weights_by_prefix_sums(
    probes: DataFrame, busy_events: DataFrame, distance: float, seconds: int
) -> DataFrame:
    """Return a row per probe and busy span in range, with the span's weight within ``seconds`` as ``nearby``."""
    span_window = "OVER (PARTITION BY x, y, span_start ORDER BY second)"
    gap_seconds = f"int(second - coalesce(lag(second) {span_window}, span_start - 1))"
    prefix_runs = busy_events.selectExpr(
        "*", f"array_repeat(sum(weight) {span_window} - weight, {gap_seconds}) AS run"
    )
    other = Point.columns("_other_")
    # Element i of "earlier" is the total weight in the span's first i seconds. The array ends at the span's last event.
    spans, metrics = checkpoint_with_metrics(
        aggregate(
            prefix_runs.withColumnsRenamed(dict(zip(POINT, other))).groupBy(
                *other, "span_start"
            ),
            "flatten(sort_array(collect_list(struct(second, run))).run) AS earlier",
            "sum(weight) AS total",
        )
    )
    half_span = _SPAN_SECONDS // 2
    axes = [
        *planar_axes(POINT, other, distance),
        Axis("second", f"(span_start + {half_span})", seconds + half_span),
    ]
    condition = f"abs(second - span_start - {half_span}) <= {seconds + half_span} AND {within_distance(POINT, other, distance)}"

    def weight_before(time_expr: str) -> str:
        return f"coalesce(get(earlier, int(least(greatest({time_expr} - span_start, 0), {_SPAN_SECONDS}))), total)"

    nearby_expr = f"{weight_before(f'second + {seconds + 1}')} - {weight_before(f'second - {seconds}')} AS nearby"
    return proximity_join(
        probes, spans, axes, condition, right_bytes=metrics.bytes
    ).selectExpr(*probes.columns, nearby_expr)


def _weights_in_regions(
    points: DataFrame,
    regions: DataFrame,
    holds_point: str = "true",
    touches_node: str = "true",
    holds_node: str = "true",
) -> DataFrame:
    """Return region rows with partial ``weight`` values that sum to the weight of the points in each region.

    A region is its rectangle, further restricted by the three predicates.
    """
    tiled = TiledRectangles(regions)
    places = weighted_places(points, weight="weight")
    if not is_crowded(tiled):
        return tiled.join(
            points if tiled.is_small else checkpoint(places), condition=holds_point
        )
    return BoxTree(
        places, dict.fromkeys(POINT, COORDINATE_UNIT), {"weight": "sum(weight)"}
    ).cover(
        tiled.rectangles,
        may_match=f"{geometry.intersects(BOUNDS, NODE)} AND {touches_node}",
        all_match=f"{geometry.covers(BOUNDS, NODE)} AND {holds_node}",
    )


def _neighbor_weights(
    probes: DataFrame,
    places: DataFrame,
    radii: Mapping[str, float],
    seconds: int | None = None,
) -> DataFrame:
    """Return probe rows with a column per radius, whose values sum to the weight within that radius of each probe.

    If ``seconds`` is given, both sides need a ``second`` column and matches must also be that close in time.
    """
    max_offsets = dict.fromkeys(POINT, max(radii.values())) | (
        {} if seconds is None else {"second": seconds}
    )
    tile_sizes = {
        axis: max(offset, 2.0**MIN_TILE_EXPONENT)
        for axis, offset in max_offsets.items()
    }
    tile_expr = tile_key(
        list(tile_sizes), [double(side) for side in tile_sizes.values()]
    )
    places = places.selectExpr(
        *max_offsets, "weight AS _weight", f"{tile_expr} AS _home"
    )
    tile_stats = aggregate(
        places.groupBy("_home"), "count(*) AS _rows", f"{total_bytes(places)} AS _bytes"
    )
    max_tile_rows, size_bytes = tile_stats.selectExpr(
        "coalesce(max(_rows), 0)", "coalesce(sum(_bytes), 0)"
    ).collect()[0]
    if max_tile_rows <= CROWDED_TILE_ROWS:
        return _neighbor_weights_by_tiles(
            probes, places, radii, max_offsets, size_bytes
        )
    flagged = left_join_lookup(
        places, tile_stats.filter(f"_rows > {CROWDED_TILE_ROWS}"), ["_home"]
    )
    sparse_matches = _neighbor_weights_by_tiles(
        probes, flagged.filter("_rows IS NULL"), radii, max_offsets, size_bytes
    )
    units = {
        axis: COORDINATE_UNIT * side / tile_sizes["x"]
        for axis, side in tile_sizes.items()
    }
    tree = BoxTree(
        flagged.filter("_rows IS NOT NULL").select(*max_offsets, "_weight"),
        units,
        {"_weight": "sum(_weight)"},
    )
    return sparse_matches.unionByName(
        _neighbor_weights_by_tree(probes, tree, radii, seconds)
    )


def _neighbor_weights_by_tiles(
    probes: DataFrame,
    places: DataFrame,
    radii: Mapping[str, float],
    max_offsets: Mapping[str, float],
    size: int,
) -> DataFrame:
    other = Point.columns("_other_")
    condition = within_distance(POINT, other, max_offsets["x"])
    if "second" in max_offsets:
        condition = (
            f"abs(second - _other_second) <= {max_offsets['second']} AND {condition}"
        )
    candidates = places.selectExpr(
        "_weight", *(f"{axis} AS _other_{axis}" for axis in max_offsets)
    )
    axes = [
        Axis(axis, f"_other_{axis}", offset) for axis, offset in max_offsets.items()
    ]
    return proximity_join(
        probes, candidates, axes, condition, right_bytes=size
    ).selectExpr(
        *probes.columns,
        *(
            f"IF({within_distance(POINT, other, r)}, _weight, 0) AS {name}"
            for name, r in radii.items()
        ),
    )


def _neighbor_weights_by_tree(
    probes: DataFrame, tree: BoxTree, radii: Mapping[str, float], seconds: int | None
) -> DataFrame:
    may_match = f"{min_distance_to_box(POINT, NODE)} <= _radius"
    all_match = f"{max_distance_to_box(POINT, NODE)} <= _radius"
    if seconds is not None:
        may_match += (
            f" AND greatest(_low_second - second, second - _high_second) <= {seconds}"
        )
        all_match += (
            f" AND greatest(second - _low_second, _high_second - second) <= {seconds}"
        )
    radius_expr = f"explode(array({', '.join(map(double, sorted(set(radii.values()))))})) AS _radius"
    return tree.cover(
        probes.filter(is_finite(*POINT)).selectExpr("*", radius_expr),
        may_match,
        all_match,
    ).selectExpr(
        *probes.columns,
        *(
            f"IF(_radius = {double(r)}, _weight, 0) AS {name}"
            for name, r in radii.items()
        ),
    )
