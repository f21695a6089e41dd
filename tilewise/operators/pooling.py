"""Match trips that could share a cab one-to-one, in ascending order of pickup time gap.

The result equals a greedy matching that scans all candidate pairs (links) in order and accepts each pair whose trips
are both unmatched. The number of pairs is quadratic in dense data, so they are never all materialized. Trips in the
same second are matched first, without a join, and the allowed gap then widens in steps. No two trips left unmatched
by a step can share within its gap, so they are sparse, and each has a bounded number of links in the next step
regardless of input density.

Almost all matches depend only on trips that are close in time. Trips are therefore shuffled once into time
partitions and matched locally where possible. Only unresolved trips, at partition boundaries or in dense partitions,
fall back to running the steps as joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilewise.functions.clock import seconds
from tilewise.functions.geometry import Point
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.chunks import expand, expand_in_steps, in_chunks
from tilewise.operators.distance_join import (
    planar_axes,
    proximity_join,
    within_distance,
)
from tilewise.runtime import (
    repartition_across_cores,
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    parallel_tasks,
    register_pickle_by_value,
)

# Approximate growth factor of the allowed gap from one step to the next.
WIDENING = 16

# Approximate number of links that a task holds in memory.
LINKS_PER_TASK = 500_000

# Approximate number of trips per time partition.
TRIPS_PER_STRETCH = 250_000

# A partition that needs more comparisons per trip than this in one step is too dense and falls back to joins.
_MOST_TESTS_PER_TRIP = 200

# Number of low bits of each index in a tile code. Collisions between distant tiles only cost extra comparisons.
_TILE_BITS = 9

_ROUTE = ("x", "y", "dropoff_x", "dropoff_y")
_TAKES = pa.schema([("run", pa.int64()), ("takes", pa.list_(pa.int64()))])

register_pickle_by_value(__name__)


def pool_rides(
    rides: DataFrame, pickup_distance: float, dropoff_distance: float, max_gap: int
) -> DataFrame:
    """Return ``(trip_id, partner_id, gap_seconds)`` for each ride. The last two are null for unmatched rides.

    Two rides can share if their pickups and dropoffs are within the given distances and their pickup times ``ts`` are
    at most ``max_gap`` seconds apart. Pairs are accepted by ascending gap, then lower id, then higher id. ``trip_id``
    must be unique. Rides without an id, a timestamp or finite ``x``, ``y``, ``dropoff_x`` and ``dropoff_y`` are
    dropped.
    """
    if not (
        0 <= pickup_distance < math.inf
        and 0 <= dropoff_distance < math.inf
        and max_gap >= 0
    ):
        raise ValueError("the distances and the gap must be finite and not negative")
    valid_rides = rides.filter(
        f"trip_id IS NOT NULL AND ts IS NOT NULL AND {is_finite(*_ROUTE)}"
    )
    trips = checkpoint(
        valid_rides.selectExpr(
            "bigint(trip_id) AS trip_id", f"{seconds('ts')} AS second", *_ROUTE
        )
    )
    distances = (pickup_distance, dropoff_distance)
    partitioned = trips.repartitionByRange(
        parallel_tasks(rides.sparkSession), "second", "trip_id"
    )
    match_trips = partial(
        _match_time_partitions,
        distances=distances,
        max_gap=max_gap,
        rows=TRIPS_PER_STRETCH,
    )
    schema = f"trip_id bigint, partner_id bigint, gap bigint, second bigint, {' double, '.join(_ROUTE)} double"
    local_results = checkpoint(
        partitioned.sortWithinPartitions("second", "trip_id").mapInArrow(
            match_trips, schema
        )
    )
    unresolved = local_results.filter("second IS NOT NULL").select(*trips.columns)
    resolved = local_results.filter("second IS NULL").select(
        "trip_id", "partner_id", "gap"
    )
    pooled = resolved.unionByName(
        _pool_by_joins(checkpoint(unresolved), distances, max_gap)
    )
    return pooled.selectExpr("trip_id", "partner_id", "int(gap) AS gap_seconds")


def _match_time_partitions(
    batches: Iterator[pa.RecordBatch],
    distances: tuple[float, float],
    max_gap: int,
    rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each trip with its partner and gap, if any. Only unresolved trips keep their ``second`` and route."""
    for chunk in in_chunks(batches, rows):
        ids, times, *route = (column.to_numpy() for column in chunk.columns)
        partners, is_resolved = _match_within_partition(
            ids, times, np.array(route, float), distances, max_gap
        )
        match_cols = [
            pa.array(values, mask=partners < 0)
            for values in (ids[partners], abs(times[partners] - times))
        ]
        trip_cols = [
            pa.array(values, mask=is_resolved)
            for values in (times, *np.array(route, float))
        ]
        yield pa.record_batch(
            [ids, *match_cols, *trip_cols],
            names=["trip_id", "partner_id", "gap", "second", *_ROUTE],
        )


def _match_within_partition(
    ids: np.ndarray,
    times: np.ndarray,
    routes: np.ndarray,
    distances: tuple[float, float],
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Match a partition's time-sorted trips. Return each trip's partner index (or -1) and whether it is resolved.

    An unmatched trip may have a match in another partition once the gap reaches its margin, the time to the nearest
    partition boundary. Each of its later links then marks the other trip as unresolved too.
    """
    margins = np.minimum(times - times[0], times[-1] - times).tolist()
    partners = [-1] * len(ids)
    for gap_limit in (0, *_widening_gaps(max_gap)):
        unmatched = np.flatnonzero(np.array(partners) < 0)
        links = _find_candidate_pairs(
            times[unmatched], routes[:, unmatched], distances, gap_limit
        )
        if links is None:
            margins = [0] * len(ids)
            break
        a, b = unmatched[links]
        gaps = times[b] - times[a]
        order = np.lexsort(
            (np.maximum(ids[a], ids[b]), np.minimum(ids[a], ids[b]), gaps)
        )
        for i, j, gap in zip(*(memoryview(values[order]) for values in (a, b, gaps))):
            if partners[i] < 0 and partners[j] < 0:
                if gap < margins[i] and gap < margins[j]:
                    partners[i], partners[j] = j, i
                else:
                    margins[i] = margins[j] = 0
    partners = np.array(partners)
    return partners, (partners >= 0) | (np.array(margins) > max_gap)


def _find_candidate_pairs(
    times: np.ndarray, routes: np.ndarray, distances: tuple[float, float], gap: int
) -> np.ndarray | None:
    """Return the earlier and later row indices of pairs that can share within ``gap`` seconds, or None if too dense."""
    num_trips, mask = len(times), 2**_TILE_BITS - 1
    min_tiles, tiles, max_tiles = _tiles(routes.T, distances)
    keys = np.sort(
        ((tiles & mask) << _TILE_BITS * np.arange(4)[::-1]).sum(axis=1) * num_trips
        + np.arange(num_trips)
    )
    rows_by_tile = keys % max(num_trips, 1)
    rows = rows_by_tile
    codes = np.zeros(num_trips, np.int64)
    for low, high in zip(min_tiles.T, max_tiles.T):
        source_indices, tile_indices = expand(
            np.arange(len(rows)), low[rows], high[rows] + 1
        )
        rows = rows[source_indices]
        codes = codes[source_indices] << _TILE_BITS | tile_indices & mask
    starts = keys.searchsorted(codes * num_trips + rows + 1)
    stops = keys.searchsorted(
        codes * num_trips + times.searchsorted(times + gap, "right")[rows]
    )
    if (stops - starts).sum() > _MOST_TESTS_PER_TRIP * num_trips:
        return None
    pairs = []
    remaining_capacity = LINKS_PER_TASK + WIDENING * num_trips
    for a, b in expand_in_steps(rows, starts, stops):
        b = rows_by_tile[b]
        for (x, y), distance in zip((routes[:2], routes[2:]), distances):
            with np.errstate(over="ignore"):
                is_close = np.sqrt((x[a] - x[b]) ** 2 + (y[a] - y[b]) ** 2) <= distance
            a, b = a[is_close], b[is_close]
        pairs.append([a, b])
        remaining_capacity -= len(a)
        if remaining_capacity < 0:
            return None
    return np.hstack(pairs)


def _tiles(routes: np.ndarray, distances: tuple[float, float]) -> np.ndarray:
    """Return the lowest, containing and highest tile index within the search radius, for each route and axis."""
    radius = np.repeat(distances, 2) * 1.000000001 + 1e-9
    with np.errstate(over="ignore"):
        tile_indices = np.floor(
            np.stack([routes - radius, routes, routes + radius]) / (4 * radius)
        )
    return tile_indices.clip(-(2**62), 2**62).astype(np.int64)


def _pool_by_joins(
    trips: DataFrame, distances: tuple[float, float], max_gap: int
) -> DataFrame:
    """Return ``(trip_id, partner_id, gap)`` for each trip using joins, at any density or dependency chain length."""
    unmatched = trips
    step_matches = [_pair_simultaneous(trips, distances)]
    for gap in _widening_gaps(max_gap):
        unmatched, metrics = checkpoint_with_metrics(
            unmatched.join(step_matches[-1], "trip_id", "left_anti")
        )
        step_matches.append(
            _match_greedily(
                _build_candidate_links(unmatched, metrics.bytes, distances, gap)
            )
        )
    matches = reduce(DataFrame.unionByName, step_matches)
    return trips.join(matches, "trip_id", "left").select("trip_id", "partner_id", "gap")


def _widening_gaps(max_gap: int) -> list[int]:
    return [*_widening_gaps(max_gap // WIDENING), max_gap] if max_gap else []


def _pair_simultaneous(trips: DataFrame, distances: tuple[float, float]) -> DataFrame:
    """Return the accepted pairs with a gap of 0, in both directions.

    A run is a sequence of consecutive trips, ordered by id, with the same second and route. Its first trips match
    those left waiting by earlier runs and the rest are paired consecutively, so matching needs only one row per run.
    Runs are detected within id ranges, which spreads a large group of duplicates across many tasks.
    """
    route = f"struct({', '.join(_ROUTE)})"
    window = "OVER (PARTITION BY piece, second ORDER BY trip_id)"
    partitioned = checkpoint(
        trips.repartitionByRange("second", "trip_id").selectExpr(
            "*", "spark_partition_id() AS piece"
        )
    )
    run_members = checkpoint(
        partitioned.selectExpr(
            "*",
            f"lag(trip_id) {window} AS previous_id",
            f"row_number() {window} AS number",
            f"NOT {route} <=> lag({route}) {window} AS starts",
        ).selectExpr(
            "* EXCEPT (piece, number, starts)",
            f"max(IF(starts, trip_id, NULL)) {window} AS run",
            f"number - max(IF(starts, number, NULL)) {window} AS place",
        )
    )
    runs = aggregate(
        run_members.groupBy("second", "run", *_ROUTE),
        "count(*) AS length",
        "max(trip_id) AS last_id",
    )
    # The only run in a given second has no waiting trips to match, so it can skip the Python UDF.
    run_matches = (
        repartition_across_cores(runs, "second")
        .selectExpr("*", "count(*) OVER (PARTITION BY second) > 1 AS has_company")
        .filter("has_company")
        .sortWithinPartitions("second", "run")
        .mapInArrow(
            partial(_match_waiting_trips, distances=distances),
            "run bigint, takes array<bigint>",
        )
    )
    offset = "(place - coalesce(array_size(takes), 0))"
    pairs = left_join_lookup(
        run_members.select("trip_id", "previous_id", "run", "place"),
        run_matches,
        ["run"],
    ).selectExpr(
        "trip_id",
        f"IF({offset} % 2 = 1, previous_id, get(takes, place)) AS partner_id",
        "0L AS gap",
    )
    return checkpoint(_symmetrize_pairs(pairs.filter("partner_id IS NOT NULL")))


def _match_waiting_trips(
    batches: Iterator[pa.RecordBatch], distances: tuple[float, float]
) -> Iterator[pa.RecordBatch]:
    """Yield the waiting trips matched to each run, lowest id first. Runs with no such matches are omitted.

    Only the waiting trips of the current second are kept in memory, indexed by route tile. No two of them can share,
    so each tile holds few trips.
    """
    waiting, current_second = {}, None
    for batch in batches:
        routes = np.column_stack([batch[name].to_numpy() for name in _ROUTE])
        min_tiles, tiles, max_tiles = _tiles(routes, distances)
        runs = zip(
            *(
                batch[name].to_pylist()
                for name in ("second", "run", "length", "last_id")
            )
        )
        tiled_routes = zip(
            routes.tolist(),
            min_tiles.tolist(),
            tiles.tolist(),
            (max_tiles + 1).tolist(),
        )
        matches = []
        for (second, run, length, last_id), (route, start, route_tile, stop) in zip(
            runs, tiled_routes
        ):
            if second != current_second:
                waiting, current_second = {}, second
            partners = sorted(
                (trip_id, tile)
                for tile in (product(*map(range, start, stop)) if waiting else ())
                for trip_id, other_route in waiting.get(tile, {}).items()
                if _can_share(route, other_route, distances)
            )[:length]
            for trip_id, tile in partners:
                del waiting[tile][trip_id]
            if partners:
                matches.append(
                    {"run": run, "takes": [trip_id for trip_id, _ in partners]}
                )
            if (length - len(partners)) % 2:
                waiting.setdefault(tuple(route_tile), {})[last_id] = route
        yield pa.RecordBatch.from_pylist(matches, _TAKES)


def _can_share(
    route: list[float], other_route: list[float], distances: tuple[float, float]
) -> bool:
    dx, dy, end_dx, end_dy = (a - b for a, b in zip(route, other_route))
    return (
        math.sqrt(dx * dx + dy * dy) <= distances[0]
        and math.sqrt(end_dx * end_dx + end_dy * end_dy) <= distances[1]
    )


def _build_candidate_links(
    trips: DataFrame, size_bytes: int, distances: tuple[float, float], gap: int
) -> DataFrame:
    """Return ``(trip_id, partner_id, gap, second)`` for trips that can share and are 1 to ``gap`` seconds apart.

    Each link is emitted in both directions.
    """
    earlier = trips.selectExpr("*", f"floor(second / {gap}D) AS slot")
    later = trips.selectExpr(
        *(f"{name} AS later_{name}" for name in trips.columns),
        f"explode(array(floor(second / {gap}D) - 1, floor(second / {gap}D))) AS slot",
    )
    endpoints = [
        (Point.columns(prefix), Point.columns(f"later_{prefix}"), distance)
        for prefix, distance in zip(("", "dropoff_"), distances)
    ]
    axes = [axis for end in endpoints for axis in planar_axes(*end)]
    join_condition = " AND ".join(
        [
            f"later_second > second AND later_second <= second + {gap}",
            *(within_distance(*end) for end in endpoints),
        ]
    )
    return proximity_join(
        earlier, later, axes, join_condition, right_bytes=3 * size_bytes, by=["slot"]
    ).selectExpr(
        "stack(2, trip_id, later_trip_id, second, later_trip_id, trip_id, later_second)"
        " AS (trip_id, partner_id, second)",
        "later_second - second AS gap",
    )


def _match_greedily(links: DataFrame) -> DataFrame:
    """Run greedy matching and return the accepted links in both directions.

    Each task receives all links of the trips in a time partition and resolves those that do not depend on another
    partition, however long the dependency chain. A link is accepted when both trips propose it, which always holds
    for the first link overall. The few unresolved links carry over to the next pass, which uses wider time ranges.
    """
    links, link_metrics = checkpoint_with_metrics(links)
    pass_matches = [links.select("trip_id", "partner_id", "gap").filter("false")]
    min_partitions = links.sparkSession.sparkContext.defaultParallelism
    while link_metrics.rows:
        num_partitions = max(
            min_partitions, math.ceil(link_metrics.rows / LINKS_PER_TASK)
        )
        partitioned = links.repartitionByRange(
            num_partitions, "second", "trip_id"
        ).select("trip_id", "partner_id", "gap")
        proposals = partitioned.mapInArrow(
            _propose_matches, "trip_id bigint, partner_id bigint, gap bigint"
        ).selectExpr(
            "least(trip_id, partner_id) AS low",
            "greatest(trip_id, partner_id) AS high",
            "gap",
            "trip_id AS claimant",
        )
        proposed_pairs = aggregate(
            proposals.groupBy("low", "high", "gap"),
            "min(claimant) < max(claimant) AS mutual",
        )
        accepted = checkpoint(
            _symmetrize_pairs(
                proposed_pairs.filter("mutual").selectExpr(
                    "low AS trip_id", "high AS partner_id", "gap"
                )
            )
        )
        pass_matches.append(accepted)
        for join_key in ("trip_id", "partner_id"):
            links = links.join(accepted.select(join_key), join_key, "left_anti")
        links, link_metrics = checkpoint_with_metrics(links)
        min_partitions = 1
    return reduce(DataFrame.unionByName, pass_matches)


def _propose_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each trip in the partition, yield its first link whose partner is not known to have an earlier match."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    trips, partners, gaps = (column.to_numpy() for column in links.columns)
    # The two directions of a link are adjacent in this sort order if both are in the partition.
    order = np.lexsort((np.maximum(trips, partners), np.minimum(trips, partners), gaps))
    proposals, matched, rows = {}, set(), []
    for row, trip, partner in zip(
        order.tolist(), trips[order].tolist(), partners[order].tolist()
    ):
        if trip not in proposals and partner not in matched:
            proposals[trip] = partner
            rows.append(row)
            if proposals.get(partner) == trip:
                matched.update((trip, partner))
    yield from links.take(pa.array(rows, pa.int64())).to_batches()


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, trip_id, partner_id, partner_id, trip_id) AS (trip_id, partner_id)",
        "gap",
    )
