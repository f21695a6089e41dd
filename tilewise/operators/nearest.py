"""Exact nearest-neighbour joins with no distance limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tilewise.functions.geometry import (
    POINT,
    Box,
    Point,
    double,
    max_distance_to_box,
    min_distance_to_box,
    squared_distance,
    tile_index,
)
from tilewise.functions.text import is_finite
from tilewise.operators.box_tree import COORDINATE_UNIT, NODE, BoxTree
from tilewise.operators.grid import Area
from tilewise.operators.ordering import top_rows
from tilewise.runtime import (
    repartition_across_cores,
    checkpoint,
    checkpoint_with_metrics,
    fits_broadcast,
)

# Above this many distinct sites, candidate lists may cost more than a tree traversal.
MAX_SHORTLISTED_SITES = 2000

# Candidate lists are built for 4 x 4 patches per grid square, by subdividing coarser patches 4 x 4 three times.
_PATCHES_PER_SQUARE, _SPLIT, _SPLITS = 4, 4, 3

_SITE = Point.columns("site.")
_FIRST_SITES = Box.columns("_first_")


def nearest_join(
    points: DataFrame,
    sites: DataFrame,
    k: int,
    point_key: str,
    site_key: str,
    with_ties: bool = False,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites, adding ``site_key``, ``distance`` and ``position``.

    Both keys must be unique, and ties are broken by the lowest ``site_key``. Points traverse a :class:`BoxTree`
    of the sites. The first ``k`` sites of any node give an upper bound on a point's search radius, and the
    tightest bound at each level prunes all but a few nodes, even for a remote point.

    ``with_ties`` requires sites at distinct locations. Equidistant sites then share a position and are all kept.
    """
    valid_sites = sites.filter(is_finite(*POINT)).select(site_key, *POINT)
    tree = BoxTree(
        top_rows(valid_sites, k, [site_key], by=POINT).drop("position"),
        {"x": COORDINATE_UNIT, "y": COORDINATE_UNIT},
        {"_sites": "count(*)"}
        | {
            f"_first_{agg}_{axis}": f"{agg}(IF(_rank < {k}, {axis}, NULL))"
            for agg in ("min", "max")
            for axis in POINT
        },
    )
    frontier = repartition_across_cores(points.filter(is_finite(*POINT)), point_key)
    frontier = tree.at_root(frontier).selectExpr("*", "double('inf') AS _reach")
    min_distance = min_distance_to_box(POINT, NODE)
    for height in tree.heights()[:-1]:
        radius_bound = f"IF(_sites >= {k}, least(_reach, {max_distance_to_box(POINT, _FIRST_SITES)}), _reach)"
        visited = tree.descend(
            frontier, height, f"{min_distance} <= _reach"
        ).selectExpr(
            *points.columns,
            "_node",
            f"{min_distance} AS _gap",
            f"{radius_bound} AS _enough",
        )
        bounded = visited.selectExpr(
            "* EXCEPT (_enough)",
            f"min(_enough) OVER (PARTITION BY {point_key}) AS _reach",
        )
        frontier = bounded.filter("_gap <= _reach").drop("_gap")
    candidates = tree.descend(frontier, 0, f"{min_distance} <= _reach").selectExpr(
        *points.columns, site_key, f"{min_distance} AS distance"
    )
    if with_ties:
        ranked = candidates.selectExpr(
            f"rank() OVER (PARTITION BY {point_key} ORDER BY distance) AS position", "*"
        )
        return ranked.filter(f"position <= {k}")
    return top_rows(candidates, k, ["distance", site_key], by=[point_key])


def with_nearest_distance(points: DataFrame, sites: DataFrame, area: Area) -> DataFrame:
    """Return each point in the area with the ``distance`` to its nearest site, or no rows if there are no sites.

    With few sites, a broadcast join avoids a shuffle: each small patch of the area gets a list of the sites that
    could be nearest to a location in it, and points are compared only against those candidates.
    """
    points = points.filter(area.holds(POINT))
    locations, site_metrics = checkpoint_with_metrics(
        sites.filter(is_finite(*POINT)).select(*POINT).distinct()
    )
    if site_metrics.rows <= MAX_SHORTLISTED_SITES:
        candidate_lists, candidate_metrics = checkpoint_with_metrics(
            _build_candidate_lists(locations, area)
        )
        if fits_broadcast(points.sparkSession, candidate_metrics.bytes):
            patch_size = area.step / _PATCHES_PER_SQUARE
            binned = points.selectExpr(
                "*",
                *(f"{tile_index(axis, patch_size)} AS _patch_{axis}" for axis in POINT),
            )
            nearest = f"sqrt(array_min(transform(_sites, site -> {squared_distance(POINT, _SITE)})))"
            joined = binned.join(broadcast(candidate_lists), ["_patch_x", "_patch_y"])
            return joined.selectExpr(*points.columns, f"{nearest} AS distance")
    with_ids = checkpoint(
        points.selectExpr("*", "monotonically_increasing_id() AS _point")
    )
    nearest = nearest_join(
        with_ids,
        locations.selectExpr("*", "struct(x, y) AS _site"),
        1,
        "_point",
        "_site",
    )
    return nearest.select(*points.columns, "distance")


def _build_candidate_lists(places: DataFrame, area: Area) -> DataFrame:
    """Assign all sites to a few coarse patches, then repeatedly subdivide the patches and prune their candidates."""
    squares_per_patch = _SPLIT**_SPLITS // _PATCHES_PER_SQUARE
    ranges = (
        (low // squares_per_patch, high // squares_per_patch)
        for low, high in (area.x, area.y)
    )
    coarse_grid = Area(area.step * squares_per_patch, *ranges)
    all_sites = places.selectExpr("collect_list(struct(x, y))").scalar()
    patches = (
        coarse_grid.squares(places.sparkSession)
        .withColumn("_sites", all_sites)
        .filter("size(_sites) > 0")
    )
    for level in range(1, _SPLITS + 1):
        patch_size = coarse_grid.step / _SPLIT**level
        center = Point(*(f"(({axis} + 0.5D) * {double(patch_size)})" for axis in POINT))
        distance_sq = squared_distance(center, _SITE)
        subpatches = patches.selectExpr(
            "*", f"explode(sequence(0, {_SPLIT**2 - 1})) AS _part"
        ).selectExpr(
            f"x * {_SPLIT} + int(_part / {_SPLIT}) AS x",
            f"y * {_SPLIT} + pmod(_part, {_SPLIT}) AS y",
            "_sites",
        )
        # Keep a site if, at some corner of the patch, it is at least as close as the site nearest the centre.
        nearest_site = f"array_min(transform(_sites, site -> struct({distance_sq} AS away, site.x, site.y)))"
        margin = (
            f"{double(patch_size)} * (abs(site.x - _best.x) + abs(site.y - _best.y))"
        )
        patches = subpatches.selectExpr(
            "*", f"explode(array({nearest_site})) AS _best"
        ).selectExpr(
            *POINT,
            f"filter(_sites, site -> {distance_sq} <= (_best.away + {margin}) * 1.000001D) AS _sites",
        )
    return patches.withColumnsRenamed({"x": "_patch_x", "y": "_patch_y"})
