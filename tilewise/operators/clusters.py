"""Density-based clustering of points (DBSCAN)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tilewise.functions.geometry import (
    POINT,
    Point,
    double,
    max_distance_to_box,
    min_distance_to_box,
)
from tilewise.functions.text import is_finite
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.box_tree import COORDINATE_UNIT, NODE
from tilewise.operators.chains import LinkRule, assign_connected_groups
from tilewise.operators.counting import neighbor_counts
from tilewise.operators.distance_join import (
    planar_axes,
    proximity_join,
    within_distance,
)
from tilewise.runtime import aggregate, checkpoint

_CORE = Point.columns("core_")


def density_clusters(
    points: DataFrame, distance: float, min_neighbors: int
) -> DataFrame:
    """Run exact DBSCAN (Ester et al., 1996) and return ``(point_id, role, cluster_id)``.

    A ``core`` point has at least ``min_neighbors`` points within ``distance``, including itself. Connected
    core points form a cluster, identified by its minimum core point id. A ``border`` point takes the minimum
    cluster id among its core neighbours, so the result does not depend on row order. All other points are
    ``noise``. Points are deduplicated by location, so each location is processed only once.
    """
    points = points.filter(is_finite(*POINT)).select("point_id", *POINT)
    locations = checkpoint(
        aggregate(points.groupBy(*POINT), "min(point_id) AS node", "count(*) AS weight")
    )
    with_counts = checkpoint(neighbor_counts(locations, distance))

    def join_nearby_cores(
        left: DataFrame, core_points: DataFrame, label_col: str
    ) -> DataFrame:
        right = core_points.selectExpr(
            "x AS core_x", "y AS core_y", f"{label_col} AS b"
        )
        return proximity_join(
            left,
            right,
            planar_axes(POINT, _CORE, distance),
            within_distance(POINT, _CORE, distance),
        )

    # All points in a grid cell of side 0.7 * distance are neighbours of each other.
    rule = LinkRule(
        find=lambda left, right: join_nearby_cores(left, right, "node").selectExpr(
            "node AS a", "b"
        ),
        bucket=[
            f"floor({axis} / {double(max(0.7 * distance, COORDINATE_UNIT))})"
            for axis in POINT
        ],
        axes=dict.fromkeys(POINT, COORDINATE_UNIT),
        may_link=f"{min_distance_to_box(POINT, NODE)} <= {double(distance)}",
        all_link=f"{max_distance_to_box(POINT, NODE)} <= {double(distance)}",
    )
    core_points = assign_connected_groups(
        with_counts.filter(f"neighbors >= {min_neighbors}"), rule
    )
    border_points = aggregate(
        join_nearby_cores(
            with_counts.filter(f"neighbors < {min_neighbors}"), core_points, "group_id"
        ).groupBy(*POINT),
        "'border' AS role",
        "min(b) AS cluster_id",
    )
    labels = core_points.selectExpr(
        *POINT, "'core' AS role", "group_id AS cluster_id"
    ).unionByName(border_points)
    return left_join_lookup(points, labels, POINT).selectExpr(
        "point_id", "coalesce(role, 'noise') AS role", "cluster_id"
    )
