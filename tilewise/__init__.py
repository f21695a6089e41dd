"""Spatial queries and spatiotemporal hot spot analysis on Spark.

The core operators are exported here. See the subpackages for the rest: ``operators`` for further analyses,
``sources`` and ``jobs`` for files and stored tables, ``streaming``, ``models``, and ``plans`` for
predefined queries over a directory of raw tables.
"""

from tilewise.functions.clock import Period
from tilewise.functions.sql import register_functions, register_join_functions
from tilewise.operators.as_of import as_of_join
from tilewise.operators.clipping import clip_segments, polygon_traffic
from tilewise.operators.counting import count_distance_pairs, count_range_pairs
from tilewise.operators.differences import bag_difference
from tilewise.operators.distance_join import distance_join, great_circle_join
from tilewise.operators.filters import (
    count_matches,
    distance_query,
    nearest_points,
    range_query,
)
from tilewise.operators.grid import (
    Area,
    Grid,
    assign_cells,
    cell_counts,
    clip_to_grid,
    occupied_cells,
)
from tilewise.operators.histories import encounters, point_history, vacancies
from tilewise.operators.hotspots import (
    getis_ord,
    grid_statistics,
    hot_cells,
    neighbor_sums,
    neighbor_weights,
    top_cells,
)
from tilewise.operators.hulls import convex_hulls
from tilewise.operators.intervals import interval_join, overlap_counts, slot_loads
from tilewise.operators.json_profile import json_profile
from tilewise.operators.nearest import nearest_join
from tilewise.operators.outlines import hot_areas
from tilewise.operators.overlay import apportion, polygon_measures, polygon_overlay
from tilewise.operators.polygons import (
    intersecting_polygons,
    polygon_join,
    polygon_zone_counts,
    prepare_polygons,
    snap,
)
from tilewise.operators.prepare import (
    prepare_pickups,
    prepare_points,
    prepare_rectangles,
)
from tilewise.operators.range_join import range_join
from tilewise.operators.timelines import (
    intersect_intervals,
    merge_intervals,
    subtract_intervals,
)
from tilewise.operators.zones import hot_zones, order_zones, zone_counts
from tilewise.sources.reports import write_count_report, write_ordered_csv
from tilewise.sources.text_files import (
    read_points,
    read_polygons,
    read_rectangles,
    read_trips,
)

__all__ = [
    "Area",
    "Grid",
    "Period",
    "apportion",
    "as_of_join",
    "assign_cells",
    "bag_difference",
    "cell_counts",
    "clip_segments",
    "clip_to_grid",
    "convex_hulls",
    "count_distance_pairs",
    "count_matches",
    "count_range_pairs",
    "distance_join",
    "distance_query",
    "encounters",
    "getis_ord",
    "great_circle_join",
    "grid_statistics",
    "hot_areas",
    "hot_cells",
    "hot_zones",
    "intersect_intervals",
    "intersecting_polygons",
    "interval_join",
    "json_profile",
    "merge_intervals",
    "nearest_join",
    "nearest_points",
    "neighbor_sums",
    "neighbor_weights",
    "occupied_cells",
    "order_zones",
    "overlap_counts",
    "point_history",
    "polygon_join",
    "polygon_measures",
    "polygon_overlay",
    "polygon_traffic",
    "polygon_zone_counts",
    "prepare_pickups",
    "prepare_points",
    "prepare_polygons",
    "prepare_rectangles",
    "range_join",
    "range_query",
    "read_points",
    "read_polygons",
    "read_rectangles",
    "read_trips",
    "register_functions",
    "register_join_functions",
    "slot_loads",
    "snap",
    "subtract_intervals",
    "top_cells",
    "vacancies",
    "write_count_report",
    "write_ordered_csv",
    "zone_counts",
]
