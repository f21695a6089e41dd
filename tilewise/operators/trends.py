"""Temporal hot spot analysis: trends, stability, connected regions and space-time clusters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tilewise.functions import clock
from tilewise.functions.clock import Period
from tilewise.functions.geometry import neighbor_offsets, double
from tilewise.functions.stats import CRITICAL_SCORE
from tilewise.operators.components import connected_components
from tilewise.operators.grid import (
    CELL,
    OVERLAPPING_BLOCKS,
    SQUARE,
    Area,
    Grid,
    block_sums,
    cell_counts,
)
from tilewise.operators.hotspots import getis_ord_of_all_cells, hot_cells
from tilewise.operators.ordering import top_rows
from tilewise.runtime import repartition_across_cores, aggregate, checkpoint


def hot_spot_trends(
    counts: DataFrame, grid: Grid, critical_score: float = CRITICAL_SCORE
) -> DataFrame:
    """Run a Mann-Kendall test on the Gi* series of each square that is hot in at least one layer.

    The result is ``(x, y, hot_days, s, trend_z, trend)``, where ``trend`` is ``rising``, ``falling`` or
    ``steady``. A series has one score per layer, so its length does not grow with the data.
    """
    num_days = grid.layers
    threshold = double(critical_score)
    scores = getis_ord_of_all_cells(counts, grid).selectExpr(
        *CELL,
        "gi_star",
        f"CAST(count_if(gi_star >= {threshold}) OVER (PARTITION BY x, y) AS INT) AS hot_days",
    )
    series = aggregate(
        scores.filter("hot_days > 0").groupBy(*SQUARE, "hot_days"),
        "sort_array(collect_list(struct(z, gi_star))).gi_star AS series",
    )
    per_day = series.selectExpr("*", "posexplode(series) AS (day, score)").selectExpr(
        *SQUARE,
        "hot_days",
        "aggregate(slice(series, 1, day), 0D, (so_far, earlier) -> so_far + sign(score - earlier)) AS signs",
        "day - size(array_remove(slice(series, 1, day), score)) AS equals",
    )
    # Tie correction: a score equal to k earlier ones adds 6k(k + 2), which sums to t(t - 1)(2t + 5) over t ties.
    sums = aggregate(
        per_day.groupBy(*SQUARE, "hot_days"),
        "CAST(sum(signs) AS INT) AS s",
        "sum(6L * equals * (equals + 2)) AS ties",
    )
    variance = f"({num_days * (num_days - 1) * (2 * num_days + 5)} - ties) / 18"
    return sums.selectExpr(
        "* EXCEPT (ties)",
        f"IF(s = 0, 0D, (s - sign(s)) / sqrt({variance})) AS trend_z",
        f"CASE WHEN trend_z >= {threshold} THEN 'rising' WHEN trend_z <= -{threshold} THEN 'falling'"
        " ELSE 'steady' END AS trend",
    )


def compute_month_overlap(
    pickups: DataFrame, period: Period, grid: Grid = Grid(), k: int = 50
) -> DataFrame:
    """Return the Jaccard similarity of the ``k`` hottest cells, and of their squares, for each pair of months."""
    months = period.months()
    if len(months) < 2:
        raise ValueError(f"{period} has no two months to compare")
    monthly = pickups.selectExpr(
        "x", "y", "ts", f"explode(array({clock.month('ts')})) AS month"
    )
    hottest = hot_cells(
        monthly.filter(col("month").isin(months)), grid, k, by=["month"]
    )
    pivoted = hottest.selectExpr(
        *(
            f"collect_list(IF(month = '{m}', struct(x, y, z), NULL)) AS `{m}`"
            for m in months
        )
    )
    month_pairs = ", ".join(
        f"struct('{a}' AS month_a, '{b}' AS month_b, `{a}` AS a, `{b}` AS b)"
        for a, b in combinations(months, 2)
    )

    def jaccard(a: str, b: str) -> str:
        return (
            f"try_divide(size(array_intersect({a}, {b})), size(array_union({a}, {b})))"
        )

    squares = [
        f"transform({cells_col}, cell -> struct(cell.x, cell.y))" for cells_col in "ab"
    ]
    return pivoted.selectExpr(f"inline(array({month_pairs}))").selectExpr(
        "month_a",
        "month_b",
        "size(array_intersect(a, b)) AS shared_cells",
        f"{jaccard('a', 'b')} AS cell_jaccard",
        f"{jaccard(*squares)} AS square_jaccard",
    )


def hot_regions(
    counts: DataFrame, grid: Grid, critical_score: float = CRITICAL_SCORE
) -> DataFrame:
    """Return the connected components of hot cells, each identified by its first cell in (z, x, y) order.

    The result is ``(x, y, z, last_z, cells, pickups, peak_gi_star)``.
    """
    scores = getis_ord_of_all_cells(counts, grid).filter(
        f"gi_star >= {double(critical_score)}"
    )
    nodes = checkpoint(
        scores.selectExpr(*CELL, "n", "gi_star", f"{grid.cell_number()} AS node")
    )
    # Use only forward offsets to avoid duplicate edges, plus a self-loop to keep isolated cells in the graph.
    forward_offsets = nodes.selectExpr("*", neighbor_offsets("dx", "dy", "dz")).filter(
        "9 * dz + 3 * dx + dy >= 0"
    )
    neighbors = forward_offsets.selectExpr(
        "node AS a", *(f"{axis} + d{axis} AS {axis}" for axis in CELL)
    )
    edges = neighbors.join(nodes.selectExpr("node AS b", *CELL), list(CELL))
    regions = aggregate(
        nodes.join(connected_components(edges), "node").groupBy("component"),
        *(f"min_by({axis}, node) AS {axis}" for axis in CELL),
        "max(z) AS last_z",
        "count(*) AS cells",
        "sum(n) AS pickups",
        "max(gi_star) AS peak_gi_star",
    )
    return regions.drop("component")


def space_time_scan(
    pickups: DataFrame,
    period: Period,
    city: Area = Area(),
    k: int = 10,
    max_days: int = 7,
) -> DataFrame:
    """Return the top ``k`` spatially disjoint clusters by the space-time permutation scan statistic.

    A candidate is a 3x3 block over 1 to ``max_days`` days. Its expected count is derived from the block's total
    and the city's total on those days (Kulldorff et al., 2005). Each selection excludes at most 25 blocks,
    so the greedy pass only needs to consider the top ``25 * k`` blocks.
    """
    windows = _score_candidate_windows(
        checkpoint(cell_counts(pickups, Grid.by_day(period, city))),
        period,
        city,
        max_days,
    )
    sort_order = [desc("score"), *SQUARE, "first_day", "last_day"]
    best_per_block = top_rows(windows, 1, sort_order, by=SQUARE).drop("position")
    top_candidates = top_rows(
        best_per_block, OVERLAPPING_BLOCKS * k, sort_order
    ).selectExpr("sort_array(collect_list(struct(*))) AS blocks")
    selection_expr = f"""
        aggregate(blocks, slice(blocks, 1, 0), (picks, block) -> IF(
            size(picks) = {k} OR exists(picks, pick -> abs(pick.x - block.x) <= 2 AND abs(pick.y - block.y) <= 2),
            picks, concat(picks, array(block))))
    """
    return top_candidates.selectExpr(
        f"posexplode({selection_expr}) AS (earlier, pick)"
    ).selectExpr(
        "earlier + 1 AS position",
        "pick.x",
        "pick.y",
        f"{period.date_sql('pick.first_day')} AS first_date",
        f"{period.date_sql('pick.last_day')} AS last_date",
        "pick.observed",
        "pick.expected",
        "pick.score",
    )


def _score_candidate_windows(
    counts: DataFrame, period: Period, city: Area, max_days: int
) -> DataFrame:
    """Return the windows with a higher count than expected, with their log-likelihood ratio as ``score``."""
    by_day = "map_from_entries(collect_list(struct(z, n))) AS by_day"
    series = f"transform(sequence(1, {period.days}), day -> coalesce(by_day[day], 0L))"
    city_counts = aggregate(counts.groupBy("z"), "sum(n) AS n").selectExpr(
        by_day, "sum(n) AS total"
    )
    block_counts = block_sums(counts, SQUARE, city.has_square(), ["z"]).selectExpr(
        *CELL, "block_sum AS n"
    )
    blocks = (
        aggregate(
            repartition_across_cores(block_counts, *SQUARE).groupBy(*SQUARE),
            by_day,
            "sum(n) AS total",
        )
        .selectExpr(*SQUARE, "total", f"{series} AS days")
        .withColumn(
            "city", city_counts.selectExpr(f"struct(total, {series} AS days)").scalar()
        )
    )

    def window_sum(column: str) -> str:
        return " + ".join(
            f"IF(first_day + {i} <= last_day, {column}[first_day + {i - 1}], 0)"
            for i in range(max_days)
        )

    windows = (
        blocks.selectExpr("*", f"explode(sequence(1, {period.days})) AS first_day")
        .selectExpr(
            "*",
            f"explode(sequence(first_day, least(first_day + {max_days - 1}, {period.days}))) AS last_day",
        )
        .selectExpr(
            *SQUARE,
            "first_day",
            "last_day",
            "city.total AS everything",
            f"{window_sum('days')} AS observed",
            f"CAST(total AS DOUBLE) * ({window_sum('city.days')}) / city.total AS expected",
        )
    )
    return windows.filter("observed > expected").selectExpr(
        "* EXCEPT (everything)",
        "observed * ln(observed / expected)"
        " + (everything - observed) * ln(try_divide(everything - observed, everything - expected)) AS score",
    )
