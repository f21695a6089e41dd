"""Space-time cube queries: cell counts, Getis-Ord Gi* scores and derived analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import tilewise
from tilewise import Area, Grid
from tilewise.functions import text
from tilewise.operators import autocorrelation, significance, trends
from tilewise.operators.prepare import prepare_dropoffs
from tilewise.plans import inputs
from tilewise.plans.inputs import PERIOD, PERIOD_GRID
from tilewise.sources.tables import read_table

_STREET_HOURS = Grid.by_hour(PERIOD, Area(0.001, (-74500, -73700), (40500, 40900)))


def prepare_pickups(spark: SparkSession, tables: str) -> DataFrame:
    """Parse pickup timestamps and coordinates. Rows with an invalid timestamp are kept with a null ``ts``."""
    return inputs.pickups(spark, tables)


def assign_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Assign timestamped pickups to cells by day of month, including pickups outside the city."""
    return tilewise.assign_cells(inputs.timed_pickups(spark, tables))


def assign_cells_day_of_year(spark: SparkSession, tables: str) -> DataFrame:
    """Assign timestamped pickups to cells by day of year, including pickups outside the city."""
    return tilewise.assign_cells(
        inputs.timed_pickups(spark, tables), Grid.by_day_of_year()
    )


def sql_calculate_xyz(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each raw trip's cell indices in Spark SQL. An index is null if its input is malformed."""
    tilewise.register_functions(spark)
    return spark.sql(
        """
        SELECT trip_id, CalculateX(pickup_point) AS x, CalculateY(pickup_point) AS y, CalculateZ(pickup_time) AS z
        FROM {trips}
        """,
        trips=read_table(spark, tables, "trips"),
    )


def clip_to_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cell of each timestamped pickup within the city bounds."""
    return tilewise.clip_to_grid(assign_cells(spark, tables))


def cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Build the sparse cube of pickup counts per occupied cell, aggregated across months."""
    return tilewise.cell_counts(inputs.timed_pickups(spark, tables))


def occupied_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return cells with at least one pickup. Only these cells are eligible for ranking."""
    return tilewise.occupied_cells(inputs.timed_pickups(spark, tables))


def grid_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and standard deviation of pickups per cell, including empty cells."""
    return tilewise.grid_statistics(cell_counts(spark, tables))


def neighbor_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Count the in-bounds cells in each occupied cell's 3x3x3 neighbourhood."""
    return tilewise.neighbor_weights(occupied_cells(spark, tables))


def neighbor_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the pickup total and cell count of each occupied cell's 3x3x3 neighbourhood."""
    return tilewise.neighbor_sums(cell_counts(spark, tables))


def getis_ord(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each occupied cell's Gi* score, with the underlying neighbourhood sum and size."""
    return tilewise.getis_ord(cell_counts(spark, tables))


def getis_ord_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each occupied cell's pickup count and Gi* score."""
    return getis_ord(spark, tables).drop("block_sum", "block_cells")


def top_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 cells by Gi*, with their pickup counts and scores."""
    return tilewise.hot_cells(inputs.timed_pickups(spark, tables))


def hot_cells_day_of_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 cells by Gi* on a day-of-year grid."""
    return tilewise.hot_cells(
        inputs.timed_pickups(spark, tables), Grid.by_day_of_year()
    )


def hot_cells_fine_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 cells by Gi* on an hourly, street-level grid of nearly a billion cells."""
    return tilewise.hot_cells(inputs.timed_pickups(spark, tables), _STREET_HOURS)


def hot_cells_dropoff_passengers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 drop-off cells by passenger-weighted Gi*, using trips with 1 to 99 passengers."""
    trips = read_table(spark, tables, "trips").selectExpr(
        "*", f"explode(array({text.number('passengers')})) AS riders"
    )
    dropoffs = prepare_dropoffs(
        trips.filter("riders BETWEEN 1 AND 99 AND riders = rint(riders)"),
        require_time=True,
    )
    return tilewise.hot_cells(dropoffs, weight="CAST(riders AS INT)").withColumnRenamed(
        "n", "passengers"
    )


def significant_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Find hot cells that are statistically significant after multiple-testing correction."""
    return significance.find_significant_cells(cell_counts(spark, tables))


def hot_cell_permutation_test(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a permutation p-value for each occupied cell, without assuming normally distributed counts."""
    return significance.permutation_test(cell_counts(spark, tables))


def hot_cells_month_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Jaccard similarity of the top 50 hot cells for each pair of months."""
    return trends.compute_month_overlap(inputs.timed_pickups(spark, tables), PERIOD)


def hot_spot_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each hot square's trend over the period as rising, falling or steady."""
    return trends.hot_spot_trends(
        tilewise.cell_counts(inputs.timed_pickups(spark, tables), PERIOD_GRID),
        PERIOD_GRID,
    )


def hot_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per connected component of hot cells in the period, with its extent."""
    return trends.hot_regions(
        tilewise.cell_counts(inputs.timed_pickups(spark, tables), PERIOD_GRID),
        PERIOD_GRID,
    )


def space_time_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Find the ten strongest local demand surges lasting up to a week, such as those caused by events."""
    return trends.space_time_scan(inputs.timed_pickups(spark, tables), PERIOD)


def global_moran(spark: SparkSession, tables: str) -> DataFrame:
    """Compute global Moran's I per day to measure the citywide spatial autocorrelation of pickups."""
    return autocorrelation.global_moran(inputs.timed_pickups(spark, tables), PERIOD)


def local_moran(spark: SparkSession, tables: str) -> DataFrame:
    """Compute local Moran's I per grid square to identify clusters and spatial outliers."""
    return autocorrelation.local_moran(inputs.pickups(spark, tables))
