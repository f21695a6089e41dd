"""Models fitted to the trips. Each is saved in a scratch folder; forecasts hold out the last two weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilewise.functions.geometry import POINT
from tilewise.models.centers import fit_centers
from tilewise.models.durations import backtest_durations
from tilewise.models.hot_squares import backtest_hot_squares
from tilewise.models.mixture import fit_mixture
from tilewise.models.storage import save_model
from tilewise.models.zone_demand import backtest_zone_demand
from tilewise.operators.grid import Area
from tilewise.plans import inputs
from tilewise.plans.inputs import PERIOD
from tilewise.runtime import create_scratch_folder

FIRST_TEST_DAY = date(2012, 3, 18)


def _city_pickups(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.pickups(spark, tables).filter(Area().holds(POINT))


def demand_centers(spark: SparkSession, tables: str) -> DataFrame:
    """Fit 20 k-means cluster centers to the pickup locations."""
    return save_model(
        fit_centers(_city_pickups(spark, tables), 20), create_scratch_folder(spark)
    )


def pickup_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Model pickup density as an eight-component Gaussian mixture."""
    return save_model(
        fit_mixture(_city_pickups(spark, tables), 8), create_scratch_folder(spark)
    )


def zone_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return the forecast and actual pickup counts for each zone on the held-out days."""
    pickups_df = inputs.timed_pickups(spark, tables)
    zones_df = inputs.zones(spark, tables)
    return backtest_zone_demand(
        pickups_df, zones_df, PERIOD, FIRST_TEST_DAY, create_scratch_folder(spark)
    )


def hot_square_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return each grid cell's hotspot probability, predicted from prior days, and actual label per held-out day."""
    return backtest_hot_squares(
        inputs.timed_pickups(spark, tables),
        PERIOD,
        FIRST_TEST_DAY,
        create_scratch_folder(spark),
    )


def trip_duration_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predicted and actual duration of each held-out trip."""
    return backtest_durations(
        inputs.rides(spark, tables, require_time=True),
        FIRST_TEST_DAY,
        create_scratch_folder(spark),
    )
