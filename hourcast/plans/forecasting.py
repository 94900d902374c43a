"""Series slices, week-ahead baselines and the dashboard jobs built on them.

The dashboard jobs read a week-ahead forecast view. Until a model forecast
is published, the seasonal-repeat forecast stands in for it, so these jobs
run end to end from the trip tables alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import serving, series
from hourcast.plans.layers import stored_panel
from hourcast.session import new_run_folder
from hourcast.sources import read_table, write_and_reload

# The saved selection the scheduled dashboard-filter job answers.
DASHBOARD_ZONES: tuple[str, ...] = ()
DASHBOARD_BOROUGHS: tuple[str, ...] = ("Northgate", "Bayview")
DASHBOARD_START = "2024-07-02"
DASHBOARD_END = "2024-07-04"


def forecast_seed_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone, the last week of hourly demand in time order."""
    return series.tail_state(stored_panel(spark, source_dir))


def first_hours_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 24 hours of each zone's series."""
    return series.head_per_series(stored_panel(spark, source_dir), 24)


def future_hour_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every zone with the 168 hours after the panel's last hour."""
    return series.future_grid(stored_panel(spark, source_dir))


def seasonal_naive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-ahead seasonal-repeat forecast per zone."""
    return series.seasonal_naive_forecast(stored_panel(spark, source_dir))


def history_with_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """History and the seasonal-repeat forecast of every zone in one table."""
    fact = stored_panel(spark, source_dir)
    return series.history_with_forecast(fact, series.seasonal_naive_forecast(fact))


def recursive_baseline_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-ahead recursive seasonal blend, fed back hour by hour."""
    return series.recursive_seasonal_blend(stored_panel(spark, source_dir))


def stand_in_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast view over the seasonal-repeat forecast, stored once per run."""
    folder = new_run_folder(spark, "forecast_view")
    fact = stored_panel(spark, source_dir, folder)
    view = serving.forecast_view(series.seasonal_naive_forecast(fact), read_table(spark, source_dir, "zone_lookup"))
    return write_and_reload(spark, view, f"{folder}/forecast_view")


def dashboard_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast view rows selected by the saved zone, borough and date filters."""
    return serving.filter_forecast(stand_in_view(spark, source_dir), DASHBOARD_ZONES, DASHBOARD_BOROUGHS,
                                   DASHBOARD_START, DASHBOARD_END)


def zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean forecast demand per zone."""
    return serving.zone_demand(stand_in_view(spark, source_dir))


def borough_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total forecast demand per borough."""
    return serving.borough_demand(stand_in_view(spark, source_dir))


def top_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten zones with the highest mean forecast demand."""
    return serving.top_zones(serving.zone_demand(stand_in_view(spark, source_dir)), 10)


def dashboard_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone names, boroughs and time range the dashboard offers."""
    return serving.dashboard_domains(stand_in_view(spark, source_dir))


def zone_map_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean forecast demand with zone polygons."""
    demand = serving.zone_demand(stand_in_view(spark, source_dir))
    return serving.attach_geometry(demand, read_table(spark, source_dir, "zone_shapes"))


def dashboard_requests_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast demand per borough for every saved dashboard request."""
    return serving.answer_requests(stand_in_view(spark, source_dir),
                                   read_table(spark, source_dir, "dashboard_requests"))


def zone_demand_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each zone's demand from the last actual week to the fed-back baseline forecast."""
    fact = stored_panel(spark, source_dir)
    return serving.demand_trend(fact, series.recursive_seasonal_blend(fact), read_table(spark, source_dir, "zone_lookup"), series.last_hour(fact))


def dashboard_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast demand that never reaches the dashboard because its zone is missing from the zone lookup."""
    return serving.coverage(series.seasonal_naive_forecast(stored_panel(spark, source_dir)), read_table(spark, source_dir, "zone_lookup"))
