"""Load-monitoring and demand-profile jobs over the source tables.

Each job takes ``(spark, source_dir)``. Trip-level jobs read ``trip_records``
directly; panel-level jobs build and store the hourly panel first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import anomalies, curate, flows, profile
from hourcast.plans.layers import cleaned_trips_plan, curated_trips_plan, holidays_plan, stored_panel
from hourcast.sources import read_table


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trip_records")


def _cleaned_with_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trips with repeated rows, which cannot change a distinct count; saves a shuffle of all rows."""
    return curate.clean_trips(curate.flatten_typed(curate.typed_trips(_records(spark, source_dir))))


def validity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct source rows and rows passing each validity rule, in one row."""
    return curate.validity_counts(_records(spark, source_dir))


def null_field_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct source rows leave each source field empty."""
    return curate.null_field_probe(_records(spark, source_dir))


def file_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: rows, repeats, valid rows, late rows and pickup range."""
    return curate.file_quality_report(_records(spark, source_dir))


def repeated_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage keys stored more than once, with copy counts."""
    return curate.repeated_rows(_records(spark, source_dir))


def holiday_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips picked up on a holiday, with the holiday name."""
    return curate.holiday_trips(curated_trips_plan(spark, source_dir), holidays_plan(spark, source_dir))


def hourly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean fare and revenue per zone-hour with calendar parts and holiday flag."""
    return profile.hourly_revenue(cleaned_trips_plan(spark, source_dir), holidays_plan(spark, source_dir))


def rows_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid trips per pickup zone, ranked."""
    return profile.rows_per_zone(cleaned_trips_plan(spark, source_dir))


def distinct_hours_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct active hours per zone and overall."""
    return profile.distinct_hours_per_zone(_cleaned_with_repeats(spark, source_dir))


def revised_zone_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-hours fed by more than one load."""
    return profile.revised_zone_hours(cleaned_trips_plan(spark, source_dir))


def approx_distinct_zone_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active hours per zone."""
    return profile.approx_distinct_zone_hours(_cleaned_with_repeats(spark, source_dir))


def coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extent of the hourly panel."""
    return profile.coverage_summary(stored_panel(spark, source_dir))


def demand_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand statistics per zone and overall over the dense panel."""
    return profile.demand_stats(stored_panel(spark, source_dir))


def hour_of_day_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean demand by hour of day."""
    return profile.hour_of_day_profile(stored_panel(spark, source_dir))


def day_of_week_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean demand by day of week, Sunday 0."""
    return profile.day_of_week_profile(stored_panel(spark, source_dir))


def gap_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-filled and observed panel cells per zone and overall."""
    return profile.gap_cells(stored_panel(spark, source_dir))


def holiday_demand_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean holiday demand against other days per zone."""
    return profile.holiday_demand_lift(stored_panel(spark, source_dir), holidays_plan(spark, source_dir))


def approx_demand_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate demand percentiles per zone."""
    return profile.approx_demand_quantiles(stored_panel(spark, source_dir))


def zone_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip flows between pickup and drop-off zones with mean distance and duration."""
    return flows.zone_flows(curated_trips_plan(spark, source_dir))


def zone_fleet_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cabs leaving and reaching each zone, hour by hour."""
    return flows.zone_fleet_balance(curated_trips_plan(spark, source_dir))


def demand_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-hours with far more trips than the same hour had in the eight weeks before."""
    return anomalies.demand_anomalies(stored_panel(spark, source_dir))
