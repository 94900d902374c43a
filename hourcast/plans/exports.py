"""CSV unloads of the hourly panel and the cleaned trips, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.plans.layers import cleaned_trips_plan, stored_panel
from hourcast.session import new_run_folder
from hourcast.sources.csv_io import (
    HOURLY_CSV_SCHEMA,
    export_partitioned_csv,
    export_single_csv,
    read_csv_with_header,
    read_series_csv,
)

CLEANED_CSV_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_row_number", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("pickup_hour", T.TimestampNTZType()),
    T.StructField("trip_distance", T.DecimalType(20, 2)),
    T.StructField("fare_amount", T.DecimalType(20, 2)),
    T.StructField("total_amount", T.DecimalType(20, 2)),
    T.StructField("load_timestamp", T.TimestampNTZType()),
])


def _unload_panel(spark: SparkSession, source_dir: str) -> str:
    folder = new_run_folder(spark, "export_hourly_csv")
    panel = stored_panel(spark, source_dir, folder).select("zone_id", "pickup_datetime", "trip_count")
    export_single_csv(panel, f"{folder}/hourly_csv", order_by=["zone_id", "pickup_datetime"])
    return f"{folder}/hourly_csv"


def export_hourly_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dense panel as one headerless, uncompressed CSV file, read back by position."""
    return read_series_csv(spark, _unload_panel(spark, source_dir), HOURLY_CSV_SCHEMA)


def read_hourly_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """A headerless hourly CSV export read by given names with parsed timestamps.

    Lines that do not parse fail the read instead of becoming rows with NULL keys.
    """
    return read_series_csv(spark, _unload_panel(spark, source_dir), HOURLY_CSV_SCHEMA, on_bad_line="fail")


def export_trips_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trips as CSV part files with a header, one folder per pickup month, read back."""
    folder = new_run_folder(spark, "export_trips_csv")
    cleaned = cleaned_trips_plan(spark, source_dir).select(
        *[f.name for f in CLEANED_CSV_SCHEMA.fields],
        F.date_format("pickup_hour", "yyyy-MM").alias("pickup_month"))
    export_partitioned_csv(cleaned, f"{folder}/trips_csv", "pickup_month")
    back = read_csv_with_header(spark, f"{folder}/trips_csv", CLEANED_CSV_SCHEMA)
    return back.select(*[f.name for f in CLEANED_CSV_SCHEMA.fields])
