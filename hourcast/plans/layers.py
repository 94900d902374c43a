"""Jobs that build the stored layers: curated trips, cleaned trips, the hourly
panel, the feature table and the two dimensions.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet dataset per source table (``trip_records``, ``holiday_seed``, ...).
Stored layers are written to a fresh folder under the shared folder named by
``spark.checkpoint.dir`` and read back, which also cuts long lineages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import curate, features, panel
from hourcast.session import new_run_folder
from hourcast.sources import read_table, register_view, table_path, write_and_reload
from hourcast.sources.layer_store import reuse_or_build
from hourcast.sources.seeds import parse_holidays, zone_dimension

# ---------------------------------------------------------------- builders
# Lazy plans shared by many jobs. Nothing is written here.


def curated_trips_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.flatten_trips(read_table(spark, source_dir, "trip_records"))


def cleaned_trips_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate.clean_trips(curated_trips_plan(spark, source_dir))


def holidays_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_holidays(read_table(spark, source_dir, "holiday_seed"))


def stored_panel(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The dense hourly panel for the current trip files, built once and stored.

    The panel depends only on ``trip_records``; it is kept under a key of
    those files (see ``layer_store``), so every job reads one stored build
    until the files change. Within a build the hourly counts are stored
    first, so the raw trips are scanned once for both the hour range and the
    fill. ``folder`` is accepted for callers that group their outputs.
    """
    def build(scratch: str) -> DataFrame:
        counts = write_and_reload(spark, panel.hourly_counts(cleaned_trips_plan(spark, source_dir)),
                                  f"{scratch}/hourly_counts")
        return panel.fact_from_counts(counts.withColumnRenamed("pickup_hour", "pickup_datetime"))

    return reuse_or_build(spark, "fact_trip_hourly", [table_path(source_dir, "trip_records")], build)


# ---------------------------------------------------------------- jobs


def flatten_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated trip layer: typed, renamed, validated trips with lineage and audit."""
    folder = new_run_folder(spark, "flatten_trips")
    return write_and_reload(spark, curated_trips_plan(spark, source_dir), f"{folder}/trips_flatten")


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trips: zone, wall-clock pickup hour and amounts of every curated trip."""
    folder = new_run_folder(spark, "clean_trips")
    return write_and_reload(spark, cleaned_trips_plan(spark, source_dir), f"{folder}/trips_cleaned")


def quarantine_invalid_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected source rows with the first rule each breaks."""
    folder = new_run_folder(spark, "quarantine_invalid_trips")
    rejected = curate.quarantine_trips(read_table(spark, source_dir, "trip_records"))
    return write_and_reload(spark, rejected, f"{folder}/trips_rejected")


def curate_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday dimension, one row per date, replaced on every run."""
    folder = new_run_folder(spark, "curate_holidays")
    return write_and_reload(spark, holidays_plan(spark, source_dir).select("holiday_date", "holiday_name"),
                            f"{folder}/holidays", mode="overwrite")


def load_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone dimension with lower-case column names and text kept as delivered."""
    folder = new_run_folder(spark, "load_zone_lookup")
    return write_and_reload(spark, zone_dimension(read_table(spark, source_dir, "zone_lookup")),
                            f"{folder}/zone_lookup")


def fact_trip_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense hourly demand panel: every observed zone over every hour of the range."""
    return stored_panel(spark, source_dir)


def hourly_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature table: calendar, holiday, true lags and trailing rolling statistics.

    Stored once per version of the trip files and the holiday seed.
    """
    def build(_scratch: str) -> DataFrame:
        return features.hourly_features(stored_panel(spark, source_dir), holidays_plan(spark, source_dir))

    inputs = [table_path(source_dir, "trip_records"), table_path(source_dir, "holiday_seed")]
    return reuse_or_build(spark, "hourly_features", inputs, build)


def training_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows, registered as the view ``train_data``."""
    return register_view(features.training_view(hourly_features(spark, source_dir)), "train_data")


def as_written_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy feature table with forward-looking offsets, for parity with stored data."""
    fact = stored_panel(spark, source_dir)
    return features.as_written_features(fact, holidays_plan(spark, source_dir))


def strict_rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling statistics that exist only over full windows."""
    return features.strict_rolling_features(stored_panel(spark, source_dir))


def demand_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and second differences of hourly demand per zone."""
    return features.demand_differences(stored_panel(spark, source_dir))
