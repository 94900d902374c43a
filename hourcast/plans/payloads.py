"""Jobs over the semi-structured feed and the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import payload
from hourcast.session import new_run_folder
from hourcast.sources import read_table, write_and_reload
from hourcast.sources.landing import pending_files

# Date the scheduled listing job checks against, and the publication lag.
PENDING_AS_OF = "2024-11-20"
PUBLICATION_LAG_MONTHS = 2


def flatten_payload_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated trips from the JSON feed, written as a curated trips table."""
    folder = new_run_folder(spark, "flatten_payload_trips")
    curated = payload.flatten_payload_trips(read_table(spark, source_dir, "trip_payloads"))
    return write_and_reload(spark, curated, f"{folder}/trips_flatten")


def payload_field_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file and key of the JSON feed: records carrying it and records where it is null."""
    return payload.payload_field_inventory(read_table(spark, source_dir, "trip_payloads"))


def pending_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed monthly files due under the publication lag and held by neither trip table."""
    listing = read_table(spark, source_dir, "landing_files")
    loaded = [read_table(spark, source_dir, "trip_records"), read_table(spark, source_dir, "trip_payloads")]
    return pending_files(listing, loaded, PENDING_AS_OF, PUBLICATION_LAG_MONTHS)
