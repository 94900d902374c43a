"""Landed files are read in parallel, judged once per row, and counted in a state of few parts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hourcast.operators import curate
from hourcast.session import local_path, new_run_folder
from hourcast.sources.tables import RAW_TRIPS


def land_trips(spark, row_group: int) -> str:
    # Made-up trips for the test: 400 trips of one zone, one a minute.
    run = local_path(new_run_folder(spark, "ingest_test"))
    os.makedirs(f"{run}/landing")
    start = 1704067200_000_000
    table = pa.table({
        "tpep_pickup_datetime": pa.array([start + 60_000_000 * i for i in range(400)], pa.timestamp("us")),
        "passenger_count": pa.array([1] * 400, pa.int64()), "trip_distance": [1.5] * 400,
        "PULocationID": pa.array([7] * 400, pa.int64()), "total_amount": [9.0] * 400})
    pq.write_table(table, f"{run}/landing/trips_2024-01.parquet", row_group_size=row_group)
    return run


def test_file_name_is_parsed_once_by_the_filter(spark):
    raw = spark.createDataFrame([], RAW_TRIPS)
    named = raw.withColumn("file_name", F.regexp_replace("file_name", "^/landing/", ""))
    filtered = curate.typed_trips(named).where(curate.valid_condition(raw)).select("pickup_datetime")
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
