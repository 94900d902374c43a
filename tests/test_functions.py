"""Hand-worked cases for the column functions and the curated-to-panel path."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.functions import as_money, file_month, file_year, flag_from_text, hour_bucket
from hourcast.operators import curate, panel, serving
from hourcast.sources.tables import RAW_TRIPS


def test_money_rounds_half_away_from_zero_from_shortest_text(spark):
    df = spark.createDataFrame([(0.005,), (0.004,), (2.675,), (-0.005,), (1.115,)], "x double")
    got = [r[0] for r in df.select(as_money("x")).collect()]
    assert [str(v) for v in got] == ["0.01", "0.00", "2.68", "-0.01", "1.12"]


def test_flag_text(spark):
    df = spark.createDataFrame([("Y",), ("y",), (" N",), ("",), (None,), ("X",)], "f string")
    assert [r[0] for r in df.select(flag_from_text("f")).collect()] == [True, True, False, None, None, None]


def test_file_name_year_and_month(spark):
    names = ["raw/s000/cab_trips_2024-03.parquet", "raw/s000/late_resend/cab_trips_2024-04.parquet",
             "raw/s000/cab_trips_latest.parquet", "raw/2023-01/cab_trips.parquet"]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(
        file_year("n").alias("y"), file_month("n").alias("m")).collect()
    assert [r["y"] for r in rows] == [2024, 2024, None, None]
    assert rows[0]["m"] == dt.date(2024, 3, 1) and rows[3]["m"] is None


def test_hour_bucket_ignores_daylight_saving(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("t"))
        assert df.select(hour_bucket("t")).first()[0] == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_ceiling_keeps_negatives(spark):
    fc = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), v) for v in (0.2, -0.3, -1.2)],
                               "zone_id long, pickup_datetime timestamp_ntz, trip_count double")
    zones = spark.createDataFrame([(1, "Borough", "Zone", "Core")], "LocationID long, Borough string, Zone string, service_zone string")
    view = serving.forecast_view(fc, zones, value="trip_count", round_up=True)
    assert sorted(r["predicted_demand"] for r in view.collect()) == [-1, 0, 1]


def edge_trips(spark):
    # Made-up trips for the test, all in a January 2024 file.
    rows = [
        ("2024-01-01 00:10:00", 48, 1, 1.2, 14.0), ("2024-01-01 00:59:59", 48, 2, 2.5, 26.5),
        ("2024-01-01 02:00:00", 100, 1, 0.005, 7.0), ("2023-12-31 23:55:00", 48, -1, 1.0, 9.0),
        ("2024-01-01 01:00:00", 48, 1, 0.004, 7.0), ("2024-01-01 01:00:00", 48, 0, 1.0, 7.0),
        ("2024-01-01 01:00:00", 48, None, 1.0, 7.0), ("2024-01-01 01:00:00", 48, 1, 1.0, -5.0),
        ("2009-01-01 00:00:00", 48, 1, 1.0, 7.0), ("2025-01-01 00:00:00", 48, 1, 1.0, 7.0),
    ]
    recs = []
    for i, (t, zone, pax, dist, total) in enumerate(rows):
        rec = {f.name: None for f in RAW_TRIPS.fields}
        rec.update(file_name="raw/s000/cab_trips_2024-01.parquet", file_row_number=i + 1,
                   load_timestamp=pd.Timestamp("2024-03-01 06:00:00"), tpep_pickup_datetime=pd.Timestamp(t),
                   PULocationID=zone, passenger_count=pax, trip_distance=dist, total_amount=total)
        recs.append(rec)
    pdf = pd.DataFrame(recs)[[f.name for f in RAW_TRIPS.fields]]
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), RAW_TRIPS)
    # One row loaded twice under the same lineage.
    return df.unionByName(df.limit(1))


def test_edge_trips_give_the_expected_dense_panel(spark):
    curated = curate.flatten_trips(edge_trips(spark))
    assert curated.count() == 4
    fact = panel.fact_trip_hourly(curate.clean_trips(curated))
    got = {(r["zone_id"], r["pickup_datetime"].hour): r["trip_count"] for r in fact.collect()}
    assert len(got) == 8
    assert [got[(48, h)] for h in (23, 0, 1, 2)] == [1, 2, 0, 0]
    assert [got[(100, h)] for h in (23, 0, 1, 2)] == [0, 0, 0, 1]


def test_quarantine_and_curated_cover_each_lineage_once(spark):
    trips = edge_trips(spark)
    kept = curate.flatten_trips(trips).select("file_row_number")
    rejected = curate.quarantine_trips(trips)
    reasons = {r["file_row_number"]: r["reason"] for r in rejected.collect()}
    assert reasons == {5: "distance", 6: "passengers", 7: "passengers", 8: "total", 9: "pickup_year", 10: "pickup_year"}
    assert kept.count() + rejected.count() == 10


@pytest.mark.parametrize("value", [1.0, 2.0])
def test_money_of_whole_numbers(spark, value):
    assert str(spark.range(1).select(as_money(F.lit(value))).first()[0]) == f"{value:.2f}"
