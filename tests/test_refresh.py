"""A refresh that was stopped after any write and run again gives the layers of an undisturbed one."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourcast.operators.model import BoostSettings
from hourcast.plans import monthly
from hourcast.session import local_path, new_run_folder

START = datetime(2024, 1, 1)


def land_month(folder: str, name: str, first_hour: int, hours: int) -> None:
    # Made-up trips for the test: zones 1 and 2 and one zone that is missing.
    rows = [{"VendorID": 1, "tpep_pickup_datetime": START + timedelta(hours=h), "tpep_dropoff_datetime": START + timedelta(hours=h, minutes=9),
             "passenger_count": 1, "trip_distance": 1.5, "PULocationID": zone, "total_amount": 9.0}
            for h in range(first_hour, first_hour + hours) for zone in (1, 2, None) if zone == 1 or h % 5 == 0]
    types = {"VendorID": pa.int32(), "tpep_pickup_datetime": pa.timestamp("us"), "tpep_dropoff_datetime": pa.timestamp("us"),
             "passenger_count": pa.int64(), "trip_distance": pa.float64(), "PULocationID": pa.int64(), "total_amount": pa.float64()}
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema(list(types.items()))), os.path.join(folder, name))


@pytest.fixture(scope="module")
def seed(spark, sf001):
    return spark.read.parquet(f"{sf001}/holiday_seed.parquet")


def test_monthly_run_replaces_the_forecast_once(spark, seed, monkeypatch):
    run = local_path(new_run_folder(spark, "monthly_test"))
    zones = spark.createDataFrame([(1, "North", "A"), (2, "South", "B")], "LocationID int, Zone string, Borough string")
    small = BoostSettings(trees=3, learning_rate=0.3, leaves=4, max_depth=3, min_leaf=5)

    def month():
        return monthly.monthly_run(spark, f"{run}/landing", f"{run}/layers", seed, zones, small)

    for name, first, hours, last in (("trips_2024-01.parquet", 0, 260, 259), ("trips_2024-02.parquet", 250, 40, 289)):
        before = sorted(monthly.published_forecast(spark, f"{run}/layers").collect())
        land_month(f"{run}/landing", name, first, hours)
        with monkeypatch.context() as stopped:
            stopped.setattr(monthly, "publish", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                month()
        assert sorted(monthly.published_forecast(spark, f"{run}/layers").collect()) == before
        rows = sorted(month().collect())
        hours_ahead = [START + timedelta(hours=last + step) for step in range(1, 169)]
        assert [(r["zone_id"], r["datetime"]) for r in rows] == [(zone, at) for zone in (1, 2) for at in hours_ahead]
        with monkeypatch.context() as idle:
            idle.setattr(monthly, "replace_table", lambda *_: 1 / 0)
            assert sorted(month().collect()) == rows
