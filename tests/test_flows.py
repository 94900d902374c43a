"""Zone flows, fleet balance, demand spikes and dashboard additions: hand-worked rows, and reference SQL on delivered tables."""

from datetime import datetime, timedelta

import pytest

from hourcast.operators import anomalies, serving
from hourcast.plans import forecasting, profiles, reference_sql
from sqlcompare import assert_same, duck

CASES = [
    (profiles.zone_flows, reference_sql.ZONE_FLOWS_SQL), (profiles.zone_fleet_balance, reference_sql.ZONE_FLEET_BALANCE_SQL),
    (profiles.demand_anomalies, reference_sql.DEMAND_ANOMALIES_SQL), (forecasting.dashboard_coverage, reference_sql.DASHBOARD_COVERAGE_SQL),
    (forecasting.zone_demand_trend, reference_sql.ZONE_DEMAND_TREND_SQL),
]
NOON = datetime(2024, 5, 1, 12)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source, sql))


@pytest.fixture(scope="module")
def trips(spark):
    def at(minutes):
        return NOON + timedelta(minutes=minutes)

    rows = [(1, 2, at(0), at(30), 2.0), (1, 2, at(50), at(40), 4.0), (1, 1, at(5), at(15), 1.0), (None, 1, at(5), None, 3.0)]
    return spark.createDataFrame(rows, "pickup_location_id long, dropoff_location_id long, pickup_datetime timestamp_ntz, "
                                       "dropoff_datetime timestamp_ntz, trip_distance double")


@pytest.mark.parametrize("earlier,limit", [([2] * 8, 5), ([0, 4] * 4, 8)])
def test_a_count_at_the_limit_is_no_spike(spark, earlier, limit):
    def spikes(count):
        hours = {168 * i: n for i, n in enumerate(earlier)} | {168 * 8: count}
        rows = [(7, NOON + timedelta(hours=h), hours.get(h, 0)) for h in range(168 * 8 + 1)]
        fact = spark.createDataFrame(rows, "zone_id long, pickup_datetime timestamp_ntz, trip_count long")
        return [r["trip_count"] for r in anomalies.demand_anomalies(fact).collect()]

    assert spikes(limit) == [] and spikes(limit + 1) == [limit + 1]


def test_coverage_names_missing_zones(spark):
    forecast = spark.createDataFrame([(1, 5), (1, 6), (9, 2), (None, 4)], "zone_id long, predicted long")
    zones = spark.createDataFrame([(1, None)], "LocationID long, Zone string")
    assert tuple(serving.coverage(forecast, zones).first()) == (3, 1, 17, 11, 6, [9])
