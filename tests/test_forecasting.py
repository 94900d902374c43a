"""Series, baseline, dashboard and payload jobs against reference SQL."""

import pytest

from hourcast.plans import forecasting, payloads, reference_sql
from sqlcompare import assert_same, duck

CASES = [
    ("forecast_seed_state", forecasting.forecast_seed_state, reference_sql.FORECAST_SEED_STATE_SQL),
    ("first_hours_per_zone", forecasting.first_hours_per_zone, reference_sql.FIRST_HOURS_PER_ZONE_SQL),
    ("future_hour_grid", forecasting.future_hour_grid, reference_sql.FUTURE_HOUR_GRID_SQL),
    ("seasonal_naive_forecast", forecasting.seasonal_naive_forecast, reference_sql.SEASONAL_NAIVE_FORECAST_SQL),
    ("history_with_forecast", forecasting.history_with_forecast, reference_sql.HISTORY_WITH_FORECAST_SQL),
    ("recursive_baseline_forecast", forecasting.recursive_baseline_forecast,
     reference_sql.RECURSIVE_BASELINE_FORECAST_SQL),
    ("dashboard_filter", forecasting.dashboard_filter, reference_sql.DASHBOARD_FILTER_SQL),
    ("zone_demand", forecasting.zone_demand, reference_sql.ZONE_DEMAND_SQL),
    ("borough_demand", forecasting.borough_demand, reference_sql.BOROUGH_DEMAND_SQL),
    ("top_zones", forecasting.top_zones, reference_sql.TOP_ZONES_SQL),
    ("dashboard_domains", forecasting.dashboard_domains, reference_sql.DASHBOARD_DOMAINS_SQL),
    ("zone_map_demand", forecasting.zone_map_demand, reference_sql.ZONE_MAP_DEMAND_SQL),
    ("dashboard_requests_batch", forecasting.dashboard_requests_batch, reference_sql.DASHBOARD_REQUESTS_BATCH_SQL),
    ("pending_trip_files", payloads.pending_trip_files, reference_sql.PENDING_TRIP_FILES_SQL),
    ("flatten_payload_trips", payloads.flatten_payload_trips, reference_sql.FLATTEN_PAYLOAD_TRIPS_SQL),
    ("payload_field_inventory", payloads.payload_field_inventory, reference_sql.PAYLOAD_FIELD_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source, sql))
