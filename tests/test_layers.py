"""Stored layers against reference SQL on the small and odd tables."""

import pytest

from hourcast.plans import layers, reference_sql
from sqlcompare import assert_same, duck

CASES = [
    ("flatten_trips", layers.flatten_trips, reference_sql.FLATTEN_TRIPS_SQL),
    ("clean_trips", layers.clean_trips, reference_sql.CLEAN_TRIPS_SQL),
    ("quarantine_invalid_trips", layers.quarantine_invalid_trips, reference_sql.QUARANTINE_INVALID_TRIPS_SQL),
    ("curate_holidays", layers.curate_holidays, reference_sql.CURATE_HOLIDAYS_SQL),
    ("load_zone_lookup", layers.load_zone_lookup, reference_sql.LOAD_ZONE_LOOKUP_SQL),
    ("fact_trip_hourly", layers.fact_trip_hourly, reference_sql.FACT_TRIP_HOURLY_SQL),
    ("hourly_features", layers.hourly_features, reference_sql.HOURLY_FEATURES_SQL),
    ("training_view", layers.training_view, reference_sql.TRAINING_VIEW_SQL),
    ("as_written_features", layers.as_written_features, reference_sql.AS_WRITTEN_FEATURES_SQL),
    ("strict_rolling_features", layers.strict_rolling_features, reference_sql.STRICT_ROLLING_FEATURES_SQL),
    ("demand_differences", layers.demand_differences, reference_sql.DEMAND_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_layer_matches_reference_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source, sql))
