"""Profile and load-monitoring jobs against reference SQL, plus the approximate ones."""

import math

import pytest
from pyspark.sql import functions as F

from hourcast.plans import profiles, reference_sql
from sqlcompare import assert_same, duck

CASES = [
    ("validity_counts", profiles.validity_counts, reference_sql.VALIDITY_COUNTS_SQL),
    ("null_field_probe", profiles.null_field_probe, reference_sql.NULL_FIELD_PROBE_SQL),
    ("file_quality_report", profiles.file_quality_report, reference_sql.FILE_QUALITY_REPORT_SQL),
    ("repeated_trip_rows", profiles.repeated_trip_rows, reference_sql.REPEATED_TRIP_ROWS_SQL),
    ("holiday_trips", profiles.holiday_trips, reference_sql.HOLIDAY_TRIPS_SQL),
    ("hourly_revenue", profiles.hourly_revenue, reference_sql.HOURLY_REVENUE_SQL),
    ("rows_per_zone", profiles.rows_per_zone, reference_sql.ROWS_PER_ZONE_SQL),
    ("distinct_hours_per_zone", profiles.distinct_hours_per_zone, reference_sql.DISTINCT_HOURS_PER_ZONE_SQL),
    ("revised_zone_hours", profiles.revised_zone_hours, reference_sql.REVISED_ZONE_HOURS_SQL),
    ("coverage_summary", profiles.coverage_summary, reference_sql.COVERAGE_SUMMARY_SQL),
    ("demand_stats", profiles.demand_stats, reference_sql.DEMAND_STATS_SQL),
    ("hour_of_day_profile", profiles.hour_of_day_profile, reference_sql.HOUR_OF_DAY_PROFILE_SQL),
    ("day_of_week_profile", profiles.day_of_week_profile, reference_sql.DAY_OF_WEEK_PROFILE_SQL),
    ("gap_cells", profiles.gap_cells, reference_sql.GAP_CELLS_SQL),
    ("holiday_demand_lift", profiles.holiday_demand_lift, reference_sql.HOLIDAY_DEMAND_LIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_profile_matches_reference_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), duck(source, sql))


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    got = profiles.approx_demand_quantiles(spark, odd_dir).where(F.col("zone_id").isNotNull())
    got = got.toPandas().set_index("zone_id")
    panel = duck(odd_dir, reference_sql.FACT_TRIP_HOURLY_SQL).dropna(subset=["zone_id"])
    assert len(got) == panel["zone_id"].nunique()
    for zone, grp in panel.groupby("zone_id"):
        values = sorted(grp["trip_count"].tolist())
        n = len(values)
        row = got.loc[int(zone)]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = int(row[col])
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            assert any(lo <= r <= hi for r in ranks), (zone, col, v, lo, hi)


def test_approx_distinct_hours_within_five_percent(spark, sf01):
    got = profiles.approx_distinct_zone_hours(spark, sf01)
    exact = profiles.distinct_hours_per_zone(spark, sf01).where(F.col("zone_id").isNotNull())
    joined = got.join(exact, "zone_id").toPandas()
    assert len(joined) == exact.count()
    assert ((joined["approx_hours"] - joined["hours"]).abs() <= 0.05 * joined["hours"]).all()


def test_repeats_are_sought_after_the_shuffle(spark):
    # Rows hardly repeat, so a search in the tasks that read them would hold a whole input split in memory.
    from hourcast.operators import curate
    from hourcast.sources.tables import RAW_TRIPS

    raw = spark.createDataFrame([], RAW_TRIPS).repartition(2)
    for job in (curate.flatten_trips, curate.null_field_probe):
        plan = job(raw)._jdf.queryExecution().sparkPlan().toString().splitlines()
        dealt = next(i for i, line in enumerate(plan) if "hashpartitioning(file_name" in line or "RepartitionByExpression" in line or "Exchange hash" in line)
        assert not any("Aggregate" in line for line in plan[dealt:]), job.__name__
