"""Dense hourly demand panel: counts per zone and hour, gaps filled with zero.

Trips are aggregated to (zone, hour) before anything else, so the raw trip
volume only flows through one map-side-combined aggregation; the rest of the
panel work is sized by zones x hours, not by trips. The zone-by-hour grid is
generated per (zone, block of hours) and spread over the cluster, so no single
task materialises all hours of all zones and no cross join is planned.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def ntz_literal(value: datetime) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz), independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def hourly_counts(cleaned: DataFrame, key: str = "zone_id", hour: str = "pickup_hour") -> DataFrame:
    """Trips per key and hour with the latest load time; one row per pair."""
    return cleaned.groupBy(key, hour).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.max("load_timestamp").alias("load_timestamp"),
    )


def time_bounds(df: DataFrame, col: str) -> tuple[datetime | None, datetime | None]:
    """First and last value of ``col`` (a one-row aggregate)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def zone_hour_grid(keys: DataFrame, lo: datetime, hi: datetime, key: str = "zone_id",
                   ts: str = "pickup_datetime", block_hours: int = 720) -> DataFrame:
    """Every key of ``keys`` with every whole hour from ``lo`` to ``hi`` inclusive.

    Each key gets one row per block of ``block_hours``; blocks are hash
    partitioned and then expanded, so the generation runs in parallel.
    """
    n_hours = int((hi - lo).total_seconds() // 3600) + 1
    n_blocks = max(1, math.ceil(n_hours / block_hours))
    start = ntz_literal(lo)
    end = ntz_literal(hi)
    blocks = (keys.select(key).distinct()
              .select(key, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_block"))
              .repartition(key, "_block"))
    first = F.timestamp_add("HOUR", F.col("_block") * F.lit(block_hours), start)
    last = F.least(F.timestamp_add("HOUR", F.col("_block") * F.lit(block_hours) + F.lit(block_hours - 1), start), end)
    return blocks.select(key, F.explode(F.sequence(first, last, one_hour())).alias(ts))


def fill_gaps(grid: DataFrame, counts: DataFrame, key: str = "zone_id", ts: str = "pickup_datetime") -> DataFrame:
    """Counts on every grid cell: absent cells get 0 and a NULL load time.

    Expressed as a union and one aggregation on (key, hour) instead of a
    join, so the grid and the counts meet in a single hash aggregate.
    """
    filler = grid.select(key, ts, F.lit(0).cast("bigint").alias("trip_count"),
                         F.lit(None).cast("timestamp_ntz").alias("load_timestamp"))
    observed = counts.select(key, ts, "trip_count", "load_timestamp")
    return (filler.unionByName(observed)
            .groupBy(key, ts)
            .agg(F.sum("trip_count").cast("bigint").alias("trip_count"),
                 F.max("load_timestamp").alias("load_timestamp")))


def fact_from_counts(counts: DataFrame, run_ts: Column | None = None,
                     bounds: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Dense panel from hourly counts (zone_id, pickup_datetime, trip_count, load_timestamp).

    ``bounds`` may pin the hour range; by default it is the first and last
    hour of the counts, found with one small aggregate. Store or checkpoint
    ``counts`` first when they come from a long plan, since they are read
    twice (bounds and fill).
    """
    run_ts = F.localtimestamp() if run_ts is None else run_ts
    lo, hi = bounds if bounds is not None else time_bounds(counts, "pickup_datetime")
    cols = ["zone_id", "pickup_datetime", "trip_count", "load_timestamp"]
    if lo is None:
        filled = counts.select(*cols).limit(0)
    else:
        grid = zone_hour_grid(counts, lo, hi)
        in_range = counts.where(F.col("pickup_datetime").between(ntz_literal(lo), ntz_literal(hi)))
        filled = fill_gaps(grid, in_range)
    return filled.select(*cols, run_ts.cast("timestamp_ntz").alias("update_timestamp"))


def fact_trip_hourly(cleaned: DataFrame, run_ts: Column | None = None,
                     bounds: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Dense zone-by-hour demand over the global hour range of cleaned trips."""
    counts = hourly_counts(cleaned).withColumnRenamed("pickup_hour", "pickup_datetime")
    return fact_from_counts(counts, run_ts, bounds)
