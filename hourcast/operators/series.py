"""Per-series slices and week-ahead baselines over the hourly panel.

Everything is keyed by zone and bounded per zone (168 hours of state, 168
future steps), so per-group work never grows with the length of history.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.panel import ntz_literal, time_bounds

HORIZON = 168


def last_hour(fact: DataFrame) -> datetime | None:
    return time_bounds(fact, "pickup_datetime")[1]


def tail_state(fact: DataFrame, n: int = HORIZON) -> DataFrame:
    """Per zone: latest hour and the last ``n`` values in ascending time order."""
    w = Window.partitionBy("zone_id").orderBy(F.desc("pickup_datetime"))
    tail = fact.select("zone_id", "pickup_datetime", "trip_count",
                       F.row_number().over(w).alias("_back")).where(F.col("_back") <= n)
    agg = tail.groupBy("zone_id").agg(
        F.max("pickup_datetime").alias("last_hour"),
        F.sort_array(F.collect_list(F.struct("pickup_datetime", "trip_count"))).alias("_pairs"),
    )
    return agg.select("zone_id", "last_hour",
                      F.transform("_pairs", lambda p: p["trip_count"]).alias("history"),
                      F.size("_pairs").cast("int").alias("n"))


def head_per_series(fact: DataFrame, n: int = 24) -> DataFrame:
    """The first ``n`` rows of every zone with their 1-based position."""
    w = Window.partitionBy("zone_id").orderBy("pickup_datetime")
    return (fact.select("zone_id", F.row_number().over(w).cast("int").alias("position"),
                        "pickup_datetime", "trip_count")
            .where(F.col("position") <= n))


def future_grid(fact: DataFrame, horizon: int = HORIZON, last: datetime | None = None) -> DataFrame:
    """Every zone with steps 1..horizon after the global last hour; steps restart per zone."""
    last = last if last is not None else last_hour(fact)
    zones = fact.select("zone_id").distinct()
    steps = zones.select("zone_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select("zone_id", F.col("step").cast("int").alias("step"),
                        F.timestamp_add("HOUR", F.col("step"), ntz_literal(last)).alias("pickup_datetime"))


def recent_history(fact: DataFrame, last: datetime, hours: int = HORIZON) -> DataFrame:
    """Panel rows of the last ``hours`` hours up to ``last``; pruned at the scan."""
    since = ntz_literal(last - timedelta(hours=hours))
    return fact.where((F.col("pickup_datetime") > since) & (F.col("pickup_datetime") <= ntz_literal(last)))


def seasonal_naive_forecast(fact: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each future hour gets the zone's demand 168 hours earlier."""
    last = last_hour(fact)
    grid = future_grid(fact, horizon, last)
    history = recent_history(fact, last).select(
        F.col("zone_id").alias("_zone"),
        F.timestamp_add("HOUR", F.lit(HORIZON), F.col("pickup_datetime")).alias("_target"),
        F.col("trip_count").alias("predicted"))
    # Null-safe on the zone so a series keyed NULL is forecast like any other.
    on = grid["zone_id"].eqNullSafe(history["_zone"]) & (grid["pickup_datetime"] == history["_target"])
    return grid.join(history, on, "left").select(
        "zone_id", "step", "pickup_datetime", F.col("predicted").cast("bigint").alias("predicted"))


def history_with_forecast(fact: DataFrame, forecast: DataFrame) -> DataFrame:
    """Panel rows and forecast rows in one table, matched by column name."""
    hist = fact.select("zone_id", "pickup_datetime", "trip_count",
                       F.lit(None).cast("double").alias("predicted"), F.lit(False).alias("is_forecast"))
    fut = forecast.select("zone_id", "pickup_datetime", F.col("predicted").cast("double").alias("predicted"),
                          F.lit(True).alias("is_forecast"))
    return hist.unionByName(fut, allowMissingColumns=True).select(
        "zone_id", "pickup_datetime", "trip_count", "predicted", "is_forecast")


def recursive_seasonal_blend(fact: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Week-ahead forecast p(t) = (v(t-24) + v(t-168)) / 2, fed back hour by hour.

    Within one hour of day the recursion is linear: step r + 24k equals
    (v(T + r - 24) + sum_j a_j 2^j) / 2^(k+1) over the actual values a_j at
    T + r + 24j - 168. A running sum over a window partitioned by zone and
    hour of day computes it with no Python and no loop over steps.
    """
    if horizon > HORIZON:
        raise ValueError("the blend looks back 168 hours, so the horizon is at most 168")
    last = last_hour(fact)
    tail = recent_history(fact, last)
    s = (F.lit(HORIZON) - F.timestamp_diff("HOUR", F.col("pickup_datetime"), ntz_literal(last))).cast("int")
    base = tail.select("zone_id", s.alias("s"), F.col("trip_count").cast("double").alias("a"))
    base = base.select("*", ((F.col("s") - 1) % 24 + 1).alias("r"), ((F.col("s") - 1) / 24).cast("int").alias("k"))
    by_hour = Window.partitionBy("zone_id", "r")
    running = by_hour.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seed = F.max(F.when(F.col("k") == 6, F.col("a"))).over(by_hour)
    pred = (seed + F.sum(F.col("a") * F.pow(F.lit(2.0), F.col("k"))).over(running)) / F.pow(F.lit(2.0), F.col("k") + 1)
    out = base.select("zone_id", F.col("s").alias("step"), pred.alias("predicted")).where(F.col("step") <= horizon)
    return out.select("zone_id", "step",
                      F.timestamp_add("HOUR", F.col("step"), ntz_literal(last)).alias("pickup_datetime"),
                      "predicted")
