"""Demand spikes against the same hour of earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.features import series_window

WEEK = 168


def demand_anomalies(fact: DataFrame, weeks: int = 8, deviations: int = 3) -> DataFrame:
    """Zone-hours with far more trips than the same hour had in the ``weeks`` weeks before.

    ``fact`` is the dense panel. ``expected`` and ``deviation`` are mean and sample deviation of the earlier counts. A row is a spike
    if it exceeds the mean by more than ``deviations`` times the deviation, or times 1 where that is larger. Both sides are
    compared as whole numbers, so a count at the limit is never a spike. Rows without ``weeks`` earlier weeks are left out.
    """
    w = series_window()
    rows = fact.select("zone_id", "pickup_datetime", "trip_count",
                       F.array(*[F.lag("trip_count", WEEK * k).over(w) for k in range(1, weeks + 1)]).alias("earlier"))
    total = F.aggregate("earlier", F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    squares = F.aggregate("earlier", F.lit(0).cast("long"), lambda sum_, n: sum_ + n * n)
    rows = rows.select("zone_id", "pickup_datetime", "trip_count", total.alias("total"), squares.alias("squares"))
    excess, spread = weeks * F.col("trip_count") - F.col("total"), weeks * F.col("squares") - F.col("total") * F.col("total")
    spike = (excess > deviations * weeks) & ((weeks - 1) * excess * excess > deviations * deviations * weeks * spread)
    expected = F.col("total") / weeks
    return rows.where(spike).select(
        "zone_id", "pickup_datetime", "trip_count", expected.alias("expected"),
        F.sqrt(spread / (weeks * (weeks - 1))).alias("deviation"), (F.col("trip_count") - expected).alias("excess"))
