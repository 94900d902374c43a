"""Recursive week-ahead forecasts for every zone, from one or several origins at once.

Each hour's prediction is the next hour's history, so the hours follow one another, but zones and origins do
not depend on each other. One state row per (origin, zone) holds the 168 values before the
forecast. Spark spreads these rows, and all rows of a batch advance together, hour by hour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions import calendar_parts
from hourcast.operators.features import FEATURES, NO_ZONE, flag_holidays
from hourcast.operators.panel import ntz_literal
from hourcast.operators.series import HORIZON, last_hour
from hourcast.session import ship_package

CALENDAR = ["hour", "dayofweek", "dayofmonth", "month", "quarter", "year", "dayofyear", "is_holiday"]
FORECAST_COLUMNS = ["zone_id", "pickup_datetime"] + FEATURES[1:] + ["trip_count"]
_SCHEMA = ("origin int, zone_id long, pickup_datetime timestamp_ntz, " + ", ".join(f"{c} int" for c in CALENDAR)
           + ", " + ", ".join(f"{c} double" for c in FEATURES[9:]) + ", trip_count double")


def next_features(zone: np.ndarray, calendar: np.ndarray, history: np.ndarray) -> np.ndarray:
    """The fifteen features of the next hour for every row, from its calendar and its last 168 values."""
    day = history[:, -24:]
    return np.column_stack([zone, calendar, history[:, -1], history[:, -24], history[:, -168],
                            day.mean(axis=1), history[:, -168:].mean(axis=1), day.std(axis=1, ddof=1)])


def origin_states(fact: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """One row per origin and zone: ``origin`` (position in ``cutoffs``), ``zone_id``, ``n`` and ``history``.

    ``history`` holds the values of the ``HORIZON`` hours before the cutoff, oldest first.
    """
    past = fact.where((F.col("pickup_datetime") < ntz_literal(max(cutoffs)))
                      & (F.col("pickup_datetime") >= ntz_literal(min(cutoffs) - timedelta(hours=HORIZON))))
    seen_by = F.array(*[F.when((F.col("pickup_datetime") < ntz_literal(c))
                               & (F.col("pickup_datetime") >= ntz_literal(c - timedelta(hours=HORIZON))), i) for i, c in enumerate(cutoffs)])
    rows = past.select(F.explode(F.array_compact(seen_by)).alias("origin"), "zone_id", "pickup_datetime", "trip_count")
    pairs = rows.groupBy("origin", "zone_id").agg(F.sort_array(F.collect_list(F.struct("pickup_datetime", "trip_count"))).alias("pairs"))
    return pairs.select("origin", F.coalesce("zone_id", F.lit(NO_ZONE)).alias("zone_id"), F.size("pairs").alias("n"),
                        F.col("pairs.trip_count").cast("array<double>").alias("history"))


def _calendar(holidays: DataFrame, cutoffs: list[datetime], horizon: int) -> pd.DataFrame:
    """Calendar parts and holiday flag of each forecast hour, in order of origin and step."""
    spark = holidays.sparkSession
    origins = spark.createDataFrame([(i, c) for i, c in enumerate(cutoffs)], "origin int, cutoff timestamp_ntz")
    steps = origins.select("origin", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("step"), "cutoff").select(
        "origin", "step", F.timestamp_add("HOUR", F.col("step"), F.col("cutoff")).alias("pickup_datetime"))
    return flag_holidays(steps.select("*", *calendar_parts("pickup_datetime")), holidays).orderBy("origin", "step").toPandas()


def forecast_from(fact: DataFrame, holidays: DataFrame, score: Callable[[np.ndarray], np.ndarray],
                  cutoffs: list[datetime], horizon: int = HORIZON) -> DataFrame:
    """Forecast ``horizon`` hours from each of ``cutoffs``, the first forecast hours, for every zone.

    Only panel rows before a cutoff count as its history. ``score`` maps feature rows (in the order of
    ``FEATURES``) to predictions. Returns ``origin``, the position in ``cutoffs``, and ``FORECAST_COLUMNS``.
    A zone with fewer than 168 hours of history is an error.
    """
    spark = fact.sparkSession
    ship_package(spark)
    calendar = _calendar(holidays, cutoffs, horizon)
    parts = calendar[CALENDAR].to_numpy(dtype="float64").reshape(len(cutoffs), horizon, -1)
    hours = calendar["pickup_datetime"].to_numpy().reshape(len(cutoffs), horizon)

    def advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for states in batches:
            short = states[states["n"] < HORIZON]
            if len(short):
                raise ValueError(f"zone {short['zone_id'].iloc[0]} has {short['n'].iloc[0]} hours of history; "
                                 f"a recursive forecast needs {HORIZON}")
            if states.empty:
                continue
            origin, zone = states["origin"].to_numpy(), states["zone_id"].to_numpy()
            history = np.stack(states["history"].to_list())
            for step in range(horizon):
                features = next_features(zone, parts[origin, step], history)
                predicted = score(features)
                out = pd.DataFrame(features[:, 1:], columns=FEATURES[1:]).astype({c: "int32" for c in CALENDAR})
                yield out.assign(origin=origin, zone_id=zone, pickup_datetime=hours[origin, step], trip_count=predicted)[
                    ["origin", *FORECAST_COLUMNS]]
                history = np.column_stack([history[:, 1:], predicted])

    # With a stated number of partitions, Spark does not merge this small table into one task.
    states = origin_states(fact, cutoffs).repartition(spark.sparkContext.defaultParallelism, "origin", "zone_id")
    return states.mapInPandas(advance, _SCHEMA).withColumn("zone_id", F.nullif("zone_id", F.lit(NO_ZONE)))


def recursive_forecast(fact: DataFrame, holidays: DataFrame, score: Callable[[np.ndarray], np.ndarray],
                       horizon: int = HORIZON) -> DataFrame:
    """Forecast of every zone for the hours after the panel's last one."""
    return forecast_from(fact, holidays, score, [last_hour(fact) + timedelta(hours=1)], horizon).drop("origin")
