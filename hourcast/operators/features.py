"""Calendar, holiday, lag and rolling features over the hourly panel.

All window columns share one partitioning (zone) and one ordering (hour), so
Spark evaluates them in a single Window operator after a single shuffle. On a
dense panel every zone has the same number of rows, so the window partitions
are balanced whatever the trip skew was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions import calendar_parts

# Number that rows without a pickup zone carry as their zone feature.
NO_ZONE = -1

FEATURES = [
    "zone_id", "hour", "dayofweek", "dayofmonth", "month", "quarter", "year", "dayofyear",
    "is_holiday", "lag_1", "lag_24", "lag_168", "rolling_avg_24h", "rolling_avg_7d", "rolling_std_24h",
]

FEATURE_TABLE_COLUMNS = ["zone_id", "pickup_datetime", "trip_count"] + FEATURES[1:]


def series_window(key: str = "zone_id", ts: str = "pickup_datetime"):
    return Window.partitionBy(key).orderBy(ts)


def with_calendar(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    return df.select("*", *calendar_parts(ts))


def flag_holidays(df: DataFrame, holidays: DataFrame, ts: str = "pickup_datetime",
                  with_name: bool = False) -> DataFrame:
    """Add is_holiday (0/1) for rows whose calendar date is a holiday date.

    The dimension is reduced to one row per date first, so a date listed
    twice never multiplies rows.
    """
    per_date = holidays.groupBy("holiday_date").agg(F.min("holiday_name").alias("_holiday_name"))
    dim = per_date.select(F.col("holiday_date").alias("_hdate"), "_holiday_name")
    joined = df.join(dim, F.to_date(F.col(ts)) == F.col("_hdate"), "left")
    out = joined.withColumn("is_holiday", F.when(F.col("_hdate").isNotNull(), 1).otherwise(0).cast("int"))
    if with_name:
        out = out.withColumnRenamed("_holiday_name", "holiday_name")
    else:
        out = out.drop("_holiday_name")
    return out.drop("_hdate")


def lag_columns(y: str = "trip_count", offsets=(1, 24, 168), w=None) -> list[Column]:
    """Value k rows earlier in the series (true lags)."""
    w = w if w is not None else series_window()
    return [F.lag(y, k).over(w).alias(f"lag_{k}") for k in offsets]


def lead_columns(y: str = "trip_count", offsets=(1, 24, 168), w=None, prefix: str = "lag_") -> list[Column]:
    """Value k rows later in the series: what a negative lag offset computes."""
    w = w if w is not None else series_window()
    return [F.lead(y, k).over(w).alias(f"{prefix}{k}") for k in offsets]


def with_running_sums(df: DataFrame, y: str = "trip_count", w=None) -> DataFrame:
    """Add running count, sum and sum of squares of ``y`` up to each row (inclusive)."""
    w = w if w is not None else series_window()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(y)
    return df.select("*", F.count(v).over(upto).alias("_cn"), F.sum(v).over(upto).alias("_cs"),
                     F.sum(v * v).over(upto).alias("_cq"))


def trailing(n: int, w=None) -> tuple[Column, Column, Column]:
    """Count, sum and sum of squares of the ``n`` rows before each row (current row excluded).

    Differences of running sums: O(rows) per series, where a sliding frame is
    re-aggregated for every row (O(rows x n)). Integer counts keep the sums exact.
    Needs ``with_running_sums`` first.
    """
    w = w if w is not None else series_window()

    def before(c: str) -> Column:
        return F.coalesce(F.lag(c, 1).over(w), F.lit(0)) - F.coalesce(F.lag(c, n + 1).over(w), F.lit(0))

    return before("_cn"), before("_cs"), before("_cq")


def _mean(cnt: Column, total: Column) -> Column:
    return F.when(cnt > 0, total.cast("double") / cnt.cast("double"))


def _sample_std(cnt: Column, total: Column, squares: Column) -> Column:
    num = (cnt * squares - total * total).cast("double")
    return F.when(cnt > 1, F.sqrt(F.greatest(num, F.lit(0.0)) / (cnt * (cnt - 1)).cast("double")))


def rolling_columns(y: str = "trip_count", w=None, strict: bool = False) -> list[Column]:
    """Trailing mean of 24 and 168 rows and sample deviation of 24 rows, current row excluded.

    Needs ``with_running_sums`` first. With ``strict`` a value exists only
    when the whole window is available.
    """
    w = w if w is not None else series_window()
    n24, s24, q24 = trailing(24, w)
    n168, s168, _ = trailing(168, w)
    avg24, avg168, std24 = _mean(n24, s24), _mean(n168, s168), _sample_std(n24, s24, q24)
    if strict:
        avg24 = F.when(n24 == 24, avg24)
        avg168 = F.when(n168 == 168, avg168)
        std24 = F.when(n24 == 24, std24)
    return [avg24.alias("rolling_avg_24h"), avg168.alias("rolling_avg_7d"), std24.alias("rolling_std_24h")]


def hourly_features(fact: DataFrame, holidays: DataFrame, run_ts: Column | None = None,
                    with_audit: bool = False) -> DataFrame:
    """Feature rows after each zone's first 168 hours (true lags only)."""
    base = flag_holidays(with_calendar(fact.select("zone_id", "pickup_datetime", "trip_count",
                                                   *(["load_timestamp"] if with_audit else []))), holidays)
    w = series_window()
    out = with_running_sums(base, w=w).select("*", *lag_columns(w=w), *rolling_columns(w=w))
    out = out.where(F.col("lag_168").isNotNull())
    cols = list(FEATURE_TABLE_COLUMNS)
    if with_audit:
        run_ts = F.localtimestamp() if run_ts is None else run_ts
        out = out.withColumn("update_timestamp", run_ts.cast("timestamp_ntz"))
        cols += ["load_timestamp", "update_timestamp"]
    return out.select(*cols)


def as_written_features(fact: DataFrame, holidays: DataFrame) -> DataFrame:
    """Legacy feature table: 'lags' look forward and each zone loses its last 168 hours."""
    base = flag_holidays(with_calendar(fact.select("zone_id", "pickup_datetime", "trip_count")), holidays)
    w = series_window()
    out = with_running_sums(base, w=w).select("*", *lead_columns(w=w), *rolling_columns(w=w))
    return out.where(F.col("lag_168").isNotNull()).select(*FEATURE_TABLE_COLUMNS)


def training_view(features: DataFrame) -> DataFrame:
    """The fifteen features, the hour and the target where the 24-hour deviation exists."""
    return (features.where(F.col("rolling_std_24h").isNotNull())
            .select(*FEATURES, "pickup_datetime", "trip_count"))


def strict_rolling_features(fact: DataFrame) -> DataFrame:
    """Rolling mean and deviation that exist only over full windows; no row dropped."""
    w = series_window()
    base = with_running_sums(fact.select("zone_id", "pickup_datetime", "trip_count"), w=w)
    return base.select("zone_id", "pickup_datetime", "trip_count", *rolling_columns(w=w, strict=True))


def demand_differences(fact: DataFrame) -> DataFrame:
    """First and second differences of demand within each zone."""
    w = series_window()
    d1 = F.col("trip_count") - F.lag("trip_count", 1).over(w)
    step = fact.select("zone_id", "pickup_datetime", "trip_count", d1.cast("bigint").alias("diff_1"))
    return step.select("*", (F.col("diff_1") - F.lag("diff_1", 1).over(w)).cast("bigint").alias("diff_2"))
