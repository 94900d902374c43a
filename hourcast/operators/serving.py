"""Dashboard roll-ups over a week-ahead forecast.

The forecast is sized by zones x 168 hours whatever the trip volume. Spark
broadcasts the zone dimension and shapes while they are below its size limit.
Saved dashboard requests grow with use; they are answered in one pass by an
equi-join against per-day summaries of the forecast, never by pairing every
request with every forecast row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.panel import ntz_literal
from hourcast.operators.series import recent_history


def forecast_view(forecast: DataFrame, zones: DataFrame, ts: str = "pickup_datetime",
                  value: str = "predicted", round_up: bool = False) -> DataFrame:
    """zone_id, zone_name, borough, datetime, predicted_demand; unknown zones drop out.

    ``zones`` is the zone lookup as delivered (LocationID, Borough, Zone).
    With ``round_up`` the prediction is rounded up to a whole number
    (-0.3 gives 0, -1.2 gives -1; negatives are kept).
    """
    dim = zones.select(F.col("LocationID").cast("bigint").alias("zone_id"),
                       F.col("Zone").alias("zone_name"), F.col("Borough").alias("borough"))
    demand = F.ceil(F.col(value)) if round_up else F.col(value)
    return (forecast.select("zone_id", F.col(ts).alias("datetime"), demand.cast("bigint").alias("predicted_demand"))
            .join(dim, "zone_id")
            .select("zone_id", "zone_name", "borough", "datetime", "predicted_demand"))


def _within(column: str, bound, later: bool) -> Column:
    """Whether ``column`` is on the right side of ``bound``: a date counts as the whole day, a timestamp is exact."""
    if isinstance(bound, str):
        bound = datetime.fromisoformat(bound) if len(bound) > len("2024-01-01") else date.fromisoformat(bound)
    exact = isinstance(bound, datetime)
    value = F.col(column) if exact else F.to_date(F.col(column))
    limit = ntz_literal(bound) if exact else bound if isinstance(bound, Column) else F.lit(bound)
    return value >= limit if later else value <= limit


def selection(zone_names: list[str] | None, boroughs: list[str] | None, start=None, end=None,
              datetime_col: str = "datetime") -> Column:
    """The dashboard rule: optional IN lists (empty means all), whole-day date bounds or exact timestamp bounds."""
    cond = F.lit(True)
    if zone_names:
        cond = cond & F.col("zone_name").isin(list(zone_names))
    if boroughs:
        cond = cond & F.col("borough").isin(list(boroughs))
    if start is not None:
        cond = cond & _within(datetime_col, start, later=True)
    if end is not None:
        cond = cond & _within(datetime_col, end, later=False)
    return cond


def filter_forecast(view: DataFrame, zone_names=None, boroughs=None, start=None, end=None) -> DataFrame:
    return view.where(selection(zone_names, boroughs, start, end))


def zone_demand(view: DataFrame) -> DataFrame:
    """Mean predicted demand per zone id (names may repeat across ids)."""
    return (view.groupBy("zone_id")
            .agg(F.any_value("zone_name").alias("zone_name"), F.avg("predicted_demand").alias("mean_demand")))


def borough_demand(view: DataFrame) -> DataFrame:
    """Total predicted demand and number of zones per borough."""
    return view.groupBy("borough").agg(F.sum("predicted_demand").cast("bigint").alias("total_demand"),
                                       F.count_distinct("zone_id").alias("zones"))


def top_zones(demand: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the highest mean demand, ranked (ties by zone id)."""
    order = [F.desc("mean_demand"), F.asc("zone_id")]
    top = demand.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "zone_id", "zone_name", "mean_demand")


def dashboard_domains(view: DataFrame) -> DataFrame:
    """Sorted distinct zone names and boroughs, and the forecast time range."""
    return view.agg(
        F.sort_array(F.collect_set("zone_name")).alias("zone_names"),
        F.sort_array(F.collect_set("borough")).alias("boroughs"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def shape_ids(shapes: DataFrame) -> DataFrame:
    """Zone polygons keyed by the integer zone id in ``properties.locationid``."""
    raw_id = F.regexp_replace(F.col("properties.locationid"), r"^\s+|\s+$", "")
    return shapes.select(raw_id.try_cast("bigint").alias("zone_id"),
                         F.get_json_object("geometry", "$.type").alias("geometry_type"),
                         F.col("geometry"))


def attach_geometry(demand: DataFrame, shapes: DataFrame) -> DataFrame:
    """Zone demand with the zone's polygons; unmatched zones and shapes drop out."""
    geo = shape_ids(shapes).where(F.col("zone_id").isNotNull())
    return demand.join(geo, "zone_id").select("zone_id", "zone_name", "mean_demand", "geometry_type", "geometry")


def answer_requests(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Forecast demand per borough for each saved dashboard selection.

    The view is first summarised per zone and day and per borough and day. Each
    request is turned into match keys: its distinct zone names, else its distinct
    boroughs, else one key that stands for every borough. Requests that name
    zones meet the zone summary, all others the much smaller borough summary. One
    equi-join on the key, a residual filter (borough list, dates) and a roll-up
    per (request, borough) answer all requests together.
    """
    per_zone = (view.groupBy("zone_name", "borough", F.to_date("datetime").alias("day"))
                .agg(F.count(F.lit(1)).alias("hours"), F.sum("predicted_demand").alias("demand")))
    per_borough = per_zone.groupBy("borough", "day").agg(F.sum("hours").alias("hours"), F.sum("demand").alias("demand"))
    keyed = per_zone.select(F.concat(F.lit("z:"), "zone_name").alias("match_key"), "borough", "day", "hours", "demand").unionByName(
        per_borough.select(F.explode(F.array(F.concat(F.lit("b:"), "borough"), F.lit("*"))).alias("match_key"),
                           "borough", "day", "hours", "demand"))
    names = F.array_distinct(F.coalesce(F.col("zone_names"), F.array().cast("array<string>")))
    bors = F.array_distinct(F.coalesce(F.col("boroughs"), F.array().cast("array<string>")))
    keys = (F.when(F.size(names) > 0, F.transform(names, lambda n: F.concat(F.lit("z:"), n)))
            .when(F.size(bors) > 0, F.transform(bors, lambda b: F.concat(F.lit("b:"), b)))
            .otherwise(F.array(F.lit("*"))))
    req = requests.select("request_id", "start_date", "end_date", bors.alias("_boroughs"),
                          F.explode(keys).alias("match_key"))
    matched = req.join(keyed, "match_key")
    keep = ((F.size("_boroughs") == 0) | F.array_contains("_boroughs", F.col("borough"))) \
        & (F.col("start_date").isNull() | (F.col("day") >= F.col("start_date"))) \
        & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date")))
    return (matched.where(keep)
            .groupBy("request_id", "borough")
            .agg(F.sum("hours").cast("bigint").alias("hours"), F.sum("demand").cast("bigint").alias("total_demand")))


def demand_trend(fact: DataFrame, forecast: DataFrame, zones: DataFrame, last: datetime) -> DataFrame:
    """How each listed zone's forecast week compares with the week of actual demand up to ``last``.

    ``forecast`` has ``zone_id`` and ``predicted`` for every hour of the week after ``last``. Zones missing from the lookup drop out.
    """
    week = recent_history(fact, last).groupBy("zone_id").agg(F.sum("trip_count").alias("last_week_demand"))
    ahead = forecast.groupBy("zone_id").agg(F.sum(F.col("predicted").cast("double")).alias("forecast_demand"))
    names = zones.select(F.col("LocationID").cast("bigint").alias("zone_id"), F.col("Zone").alias("zone_name"))
    change = F.col("forecast_demand") - F.col("last_week_demand")
    trend = F.when(change > 0, "up").when(change < 0, "down").otherwise("flat")
    return week.join(ahead, "zone_id").join(names, "zone_id").select(
        "zone_id", "zone_name", "last_week_demand", "forecast_demand", change.alias("change"),
        (change / F.nullif(F.col("last_week_demand"), F.lit(0))).alias("change_ratio"), trend.alias("trend"))


def coverage(forecast: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: how much forecast demand belongs to zones that the lookup lists, and which zones it lacks."""
    by_zone = forecast.groupBy("zone_id").agg(F.sum("predicted").alias("demand"))
    listed = zones.select(F.col("LocationID").cast("bigint").alias("zone_id"), F.lit(True).alias("listed")).distinct()
    rows = by_zone.join(listed, "zone_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    shown = F.coalesce(F.sum(F.when(F.col("listed"), F.col("demand"))), F.lit(0))
    total = F.coalesce(F.sum("demand"), F.lit(0))
    return rows.agg(
        F.count(F.lit(1)).alias("zones"), F.count_if("listed").alias("shown_zones"), total.alias("forecast_demand"),
        shown.alias("shown_demand"), (total - shown).alias("missing_demand"),
        F.sort_array(F.collect_set(F.when(~F.col("listed"), F.col("zone_id")))).alias("missing_zone_ids"))
