"""The monthly run: from newly landed trip files to the forecast that the dashboard reads.

The layers, the model and the forecasts live under one warehouse folder. Every step picks up where a stopped run
left off, and the published forecast is replaced last and as a whole. It names the version of the layers that it
was made from, so a run without new files sees that nothing is left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import boosting, forecast, model, serving
from hourcast.operators.features import training_view
from hourcast.plans import refresh
from hourcast.sources.release import read_released, replace_table

VIEW_SCHEMA = "zone_id bigint, zone_name string, borough string, datetime timestamp_ntz, predicted_demand bigint"


def _view_root(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/released/forecast_view"


def published_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    """The forecast that readers see now; empty before the first is published."""
    view = read_released(spark, _view_root(warehouse))
    return spark.createDataFrame([], VIEW_SCHEMA) if view is None else view.drop("layers_version")


def publish(predicted: DataFrame, zones: DataFrame, warehouse: str, version: int) -> None:
    """Replace the published forecast by ``predicted``, made from ``version`` of the layers."""
    view = serving.forecast_view(predicted, zones, value="trip_count", round_up=True)
    replace_table(view.withColumn("layers_version", F.lit(version)), _view_root(warehouse))


def monthly_run(spark: SparkSession, landing_dir: str, warehouse: str, holiday_seed: DataFrame, zones: DataFrame,
                settings: model.BoostSettings = model.PRESETS["production"]) -> DataFrame:
    """Take in new files, refit the model on all history and publish the week ahead; returns what readers see."""
    version = refresh.refresh(spark, landing_dir, warehouse, holiday_seed)
    view = read_released(spark, _view_root(warehouse))
    if version < 0 or (view is not None and not view.where(F.col("layers_version") == version).isEmpty()):
        return published_forecast(spark, warehouse)
    released = f"{warehouse.rstrip('/')}/released"
    rows = model.training_table(training_view(refresh.stored_features(spark, warehouse)))
    trees = replace_table(boosting.fit_models(rows, [settings]).drop("model"), f"{released}/demand_model")
    predicted = forecast.recursive_forecast(
        refresh.stored_panel(spark, warehouse), refresh.stored_holidays(spark, warehouse), model.Forest(trees).predict)
    publish(replace_table(predicted, f"{released}/zone_hourly_forecast"), zones, warehouse, version)
    return published_forecast(spark, warehouse)
