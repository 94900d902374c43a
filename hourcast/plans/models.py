"""Model jobs: training, hold-out checks, tuning, retraining, recursive forecasts, publishing.

Training rows come from the feature table. A fitted model is stored
under a key made from the input files (path, size, modification time), the
settings, the cutoff and the library's source, so every job that needs a model reuses
one fit, and a change to the inputs yields a new model. What others read (the production
model, the forecast and its view) is released under a fixed name and replaced as a whole.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import boosting, forecast, model, serving
from hourcast.operators.features import training_view as training_rows
from hourcast.operators.panel import ntz_literal
from hourcast.operators.series import HORIZON, last_hour
from hourcast.plans.layers import holidays_plan, hourly_features, stored_panel
from hourcast.session import shared_folder
from hourcast.sources import read_table, table_path
from hourcast.sources.layer_store import code_digest, file_signature
from hourcast.sources.release import read_released, replace_table

# Train on hours before this instant, hold out the rest.
TRAIN_CUTOFF = "2024-06-01T00:00:00"
# Replay a week-ahead forecast from this instant; retrain on everything before it.
BACKTEST_CUTOFF = "2024-06-24T00:00:00"
SEARCH_DRAWS = 15
SEARCH_FOLDS = 3


def released(spark: SparkSession, name: str) -> str:
    """Where the table that others read as ``name`` is released."""
    return f"{shared_folder(spark)}/hourcast/released/{name}"


def _training(spark: SparkSession, source_dir: str) -> DataFrame:
    return training_rows(hourly_features(spark, source_dir))


def stored_models(spark: SparkSession, source_dir: str, settings: list[model.BoostSettings], cutoff: str) -> list[DataFrame]:
    """Models fitted on training rows before ``cutoff``, fitted side by side and stored on first use."""
    signature = file_signature(spark, [table_path(source_dir, "trip_records"), table_path(source_dir, "holiday_seed")])
    keys = [model.settings_key(one, {"inputs": signature, "train_before": cutoff, "code": code_digest()}) for one in settings]

    def fit(absent: list[int]) -> DataFrame:
        train, _ = model.time_split(_training(spark, source_dir), cutoff)
        return boosting.fit_models(model.training_table(train), [settings[i] for i in absent])

    return model.load_or_fit(spark, f"{shared_folder(spark)}/hourcast/models/boosted_trees", keys, fit)


def production_model(spark: SparkSession, source_dir: str, cutoff: str = TRAIN_CUTOFF) -> model.Forest:
    trees, = stored_models(spark, source_dir, [model.PRESETS["production"]], cutoff)
    return model.Forest(trees)


def train_demand_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the production model, release it and report hold-out errors against two baselines."""
    trees, = stored_models(spark, source_dir, [model.PRESETS["production"]], TRAIN_CUTOFF)
    current = replace_table(trees, released(spark, "demand_model"))
    train, test = model.time_split(_training(spark, source_dir), TRAIN_CUTOFF)
    train_rows, mean = train.agg(F.count("*"), F.avg("trip_count")).first()

    def rmse(predicted):
        error = predicted - F.col("trip_count")
        return F.sqrt(F.avg(error * error))

    return model.predict(model.Forest(current), test).agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("trip_count"))).alias("test_mae"),
        rmse(F.col("prediction")).alias("test_rmse"),
        rmse(F.lit(mean)).alias("mean_rmse"),
        rmse(F.col("lag_168")).alias("naive_rmse"))


def holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and one-step-ahead predicted demand for every hold-out zone-hour."""
    _, test = model.time_split(_training(spark, source_dir), TRAIN_CUTOFF)
    return model.predict(production_model(spark, source_dir), test).select(
        "zone_id", "pickup_datetime", F.col("trip_count").alias("actual"), F.col("prediction").alias("predicted"),
        (F.col("prediction") - F.col("trip_count")).alias("error"))


def zone_holdout_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-zone hold-out rows, MAE and RMSE of the production model."""
    _, test = model.time_split(_training(spark, source_dir), TRAIN_CUTOFF)
    return model.errors(model.predict(production_model(spark, source_dir), test), by=["zone_id"])


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of each feature in the production model, largest first."""
    ranked = model.feature_importance(production_model(spark, source_dir))
    return spark.createDataFrame([(name, share, i) for i, (name, share) in enumerate(ranked, 1)],
                                 "feature string, importance double, rank int")


def _errors_by_model(scored: dict[str, DataFrame]) -> DataFrame:
    parts = [model.errors(rows).select(F.lit(name).alias("model"), "*") for name, rows in scored.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compare_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out errors of the default, production and tuned settings and a seasonal baseline."""
    _, test = model.time_split(_training(spark, source_dir), TRAIN_CUTOFF)
    names = ["default", "production", "tuned"]
    fitted = stored_models(spark, source_dir, [model.PRESETS[name] for name in names], TRAIN_CUTOFF)
    scored = {name: model.predict(model.Forest(trees), test) for name, trees in zip(names, fitted, strict=True)}
    return _errors_by_model(scored | {"seasonal_naive": test.withColumn("prediction", F.col("lag_168").cast("double"))})


def tune_model_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random search over boosted-tree settings with time-blocked CV, then refit and release the best."""
    train, _ = model.time_split(_training(spark, source_dir), TRAIN_CUTOFF)
    results = model.cross_validate(train, model.draw_settings(model.search_space(), SEARCH_DRAWS), SEARCH_FOLDS)
    best = model.best_setting(results)
    trees, = stored_models(spark, source_dir, [best], TRAIN_CUTOFF)
    replace_table(trees, released(spark, "tuned_model"))
    rows = [(s.trees, s.learning_rate, s.leaves, s.max_depth, s.min_leaf, rmse, s == best) for s, rmse in results]
    return spark.createDataFrame(rows, "num_trees int, learning_rate double, num_leaves int, max_depth int, min_leaf int, "
                                       "cv_rmse double, is_best boolean")


def retrain_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit the production settings on newer rows and release whichever model errs less on the rows after them.

    ``current`` was trained before ``TRAIN_CUTOFF``, ``challenger`` before ``BACKTEST_CUTOFF``; both predict every
    later row. With equal errors the current model stays.
    """
    rows = _training(spark, source_dir)
    _, test = model.time_split(rows, BACKTEST_CUTOFF)
    bounds = {"current": TRAIN_CUTOFF, "challenger": BACKTEST_CUTOFF}
    trees = {name: stored_models(spark, source_dir, [model.PRESETS["production"]], bound)[0] for name, bound in bounds.items()}
    found = {r["model"]: r for r in _errors_by_model(
        {name: model.predict(model.Forest(nodes), test) for name, nodes in trees.items()}).collect()}
    best = min(bounds, key=lambda name: found[name]["rmse"])
    replace_table(trees[best], released(spark, "retrained_model"))
    counts = {name: model.time_split(rows, bound)[0].count() for name, bound in bounds.items()}
    report = [(name, datetime.fromisoformat(bound), counts[name], found[name]["rows"], found[name]["mae"], found[name]["rmse"], name == best)
              for name, bound in bounds.items()]
    return spark.createDataFrame(report, "model string, trained_before timestamp_ntz, train_rows bigint, test_rows bigint, "
                                         "mae double, rmse double, released boolean")


def recursive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-ahead recursive forecast of every zone; replaces the forecast table."""
    table = forecast.recursive_forecast(
        stored_panel(spark, source_dir), holidays_plan(spark, source_dir), production_model(spark, source_dir).predict)
    return replace_table(table, released(spark, "zone_hourly_forecast"))


def publish_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast as the dashboard's view: zone name, borough, hour, demand rounded up."""
    view = serving.forecast_view(recursive_forecast(spark, source_dir), read_table(spark, source_dir, "zone_lookup"),
                                 value="trip_count", round_up=True)
    return replace_table(view, released(spark, "forecast_view"))


def _with_actuals(predicted: DataFrame, fact: DataFrame) -> DataFrame:
    """Forecast rows with the panel's count of the same zone and hour as ``actual``, and the one a week earlier as ``naive``."""
    keys = {"zone": "zone_id", "at": "pickup_datetime"}
    hours = [fact.select(F.col("zone_id").alias("zone"), F.timestamp_add("HOUR", F.lit(later), F.col("pickup_datetime")).alias("at"),
                         F.col("trip_count").alias(name)) for name, later in (("actual", 0), ("naive", HORIZON))]
    for side in hours:
        same = predicted["zone_id"].eqNullSafe(side["zone"]) & (predicted["pickup_datetime"] == side["at"])
        predicted = predicted.join(side, same, "left").drop(*keys)
    return predicted


def backtest_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-ahead forecast replayed from a past cutoff, lined up with actual demand by zone and hour."""
    cutoff = datetime.fromisoformat(BACKTEST_CUTOFF)
    fact = stored_panel(spark, source_dir)
    score = production_model(spark, source_dir, BACKTEST_CUTOFF).predict
    steps = forecast.forecast_from(fact, holidays_plan(spark, source_dir), score, [cutoff]).select(
        "zone_id", (F.timestamp_diff("HOUR", ntz_literal(cutoff), F.col("pickup_datetime")) + 1).cast("int").alias("step"),
        "pickup_datetime", F.col("trip_count").alias("predicted"))
    return _with_actuals(steps, fact).select("zone_id", "step", "pickup_datetime", "actual", "predicted")


def model_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the production model's week-ahead forecasts, by zone, from every week since its training ended.

    All weeks are forecast at once, each from the panel rows before it.
    """
    fact = stored_panel(spark, source_dir)
    last, start = last_hour(fact), datetime.fromisoformat(TRAIN_CUTOFF)
    weeks = max(0, int((last - start).total_seconds() // 3600 + 1) // HORIZON)
    cutoffs = [start + timedelta(hours=HORIZON * i) for i in range(weeks)]
    schema = "cutoff timestamp_ntz, zone_id bigint, actual_trips bigint, mae double, rmse double, bias double, naive_mae double"
    if not cutoffs:
        return spark.createDataFrame([], schema)
    rows = forecast.forecast_from(fact, holidays_plan(spark, source_dir), production_model(spark, source_dir).predict, cutoffs).select(
        "origin", "zone_id", "pickup_datetime", F.col("trip_count").alias("predicted"))
    error = F.col("predicted") - F.col("actual")
    by_zone = _with_actuals(rows, fact).groupBy("origin", "zone_id").agg(
        F.sum("actual").alias("actual_trips"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"), F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"))
    return by_zone.select(F.timestamp_add("HOUR", F.col("origin") * HORIZON, ntz_literal(start)).alias("cutoff"), *by_zone.columns[1:])


__all__ = [
    "backtest_forecast", "compare_models", "feature_importance", "holdout_predictions", "model_forecast_accuracy",
    "publish_forecast", "read_released", "recursive_forecast", "released", "retrain_model", "train_demand_model",
    "tune_model_search", "zone_holdout_errors",
]
