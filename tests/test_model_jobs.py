"""Every model job end to end on the smallest tables, with small tree settings.

The production settings take minutes per fit; here the presets and the
search space are swapped for tiny ones so the jobs' wiring and their laws
are checked quickly. The settings themselves are covered by the presets.
"""

import math

import pytest
from pyspark.sql import functions as F

from hourcast.operators import model
from hourcast.plans import layers, models

TINY = model.BoostSettings(trees=4, learning_rate=0.3, max_depth=3, row_sample=0.8, feature_sample=0.8, min_leaf=5)


@pytest.fixture()
def tiny_presets(monkeypatch):
    monkeypatch.setitem(model.PRESETS, "default", model.BoostSettings(trees=3, learning_rate=0.3, max_depth=2))
    monkeypatch.setitem(model.PRESETS, "production", TINY)
    monkeypatch.setitem(model.PRESETS, "tuned", model.BoostSettings(trees=5, learning_rate=0.1, max_depth=3,
                                                                     row_sample=0.7, feature_sample=0.9, min_leaf=3))
    monkeypatch.setattr(models, "SEARCH_DRAWS", 2)
    space = model.search_space(trees=(2, 3), rates=(0.1,), leaves=(4,), depths=(2,), smallest=(5,))
    monkeypatch.setattr(model, "search_space", lambda: space)


def test_training_reports_and_laws(spark, sf001, tiny_presets):
    summary = models.train_demand_model(spark, sf001).first()
    assert summary["test_mae"] <= summary["test_rmse"]
    zones = models.zone_holdout_errors(spark, sf001)
    pooled = zones.agg(F.sum("rows").alias("n"), F.sum(F.col("rows") * F.col("mae")).alias("abs"),
                       F.sum(F.col("rows") * F.col("rmse") * F.col("rmse")).alias("sq")).first()
    assert pooled["n"] == summary["test_rows"]
    assert pooled["abs"] / pooled["n"] == pytest.approx(summary["test_mae"])
    assert math.sqrt(pooled["sq"] / pooled["n"]) == pytest.approx(summary["test_rmse"])
    preds = models.holdout_predictions(spark, sf001)
    assert preds.count() == summary["test_rows"]
    assert preds.agg(F.avg(F.abs("error"))).first()[0] == pytest.approx(summary["test_mae"])
    imp = models.feature_importance(spark, sf001).toPandas()
    assert len(imp) == 15 and imp["importance"].sum() == pytest.approx(1.0)
    assert imp["rank"].tolist() == list(range(1, 16))


def test_compare_models_has_an_exact_naive_row(spark, sf001, tiny_presets):
    summary = models.train_demand_model(spark, sf001).first()
    rows = {r["model"]: r for r in models.compare_models(spark, sf001).collect()}
    assert set(rows) == {"default", "production", "tuned", "seasonal_naive"}
    assert rows["seasonal_naive"]["rmse"] == pytest.approx(summary["naive_rmse"])
    assert rows["production"]["rmse"] == pytest.approx(summary["test_rmse"])
    assert all(r["rows"] == summary["test_rows"] for r in rows.values())


def test_forecast_jobs_cover_every_zone_and_step(spark, sf001, tiny_presets):
    fact = layers.stored_panel(spark, sf001)
    zones = fact.where(F.col("zone_id").isNotNull()).select("zone_id").distinct().count()
    fc = models.recursive_forecast(spark, sf001)
    assert fc.count() == zones * 168
    view = models.publish_forecast(spark, sf001)
    assert view.where(F.col("predicted_demand") != F.ceil(F.col("predicted_demand"))).count() == 0
    bt = models.backtest_forecast(spark, sf001)
    assert bt.count() == zones * 168
    assert bt.agg(F.min("step"), F.max("step")).first() == (1, 168)
    assert bt.where(F.col("actual").isNull()).count() == 0


def test_retraining_releases_the_better_model(spark, sf001, tiny_presets):
    rows = models.retrain_model(spark, sf001).toPandas().set_index("model")
    assert rows["released"].sum() == 1 and rows["test_rows"].nunique() == 1
    assert rows["released"].idxmax() == rows["rmse"].idxmin()
    assert rows.loc["current", "train_rows"] < rows.loc["challenger", "train_rows"]
    assert models.read_released(spark, models.released(spark, "retrained_model")).count() > 4


def test_accuracy_over_past_weeks(spark, sf001, tiny_presets):
    out = models.model_forecast_accuracy(spark, sf001).toPandas()
    fact = layers.stored_panel(spark, sf001)
    first = fact.where("pickup_datetime >= '2024-06-01' and pickup_datetime < '2024-06-08'").groupBy("zone_id").agg(
        F.sum("trip_count").alias("n")).toPandas()
    assert len(out) == out["cutoff"].nunique() * fact.select("zone_id").distinct().count()
    week = out[out["cutoff"] == out["cutoff"].min()].merge(first, on="zone_id")
    assert len(week) and (week["actual_trips"] == week["n"]).all()
    assert (out["bias"].abs() <= out["mae"] + 1e-12).all() and (out["mae"] <= out["rmse"] + 1e-12).all()


def test_search_marks_one_best_setting(spark, sf001, tiny_presets):
    out = models.tune_model_search(spark, sf001).toPandas()
    assert len(out) == 2 and out["is_best"].sum() == 1
    best = out[out["is_best"]].iloc[0]
    assert best["cv_rmse"] == out["cv_rmse"].min()
