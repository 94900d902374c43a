"""Boosted trees and the recursive forecast on small built series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.operators import boosting, features, forecast, model

START = pd.Timestamp("2024-01-01 00:00:00")


def ramp_panel(spark, n=200, zones=(1,)):
    rows = [(z, START + pd.Timedelta(hours=i), i) for z in zones for i in range(n)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["zone_id", "pickup_datetime", "trip_count"])) \
        .select(F.col("zone_id").cast("bigint"), F.col("pickup_datetime").cast("timestamp_ntz"),
                F.col("trip_count").cast("bigint"))


def holidays_df(spark, dates):
    pdf = pd.DataFrame({"holiday_date": [pd.Timestamp(d).date() for d in dates], "holiday_name": ["Made-up Day"] * len(dates)})
    return spark.createDataFrame(pdf, "holiday_date date, holiday_name string")


def column(index):
    return lambda X: X[:, index] + 0.0


def test_recursion_feeds_predictions_back(spark):
    lag1 = features.FEATURES.index("lag_1")
    out = forecast.recursive_forecast(ramp_panel(spark), holidays_df(spark, []),
                                      lambda X: X[:, lag1] + 1.0)
    got = out.orderBy("pickup_datetime").toPandas()["trip_count"].tolist()
    assert got == [float(v) for v in range(200, 368)]


def test_seasonal_repeat_scorer_reads_actuals(spark):
    lag168 = features.FEATURES.index("lag_168")
    out = forecast.recursive_forecast(ramp_panel(spark), holidays_df(spark, []), column(lag168))
    pdf = out.orderBy("pickup_datetime").toPandas()
    assert pdf["trip_count"].tolist() == [float(v) for v in range(32, 200)]
    assert (pdf["lag_168"] == pdf["trip_count"]).all()


def test_first_step_features_equal_feature_table(spark):
    full = ramp_panel(spark, 200)
    last_hour = START + pd.Timedelta(hours=199)
    hol = holidays_df(spark, [last_hour.date()])
    table = features.hourly_features(full, hol).orderBy(F.desc("pickup_datetime")).limit(1).toPandas()
    out = forecast.recursive_forecast(ramp_panel(spark, 199), hol, column(0), horizon=1).toPandas()
    for c in features.FEATURES:
        assert float(out[c].iloc[0]) == pytest.approx(float(table[c].iloc[0])), c


def test_short_history_names_the_zone(spark):
    with pytest.raises(Exception, match="zone 7 has 100 hours"):
        forecast.recursive_forecast(ramp_panel(spark, 100, zones=(7,)), holidays_df(spark, []),
                                    column(0)).collect()


def test_error_metrics(spark):
    df = spark.createDataFrame([(3.0, 2.0), (0.0, 2.0), (5.0, 5.0)], "trip_count double, prediction double")
    row = model.errors(df).first()
    assert row["mae"] == pytest.approx(1.0)
    assert row["rmse"] == pytest.approx(1.290994, abs=1e-6)


def seasonal_training(spark, zones=3, hours=24 * 30):
    rng = np.random.default_rng(1)
    rows = []
    for z in range(1, zones + 1):
        for i in range(hours):
            rows.append((z, START + pd.Timedelta(hours=i), int(10 * z + 8 * np.sin(2 * np.pi * i / 24) + rng.poisson(2))))
    panel = spark.createDataFrame(pd.DataFrame(rows, columns=["zone_id", "pickup_datetime", "trip_count"])) \
        .select(F.col("zone_id").cast("bigint"), F.col("pickup_datetime").cast("timestamp_ntz"),
                F.col("trip_count").cast("bigint"))
    return panel, features.training_view(features.hourly_features(panel, holidays_df(spark, [])))


def test_origins_advance_together_and_see_only_their_past(spark):
    lag1 = features.FEATURES.index("lag_1")
    cutoffs = [(START + pd.Timedelta(hours=h)).to_pydatetime() for h in (168, 190)]
    out = forecast.forecast_from(ramp_panel(spark, zones=(1, 2)), holidays_df(spark, []), lambda X: X[:, lag1] + 1.0, cutoffs, horizon=3)
    got = out.orderBy("origin", "zone_id", "pickup_datetime").toPandas()
    assert got["trip_count"].tolist() == [168.0, 169, 170] * 2 + [190.0, 191, 192] * 2
    assert got["pickup_datetime"].iloc[0] == START + pd.Timedelta(hours=168)


def plain_best_split(values, target, min_leaf):
    """Largest drop of the squared error over all splits of one feature column, tried one by one."""
    def spread(part):
        return ((part - part.mean()) ** 2).sum()

    best = (0.0, None)
    for limit in np.unique(values)[:-1]:
        low = values <= limit
        if min(low.sum(), (~low).sum()) >= min_leaf:
            best = max(best, (spread(target) - spread(target[low]) - spread(target[~low]), limit), key=lambda x: x[0])
    return best


def small_table(spark, n=600):
    rng = np.random.default_rng(3)
    frame = pd.DataFrame({"a": rng.integers(0, 9, n).astype(float), "b": rng.normal(size=n), "c": rng.integers(0, 2, n).astype(float)})
    frame["y"] = np.round(3 * (frame["a"] > 4) + 2 * (frame["b"] > 0.3) * frame["c"] + rng.normal(size=n) / 4, 3)
    return frame, spark.createDataFrame(frame).repartition(4)


def test_first_split_is_the_best_of_all(spark):
    frame, rows = small_table(spark)
    table = boosting.bin_table(rows, ["a", "b", "c"], "y")
    nodes = boosting.fit_models(table, [model.BoostSettings(trees=1, learning_rate=1.0, leaves=2, min_leaf=20)]).toPandas()
    root = nodes[(nodes["tree"] == 1) & (nodes["node"] == 0)].iloc[0]
    # Column b is cut at quantiles; column a has one bin for each value.
    gain, limit = plain_best_split(frame["a"].to_numpy(), frame["y"].to_numpy(), 20)
    assert root["feature"] == 0 and root["threshold"] == limit + 0.5
    assert root["gain"] == pytest.approx(gain, rel=1e-5)


def test_trees_keep_their_limits_and_equal_the_spread_out_fit(spark):
    _, rows = small_table(spark)
    table = boosting.bin_table(rows, ["a", "b", "c"], "y")
    settings = model.BoostSettings(trees=12, learning_rate=0.3, leaves=7, max_depth=4, row_sample=0.8, feature_sample=0.7, min_leaf=15)
    nodes = boosting.fit_models(table, [settings, settings]).toPandas()
    one = nodes[nodes["model"] == 0].drop(columns="model").reset_index(drop=True)
    assert one.equals(nodes[nodes["model"] == 1].drop(columns="model").reset_index(drop=True))
    assert (one[one["low"] < 0].groupby("tree").size().iloc[1:] <= 7).all()
    spread = pd.DataFrame(boosting.boost_blocks(table, settings), columns=one.columns)
    assert len(spread) == len(one)
    assert np.allclose(spread.astype(float), one.astype(float), equal_nan=True, atol=1e-9)


def test_time_blocks_are_contiguous_and_near_equal(spark):
    _, rows = seasonal_training(spark, zones=1, hours=24 * 20)
    blocks = model.time_blocks(rows, 3).groupBy("fold").agg(
        F.min("pickup_datetime").alias("lo"), F.max("pickup_datetime").alias("hi"), F.count("*").alias("n")
    ).orderBy("fold").toPandas()
    assert blocks["fold"].tolist() == [0, 1, 2]
    assert (blocks["lo"].iloc[1:].to_numpy() > blocks["hi"].iloc[:-1].to_numpy()).all()
    assert blocks["n"].max() - blocks["n"].min() <= 1


def test_search_draws_distinct_settings_and_picks_smallest():
    space = model.search_space()
    assert len(space) == 48
    drawn = model.draw_settings(space, 15, seed=7)
    assert len(set(drawn)) == 15 and drawn == model.draw_settings(space, 15, seed=7)
    a, b = drawn[0], drawn[1]
    assert model.best_setting([(a, 2.0), (b, 1.0)]) == b
