"""Demand models over all zones: fit, store, score, evaluate and tune.

The training rows are the feature table (zones x hours), so their number is set by the hour range and
the zone count, not by the trip volume. A fitted model is a small table of tree nodes.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import random
import uuid
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators.boosting import BinnedTable, BoostSettings, Forest, bin_table, fold_errors
from hourcast.operators.features import FEATURES, NO_ZONE
from hourcast.operators.panel import ntz_literal
from hourcast.session import ship_package
from hourcast.sources.layer_store import commit_run, committed_run

TARGET = "trip_count"

# Named presets: the libraries' defaults, the production model and the tuned model. Trees bounded by depth
# alone may have a leaf for every path.
PRESETS = {
    "default": BoostSettings(trees=100, learning_rate=0.3, leaves=2**6, max_depth=6),
    "production": BoostSettings(trees=400, learning_rate=0.1, leaves=50, max_depth=8, row_sample=0.8,
                                feature_sample=0.8, min_leaf=30),
    "tuned": BoostSettings(trees=600, learning_rate=0.03, leaves=2**10, max_depth=10, row_sample=0.7,
                           feature_sample=0.9, min_leaf=3, min_gain=0.3),
}


def numbered_zones() -> Column:
    """The zone as a feature; rows without a zone count as zone ``NO_ZONE``."""
    return F.coalesce("zone_id", F.lit(NO_ZONE)).alias("zone_id")


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Training rows whose features and target all exist."""
    return rows.select(numbered_zones(), *[c for c in rows.columns if c != "zone_id"]).dropna(subset=[*FEATURES, TARGET])


def training_table(rows: DataFrame, fold: str | None = None) -> BinnedTable:
    """Complete training rows, binned once for any number of fits."""
    return bin_table(drop_incomplete(rows), FEATURES, TARGET, fold)


def predict(forest: Forest, df: DataFrame) -> DataFrame:
    """Rows of ``df`` plus a ``prediction`` column, neither rounded nor clipped."""
    ship_package(df.sparkSession)

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.predict(pd.concat(columns, axis=1).to_numpy(dtype="float64")))

    return df.withColumn("prediction", score(numbered_zones(), *FEATURES[1:]))


def errors(scored: DataFrame, actual: str = TARGET, predicted: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Row count, mean absolute error and root mean squared error, overall or per group."""
    e = F.col(predicted) - F.col(actual)
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def time_split(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows before ``cutoff`` and rows from it on."""
    c = ntz_literal(datetime.fromisoformat(cutoff))
    return df.where(F.col("pickup_datetime") < c), df.where(F.col("pickup_datetime") >= c)


def feature_importance(forest: Forest) -> list[tuple[str, float]]:
    """Split-gain importance of each feature, summing to 1; largest first, ties by name."""
    return sorted(zip(FEATURES, forest.importance(len(FEATURES)).tolist(), strict=True), key=lambda p: (-p[1], p[0]))


# ------------------------------------------------------------ model store


def settings_key(settings: BoostSettings, extra: dict) -> str:
    blob = json.dumps({"settings": asdict(settings), **extra}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:20]


def load_or_fit(spark: SparkSession, store: str, keys: list[str], fit: Callable[[list[int]], DataFrame]) -> list[DataFrame]:
    """The stored model of each key under ``store``; absent ones are fitted together and stored.

    ``fit`` gets the positions of the absent keys and returns their trees with the column ``model``, counted
    from 0. Each key names one set of inputs and settings, so a newer model for newer inputs sits
    beside older ones. A save that was cut off has no commit marker and is never read.
    """
    absent = [i for i, key in enumerate(keys) if committed_run(spark, f"{store}/{key}") is None]
    if absent:
        folder = f"{store}/fits/{uuid.uuid4().hex}"
        fit(absent).write.parquet(folder)
        fitted = spark.read.parquet(folder)
        for position, i in enumerate(absent):
            run = f"{store}/{keys[i]}/{uuid.uuid4().hex}"
            fitted.where(F.col("model") == position).drop("model").coalesce(1).write.parquet(f"{run}/model")
            commit_run(spark, run)
    return [spark.read.parquet(f"{committed_run(spark, f'{store}/{key}')}/model") for key in keys]


# ------------------------------------------------------------ search


def search_space(trees=(200, 400), rates=(0.03, 0.05, 0.1), leaves=(31, 50), depths=(8, -1), smallest=(20, 30),
                 row_sample: float = 0.8, feature_sample: float = 0.8) -> list[BoostSettings]:
    return [BoostSettings(trees=t, learning_rate=r, leaves=n, max_depth=d, min_leaf=m,
                          row_sample=row_sample, feature_sample=feature_sample)
            for t, r, n, d, m in itertools.product(trees, rates, leaves, depths, smallest)]


def draw_settings(space: list[BoostSettings], n: int, seed: int = 7) -> list[BoostSettings]:
    """``n`` distinct settings drawn with a fixed seed."""
    return random.Random(seed).sample(space, min(n, len(space)))


def time_blocks(train: DataFrame, folds: int = 3) -> DataFrame:
    """Add ``fold``: contiguous blocks of near-equal length over the training hours."""
    lo, hi = train.agg(F.min("pickup_datetime"), F.max("pickup_datetime")).first()
    span = (hi - lo).total_seconds() / 3600 + 1
    offset = F.timestamp_diff("HOUR", ntz_literal(lo), F.col("pickup_datetime"))
    return train.withColumn("fold", F.least(F.floor(offset * F.lit(folds) / F.lit(span)), F.lit(folds - 1)).cast("int"))


def cross_validate(train: DataFrame, candidates: list[BoostSettings], folds: int = 3) -> list[tuple[BoostSettings, float]]:
    """Mean hold-out RMSE over time-blocked folds for every candidate; all fits share one binned table."""
    table = training_table(time_blocks(train, folds), "fold")
    means = fold_errors(table, candidates, folds).groupBy("candidate").agg(F.avg("rmse").alias("rmse")).collect()
    return [(candidates[row["candidate"]], row["rmse"]) for row in sorted(means)]


def best_setting(results: list[tuple[BoostSettings, float]]) -> BoostSettings:
    """Smallest CV RMSE; ties go to fewer trees, then the lower learning rate."""
    return min(results, key=lambda r: (r[1], r[0].trees, r[0].learning_rate))[0]


__all__ = [
    "BoostSettings", "Forest", "PRESETS", "best_setting", "cross_validate", "draw_settings", "drop_incomplete", "errors",
    "feature_importance", "load_or_fit", "numbered_zones", "predict", "search_space",
    "settings_key", "time_blocks", "time_split", "training_table",
]
