"""Draw documents that resemble a target text collection, by importance weights over hashed word runs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.line_rules import _named as computed_once
from hourcast.llm.url_reputation import LOWER, UPPER
from hourcast.llm.work import stored, whole_row

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD), "")


def _windows(items: Column, n: int, run: Callable[[Column], Column]) -> Column:
    """``run`` of every ``n`` consecutive items."""
    starts = F.sequence(F.lit(0), F.size(items) - n)
    return F.when(F.size(items) >= n, F.transform(starts, lambda i: run(F.slice(items, i + 1, n)))).otherwise(F.array())


def _runs(words: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` consecutive words, joined by one space."""
    return words if longest == 1 else computed_once(words, lambda each: F.concat(
        each, *[_windows(each, n, lambda run: F.array_join(run, " ")) for n in range(2, longest + 1)]))


def _across_lines(text: Column, longest: int) -> Column:
    """Runs of up to ``longest`` words that a line break cuts."""
    placed = F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, i: F.transform(
        _words(line), lambda word: F.struct(i.alias("line"), word.alias("word")))))

    def cut(run: Column) -> Column:
        return F.when(run[0]["line"] != F.element_at(run, -1)["line"], F.array_join(run["word"], " "))

    return computed_once(placed, lambda each: F.array_compact(F.flatten(F.array(*[_windows(each, n, cut) for n in range(2, longest + 1)]))))


def _bucket(run: Column, buckets: int) -> Column:
    return (F.crc32(run.cast("binary")) % buckets).cast("int")


def feature_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """How often word runs fall into each bucket over all ``text``: rows of ``bucket`` and ``n``.

    Texts repeat lines, so equal lines of the whole table are gathered first: the runs of each different line are counted
    once and multiplied by its occurrences. Runs that go on over a line break are added text by text.
    """
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    counts = lines.select(F.explode(_runs(_words(F.col("line")), longest)).alias("run"), "times").groupBy(
        _bucket(F.col("run"), buckets).alias("bucket")).agg(F.sum("times").alias("n"))
    if longest > 1:
        cut = texts.select(F.explode(_across_lines(F.col("text"), longest)).alias("run"))
        counts = counts.unionByName(cut.groupBy(_bucket(F.col("run"), buckets).alias("bucket")).agg(F.count("*").alias("n")))
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def _filled(counts: DataFrame, buckets: int) -> np.ndarray:
    out = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def importance(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """How much more likely each document's words are in ``target`` than in ``docs``.

    Both tables have ``text``. A bucket's gain is 1,000 times the logarithm of its smoothed share in the target over
    that in the documents. Returns one row per row of ``docs``: ``row`` (all its columns, so that names cannot clash), ``n_words``,
    ``n_features`` (word runs) and ``weight``, the mean gain rounded down; texts without words have weight 0. Only one number
    for each bucket reaches the driver.
    """
    own, wanted = _filled(feature_counts(docs, longest, buckets), buckets), _filled(feature_counts(target, longest, buckets), buckets)
    ratio = (wanted + 1.0) * (own.sum() + buckets) / ((own + 1.0) * (wanted.sum() + buckets))
    gains = F.split(F.lit(",".join(str(int(gain)) for gain in np.floor(1000 * np.log(ratio)))), ",").cast("array<long>")
    rows = docs.select(whole_row(docs)).select("row", _words(F.col("row.text")).alias("words"))
    runs = _runs(F.col("words"), longest)
    total = F.aggregate(runs, F.lit(0).cast("long"), lambda sum_, run: sum_ + F.get(gains, _bucket(run, buckets)))
    counted = rows.select("row", F.size("words").cast("long").alias("n_words"), F.size(runs).cast("long").alias("n_features"), total.alias("total"))
    mean = F.when(F.col("n_features") > 0, F.expr("(total - pmod(total, n_features)) div n_features")).otherwise(0)
    return counted.select("row", "n_words", "n_features", mean.cast("long").alias("weight"))


def draw(weighted: DataFrame, key: str, percent: int, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the rows without replacement, with chances that grow with ``weight``.

    ``weighted`` has ``n_words``, ``weight`` and the id column ``key``. Adds ``score`` (the weight plus Gumbel noise from a hash of seed and
    id, so reruns agree) and ``rank``: 1 for the highest score, then on, ties by ascending id, null for rows that are not drawn.
    Rows with fewer than ``least_words`` words are never drawn. Equal rows have equal scores.

    Scores are whole numbers in a narrow range. A small table of rows for each score gives every score its first rank,
    and only rows of equal score are sorted, so no task sorts all rows.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296)))
    scored = stored(weighted.withColumn("score", (F.col("weight") + gumbel).cast("long")), "scored_documents")
    enough = F.col("n_words") >= least_words
    levels = scored.where(enough).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(F.col("score").alias("level"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                           F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    open_ = scored.join(levels, enough & (F.col("score") == F.col("level")) & (F.col("before") < F.col("drawn")), "left").drop("level")
    # Rows that cannot be drawn are dealt out by id, so that they form no group of their own.
    group = [F.col("before"), F.when(F.col("before").isNull(), F.xxhash64(key))]
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*group).orderBy(F.asc_nulls_last(key)))
    return open_.withColumn("rank", F.when(rank <= F.col("drawn"), rank).cast("long")).drop("before", "drawn")
