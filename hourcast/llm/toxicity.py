"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm import symbols
from hourcast.llm.work import map_batches, stored

# Bounds of the training sample and of the vocabulary that the driver fits weights for. Other telling
# words get their weights from their counts.
POSITIVE_DOCS = 6_000
UNLABELLED_DOCS = 12_000
FEATURES = 2_000
# A weight is fitted only if so many toxic texts of the sample have the word.
FITTED_TEXTS = 4
# How many standard deviations a word must be commoner in toxic than in any text to count.
CLEAR_LEAD = 4.0
STEPS = 400
# Only letters form words here, so that punctuation and symbols do not hide one.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in symbols.pieces(batch, "text"):
            codes, _, _, offsets = symbols.word_codes(part.column("text"), NOT_LETTERS, symbols.LOWER)
            each = [np.unique(codes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ends = np.cumsum([0, *map(len, each)])
            yield pa.RecordBatch.from_arrays([
                part.column("confirmed"), symbols.lists(np.concatenate([*each, codes[:0]]).view(np.int64), ends)], ["confirmed", "words"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word occurs, and in how many confirmed ones; text counts are under a null word."""
    for part in _words(piece for batch in batches for piece in symbols.pieces(batch, "text", 8 * symbols.STEP)):
        confirmed, each = part.column("confirmed").to_numpy(False).astype(bool), part.column("words")
        words, at = np.unique(each.flatten().to_numpy(), return_inverse=True)
        toxic = np.bincount(at, np.repeat(confirmed, np.diff(each.offsets.to_numpy())), len(words)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array([*words.tolist(), None], pa.int64()), pa.array(np.append(toxic, confirmed.sum())),
            pa.array(np.append(np.bincount(at, minlength=len(words)), len(confirmed)))], ["word", "toxic", "any"])


def non_negative_fit(rows: np.ndarray, columns: np.ndarray, confirmed: np.ndarray, features: int, prior: float) -> np.ndarray:
    """Weights and, last, the bias of a logistic model under the non-negative positive-unlabelled risk.

    ``rows`` and ``columns`` list the features present in each example; ``confirmed`` marks the
    positive examples, all others are unlabelled. The risk of unlabelled text taken as negative is
    corrected by the share ``prior`` of positives in it. Where that estimate turns negative, which
    only overfitting can cause, the step undoes it instead.
    """
    weights, moment, scale = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    n_positive, n_unlabelled = confirmed.sum(), (~confirmed).sum()

    def gradient(per_example: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(columns, per_example[rows], features), per_example.sum())

    for step in range(1, STEPS + 1):
        score = np.bincount(rows, weights[columns], len(confirmed)) + weights[-1]
        chance = 1 / (1 + np.exp(-score))
        as_negative = np.logaddexp(0, score)
        negative_risk = as_negative[~confirmed].mean() - prior * as_negative[confirmed].mean()
        slope = gradient(np.where(confirmed, -prior * chance / n_positive, chance / n_unlabelled))
        if negative_risk >= 0:
            slope += gradient(np.where(confirmed, -prior * (1 - chance) / n_positive, 0.0))
        else:
            slope = -slope
        slope[:-1] += 1e-5 * weights[:-1]
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return weights


def train(docs: DataFrame, confirmed_ids: DataFrame, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Fit word weights; returns the word codes, ascending, and their weights with the bias last.

    ``docs`` are the documents that may be learnt from, ``confirmed_ids`` the ids of toxic ones.
    Words are counted over all texts, and those that clearly mark toxic text become features. The
    weights of the clearest are fitted on at most ``POSITIVE_DOCS`` and ``UNLABELLED_DOCS`` whole texts,
    chosen by a hash of the id. A word too rare in that sample weighs so much that a text with no other
    telling word gets the share of toxic texts among those with the word. Without confirmed examples
    there are no features and the bias is minus infinity.
    """
    confirmed_ids = stored(confirmed_ids.distinct(), "confirmed_ids")
    marked = docs.select("doc_id", "text").join(confirmed_ids.withColumn("toxic", F.lit(True)), "doc_id", "left")
    counts = map_batches(marked.select(F.coalesce("toxic", F.lit(False)).alias("confirmed"), "text"), _frequencies, "word long, toxic long, any long")
    counts = stored(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("any").alias("any")).where(
        "word is null or toxic >= 4"), "word_counts")
    total = counts.where("word is null").first()
    if not total or not total["toxic"]:
        return np.zeros(0, np.uint64), np.array([-np.inf])
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    toxic = confirmed_ids.join(ids, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(POSITIVE_DOCS)
    others = ids.orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(UNLABELLED_DOCS)
    chosen = stored(toxic.withColumn("confirmed", F.lit(True)).unionByName(others.withColumn("confirmed", F.lit(False))), "training_ids")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("confirmed", "text")
    examples = stored(map_batches(texts, _words, "confirmed boolean, words array<long>"), "training_words")
    found = counts.where("word is not null").select(
        "word", (F.col("toxic") / total["toxic"]).alias("toxic"), (F.col("any") / total["any"]).alias("any"))
    one = 1 / total["toxic"]
    lead = (F.col("toxic") - F.col("any")) / F.sqrt((F.col("any") + one) * one)
    telling = found.where(prior * F.col("toxic") >= 0.5 * F.col("any")).withColumn("lead", lead).where(F.col("lead") >= CLEAR_LEAD)
    telling = telling.orderBy(F.desc("lead"), "word").select("word", (prior * F.col("toxic") / F.col("any")).alias("share")).toPandas()
    words = np.sort(telling["word"].to_numpy(np.int64)[:FEATURES].view(np.uint64))
    known = F.array(*[F.lit(int(w)) for w in words.view(np.int64)]).cast("array<long>")
    table = examples.select("confirmed", F.array_intersect("words", known).alias("words")).toPandas()
    counts = table["words"].map(len).to_numpy()
    columns = np.searchsorted(words, np.array([w for each in table["words"] for w in each], np.int64).view(np.uint64))
    rows = np.repeat(np.arange(len(table)), counts)
    confirmed = table["confirmed"].to_numpy(bool)
    weights = non_negative_fit(rows, columns, confirmed, len(words), prior)
    fitted = np.bincount(columns, confirmed[rows], len(words)) >= FITTED_TEXTS
    every, share = telling["word"].to_numpy(np.int64).view(np.uint64), telling["share"].to_numpy().clip(0.5, 0.99)
    order = np.argsort(every)
    every, by_count = every[order], (np.log(share / (1 - share)) - weights[-1])[order]
    by_count[np.searchsorted(every, words[fitted])] = weights[:-1][fitted]
    return every, np.append(by_count, weights[-1])


def _score(batches: Iterator[pa.RecordBatch], words: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in symbols.pieces(batch, "text"):
            codes, _, _, offsets = symbols.word_codes(part.column("text"), NOT_LETTERS, symbols.LOWER)
            total = np.full(len(offsets) - 1, weights[-1])
            if len(words):
                at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
                hit = np.flatnonzero(words[at] == codes)
                pairs = np.unique(np.stack([np.searchsorted(offsets, hit, "right") - 1, at[hit]]), axis=1)
                total = total + np.bincount(pairs[0], weights[pairs[1]], len(total))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(1 / (1 + np.exp(-total)))], ["row", "score"])


def score(docs: DataFrame, words: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Chance that each text is toxic: ``row`` (a struct with ``doc_id``) and ``score`` from 0 to 1.

    Whole texts are scored by the set of their words. Null and empty texts get the score of a
    text without any telling word. One output row per input row.
    """
    rows = docs.select(F.struct("doc_id").alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return map_batches(rows, partial(_score, words=words, weights=weights), f"row {kind}, score double")
