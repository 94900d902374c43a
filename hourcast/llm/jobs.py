"""End-to-end jobs over a folder of source tables: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import (
    bpe, factors, line_rules, minhash, mixing, records, resampling, search, suffixes, surrogates, toxicity, url_reputation, vectors)
from hourcast.sources import read_table

TOKENIZER = "byte_bpe_50k.json"
# Hosts and paths that are decided by hand: (verdict, host, start of the path).
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def tokenizer_text(folder: str | None = None) -> str:
    """The byte-level tokenizer from ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret that surrogates depend on, from the setting ``hourcast.surrogate.key``.

    Without the setting, each call draws a new secret: nobody can undo the surrogates, but they differ from run to run.
    """
    return (spark.conf.get("hourcast.surrogate.key", None) or secrets.token_hex(32)).encode()


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and decoded text."""
    tokenizer = tokenizer_text()
    encoded = bpe.encode_texts(read_table(spark, source_dir, "documents"), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the target mix takes from each document."""
    return mixing.mixing_plan(read_table(spark, source_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's tokens as binary records, read the files back and report each record."""
    folder, index = records.write_token_records(read_table(spark, source_dir, "documents"), tokenizer_text())
    return records.read_token_records(folder, index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_rules.quality_report(read_table(spark, source_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return minhash.near_duplicates(read_table(spark, source_dir, "documents"), words=2)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out third."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    held_out = F.coalesce(remainder == 1, F.lit(False))
    open_labels = labels.where(~held_out & F.col("doc_id").isNotNull())
    prior = open_labels.agg(F.avg("toxic")).first()[0] or 0.0
    words, weights = toxicity.train(
        docs.where(~held_out), open_labels.where("toxic = 1").select("doc_id"), min(max(prior, 0.001), 0.5))
    scored = toxicity.score(docs, words, weights).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def private_data_replaced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.with_surrogates(read_table(spark, source_dir, "documents"), surrogate_key(spark)).select("row.doc_id", "text", "n_replaced")


def near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    return factors.without_repeated_passages(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that start earlier in the corpus."""
    return suffixes.without_repeated_strings(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its address.

    The last number in a page's path is the id of the document taken from it. Where that document has labels, the page
    counts as good if its quality is good and it is not toxic.
    """
    pages, labels = read_table(spark, source_dir, "pages"), read_table(spark, source_dir, "labels")
    path = url_reputation.host_and_path(F.col("url"))[1]
    taken = pages.select("url", F.regexp_extract(path, r"(\d{1,18})\D*$", 1).try_cast("long").alias("doc_id"))
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    outcomes = taken.join(labels.select("doc_id", good.alias("good")), "doc_id").select("url", "good")
    return url_reputation.judge_urls(pages.select("page_id", "url"), outcomes, URL_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict", "reputation", "upper")


def target_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the tenth of all documents that resembles the benchmark texts."""
    docs, target = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    weighted = resampling.importance(docs, target).select("row.doc_id", "n_words", "n_features", "weight")
    return resampling.draw(weighted, "doc_id", percent=10).select("doc_id", "n_features", "weight", "score", "rank")
