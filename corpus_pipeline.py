"""Turn a table of raw documents into a clean, mixed and tokenized training corpus.

Each stage reads what its predecessor kept; its result is written to the cluster's shared folder
before the next one starts, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import bpe, jobs, line_rules, minhash, mixing, surrogates
from hourcast.llm.work import stored, whole_row
from hourcast.sources import read_table


def _with_text(row: Column, text: Column) -> Column:
    return row.withField("text", text).withField("n_chars", F.length(text))


def clean_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail the quality rules."""
    report = line_rules.quality_report(docs).where("kept")
    return report.select(_with_text(F.col("row"), F.col("cleaned")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, documents without an id last."""
    found = minhash.near_duplicates(docs)
    group = F.coalesce("group_key", F.xxhash64("doc_id", "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = found.groupBy(group).agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_text"))
    rows = docs.select(whole_row(docs), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_text"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def replace_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    done = surrogates.with_surrogates(docs, jobs.surrogate_key(spark))
    return done.select(_with_text(F.col("row"), F.col("text")).alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources meet their target weights."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with the text as decoded from them."""
    tokenizer = jobs.tokenizer_text()
    encoded = bpe.encode_texts(docs, tokenizer, "struct(doc_id, lang, source)")
    return bpe.decode_ids(encoded, tokenizer).select("row.*", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
