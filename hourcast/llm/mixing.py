"""Mix the sources of a corpus to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.work import stored, whole_row

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Words each source should contribute: ``source``, ``source_size``, ``target`` and ``rate``.

    ``sizes`` has ``source`` and ``size`` for each document. Sources in code-point order, null
    last, take the weights in turn. The targets share out the size of the whole corpus in
    proportion to weight, but none exceeds ``most`` times its source's size: what such a source
    cannot take goes to the others, again by weight. Sorted by how soon they fill up, the
    sources that are full come first, so running sums find the level at which the rest settle.
    The windows see one row per source, not per document.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    each = each.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    each = each.withColumn("room", (most * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    each = each.select(
        "*", F.sum("source_size").over(Window.partitionBy()).alias("total"),
        F.coalesce(F.sum("room").over(before), F.lit(0.0)).alias("taken_before"), F.sum("weight").over(after).alias("open_weight"))
    each = each.withColumn("level", (F.col("total") - F.col("taken_before")) / F.col("open_weight"))
    each = each.withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    target = F.when(F.col("full"), F.col("room")).otherwise(level * F.col("weight"))
    return each.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs``.

    Returns ``row`` (all columns of the document, so that their names cannot clash), ``size``,
    ``source_size``, ``target`` and ``copies``. A source that should appear ``rate`` times gives
    each document ``floor(rate)`` copies and one more with probability equal to the fraction.
    That draw is a hash of the seed, id and text: reruns agree, and equal rows fare alike.
    Null texts have size 0; documents without a source form a source of their own.
    """
    rows = docs.select(whole_row(docs)).withColumn("size", word_count(F.col("row.text")))
    targets = stored(source_targets(rows.select("row.source", "size"), weights, most), "source_targets")
    draw = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), F.lit(1 << 52)) / float(1 << 52)
    extra = (draw < F.col("rate") - F.floor("rate")).cast("int")
    joined = rows.join(targets, F.col("row.source").eqNullSafe(targets["source"]))
    return joined.select("row", "size", "source_size", "target", (F.floor("rate").cast("int") + extra).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``mixing_plan`` says."""
    return mixing_plan(docs, weights, most, seed).select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
