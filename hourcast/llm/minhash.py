"""Near-duplicate documents by an inverted join over bands of MinHash signature coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm import symbols
from hourcast.llm.components import connected_components
from hourcast.llm.work import map_batches, stored

# Two sets of similarity 0.8 agree in all coordinates of one band with a probability of 0.41,
# so that three such pairs in a million share none of 24 bands.
BANDS, WIDTH = 24, 4
COORDINATES = BANDS * WIDTH
# Such sets agree in 76.8 of 96 coordinates on average, with a deviation of 3.9.
MATCHES = 57
# How often every posting list is compared with a leader before its groups are compared with each other.
LEADERS = 1
_SIGNATURE = "doc_id long, text_key long, node long, n_shingles long, bands array<long>"
_SETS = "doc_id long, node long, bands array<long>, sketch array<long>, shingles array<long>"


def _shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and each text's offsets."""
    codes, _, _, offsets = symbols.word_codes(texts, letters=symbols.LOWER)
    count = np.diff(offsets)
    hashes = symbols.rolling(codes, words)
    owner = np.repeat(np.arange(len(count)), count)
    whole = np.arange(len(hashes)) + words <= offsets[1:][owner[:len(hashes)]]
    hashes, owner = hashes[whole], owner[:len(hashes)][whole]
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        own = [symbols.rolling(codes[offsets[i]:offsets[i + 1]], int(count[i]))[0] for i in short]
        hashes = np.concatenate([hashes, symbols.mix(np.array(own, np.uint64) + np.uint64(1))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def _signatures(batches: Iterator[pa.RecordBatch], words: int, with_sets: bool) -> Iterator[pa.RecordBatch]:
    """One row a text: its set's id, one key a band and, with the set itself, one byte of each coordinate."""
    factors = symbols.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in symbols.pieces(batch, "text"):
            hashes, offsets = _shingle_sets(part.column("text"), words)
            size = np.diff(offsets)
            full = np.flatnonzero(size)
            at = offsets[:-1][full]
            sketch = np.zeros((len(full), COORDINATES), np.uint8)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
            node = np.zeros(len(size), np.int64)
            if len(full):
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(hashes * factor, at) >> np.uint64(32)
                    sketch[:, k] = least & np.uint64(255)
                    bands[:, k // WIDTH] = symbols.mix(bands[:, k // WIDTH] + least)
                node[full] = symbols.mix(np.add.reduceat(symbols.mix(hashes), at) + size[full].astype(np.uint64)).view(np.int64)
            filled = np.concatenate([[0], np.cumsum(size > 0)])
            columns = {"doc_id": part.column("doc_id")}
            if not with_sets:
                columns["text_key"] = part.column("text_key")
            columns["node"] = pa.array(node, mask=size == 0)
            if not with_sets:
                columns["n_shingles"] = pa.array(size.astype(np.int64))
            columns["bands"] = symbols.lists(bands.view(np.int64).ravel(), filled * BANDS)
            if with_sets:
                columns["sketch"] = symbols.lists(sketch.view(np.int64).ravel(), filled * (COORDINATES // 8))
                columns["shingles"] = symbols.lists(hashes.view(np.int64), offsets)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _postings(rows: DataFrame) -> DataFrame:
    """Each set under those of its bands that another set shares, as ``(node, band, key)``."""
    entries = rows.where("node is not null").select("node", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return entries.join(shared.select("key"), "key", "left_semi").distinct().select("node", "band", "key")


def _leaders(postings: DataFrame) -> DataFrame:
    """The set of each posting list that meets most others in all of its lists, as ``(key, leader)``.

    In a group of near copies this is the text that the others resemble.
    """
    sizes = postings.groupBy("key").agg(F.count("*").alias("n"))
    weights = postings.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("weight"))
    return postings.join(weights, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))


def _agree(one: str, other: str) -> Column:
    """Whether two sketches agree in ``MATCHES`` coordinates; each differing byte is folded into its lowest bit."""
    differing = []
    for i in range(COORDINATES // 8):
        bits = F.col(one)[i].bitwiseXOR(F.col(other)[i])
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differing.append(F.bit_count(bits.bitwiseAND(0x0101010101010101)))
    return reduce(Column.__add__, differing) <= COORDINATES - MATCHES


def _similar(one: str, other: str, percent: int) -> Column:
    """Whether two full sets have a Jaccard similarity of ``percent`` or more."""
    common = F.size(F.array_intersect(one, other)).cast("long")
    return common * (100 + percent) >= (F.size(one).cast("long") + F.size(other)) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``(a, b)`` whose full sets are similar; sketches sort out most others before the sets are read."""
    def side(column: str, node: str) -> DataFrame:
        return sets.select(F.col("node").alias(node), F.col(column).alias(f"{column}_{node}"))

    alike = stored(pairs.join(side("sketch", "b"), "b").join(side("sketch", "a"), "a").where(
        _agree("sketch_a", "sketch_b")).select("a", "b"), "alike")
    return alike.join(side("shingles", "b"), "b").join(side("shingles", "a"), "a").where(
        _similar("shingles_a", "shingles_b", percent)).select("a", "b")


def _links_between(postings: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All similar pairs ``(a, b)`` of different groups that share a posting list.

    Of two sets in different groups, at least one lies outside the group that is most frequent in their common list,
    so one side of the join leaves that group out. Pairs are compared where they meet, in the first list they share,
    and only links leave the join.
    """
    grouped = postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    each = grouped.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = each.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
    sets = sets.select("node", "bands", "shingles")
    entries = stored(grouped.join(main.where("groups > 1").select("key", "main"), "key").join(sets, "node"), "open_postings")
    others = entries.where("component <> main").select("key", *[
        F.col(c).alias(f"other_{c}") for c in ("node", "component", "bands", "shingles")])
    # Two sets outside the most frequent group meet twice; the smaller id looks for the larger.
    once = (F.col("component") == F.col("main")) | (F.col("node") < F.col("other_node"))
    first = F.array_position(F.zip_with("bands", "other_bands", lambda key, other: key == other), True) == F.col("band") + 1
    return entries.join(others, "key").where(
        (F.col("component") != F.col("other_component")) & once & first & _similar("shingles", "other_shingles", percent)
    ).select(F.col("node").alias("a"), F.col("other_node").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space and compared with A-Z in lower case. A text with
    fewer than ``words`` words has its whole word sequence as only shingle. Null, empty and
    blank texts have none and link with nothing. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in the group, null if the group has only
    null ids), ``text_key`` (``xxhash64`` of the text), ``group_key`` (the same for a whole group, null for texts without words) and
    ``kept`` (whether that id is the row's own). Other columns of ``docs`` are
    ignored; repeated rows give repeated results.

    Equal sets are one node from the start. Nodes are posted under bands of their signature and
    compared with the leader of each posting list, which joins most near copies at the cost of a few tests a
    member. Only lists that still hold several groups are then searched for links between these.
    Every link is confirmed on the full sets. Pairs of similarity 0.8 that share no band or agree in fewer than
    ``MATCHES`` coordinates are lost; that is about one in 200,000, and fewer the more alike they are.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    rows = stored(map_batches(keyed, partial(_signatures, words=words, with_sets=False), _SIGNATURE), "signatures")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    postings = stored(_postings(rows), "postings")

    one = F.min(F.struct("doc_id", "text_key")).alias("one")
    chosen = rows.join(postings.select("node").distinct(), "node", "left_semi").groupBy("node").agg(one).select(
        F.col("one.doc_id").alias("chosen_id"), F.col("one.text_key").alias("chosen_key"))
    same = (F.col("text_key") == F.col("chosen_key")) & F.col("doc_id").eqNullSafe(F.col("chosen_id"))
    texts = keyed.join(chosen, same, "left_semi").select("doc_id", "text")
    sets = map_batches(texts, partial(_signatures, words=words, with_sets=True), _SETS).drop("doc_id")
    # Only repeated rows can bring a node twice; without them the sets need no shuffle.
    if rows.groupBy("doc_id", "text_key").count().where("count > 1").limit(1).count():
        sets = sets.dropDuplicates(["node"])
    sets = stored(sets, "shingle_sets")

    links = postings.select(F.col("node").alias("a"), F.col("node").alias("b")).where("a <> b")
    groups = postings.select("node", F.col("node").alias("component")).where("node <> component")
    for _ in range(LEADERS):
        # A leader meets its whole list, so only the other members can have links left to find.
        led = stored(postings.join(_leaders(postings), "key").where("node <> leader"), "led_postings")
        pairs = led.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
        links = links.unionByName(stored(_confirmed(pairs, sets, percent), "links"))
        groups, postings = stored(connected_components(links), "groups"), led.drop("leader")
    found = stored(_links_between(postings, groups, sets, percent), "links")
    if not found.isEmpty():
        groups = stored(connected_components(links.unionByName(found)), "groups")

    named = nodes.select("node", "first_id").join(groups, "node")
    named = named.join(named.groupBy("component").agg(F.min("first_id").alias("group_id")), "component").select("node", "component", "group_id")
    own = nodes.select("node", "first_id").join(named, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group_key"), F.coalesce("group_id", "first_id").alias("group_id"))
    return rows.join(own, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("component_id"), "text_key", "group_key",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
