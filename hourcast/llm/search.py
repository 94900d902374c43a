"""Ranked search over posting lists whose range maxima tell which documents can still be among the best."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm import symbols
from hourcast.llm.work import map_batches, stored

# Queries answered in one pass over the documents, and postings searched at once.
QUERIES = 4_096
POSTINGS = 1 << 20
# Intervals that are split together.
STEP = 64
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FREQUENCIES = "doc_id long, length long, terms array<int>, counts array<int>"
_FOUND = "query int, doc_id long, score long"


def _frequencies(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document, and how often it holds each of the given ascending ``terms``."""
    for batch in batches:
        for part in symbols.pieces(batch, "text"):
            codes, _, _, offsets = symbols.word_codes(part.column("text"), SEPARATORS, symbols.LOWER)
            at = np.minimum(np.searchsorted(terms, codes), len(terms) - 1)
            known = np.flatnonzero(terms[at] == codes)
            owner = np.searchsorted(offsets, known, "right") - 1
            cells, counts = np.unique(owner * len(terms) + at[known], return_counts=True)
            rows = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(terms))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), symbols.lists((cells % len(terms)).astype(np.int32), rows),
                 symbols.lists(counts.astype(np.int32), rows)], ["doc_id", "length", "terms", "counts"])


class PostingLists:
    """Postings of one block of documents, by term and document, with a sparse table over their impacts.

    Level ``j`` of the table names the posting with the highest impact among ``2 ** j`` neighbours, so
    two look-ups find the highest one in any part of a list.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, terms))
        self.n_docs, self.impact = n_docs, np.append(impacts[order], 0)
        self.keys = terms[order].astype(np.int64) * n_docs + docs[order]
        self.starts = np.searchsorted(self.keys, np.arange(n_terms + 1) * n_docs)
        levels, span, longest = [np.arange(len(order), dtype=np.int32)], 1, int(np.diff(self.starts).max(initial=0))
        while 2 * span <= longest:
            levels.append(self._higher(levels[-1][:-span], levels[-1][span:]))
            span *= 2
        self.table, self.level_start = np.concatenate(levels), np.cumsum([0, *map(len, levels)])

    def _higher(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impact[b] > self.impact[a], b, a)

    def highest(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of the highest impact in each part of a list; past the end where a part is empty."""
        size = right - left
        level = np.frexp(np.maximum(size, 1))[1] - 1
        start = self.level_start[level]
        last = len(self.table) - 1
        found = self._higher(self.table[np.minimum(start + left, last)], self.table[np.clip(start + right - (1 << level), 0, last)])
        return np.where(size > 0, found, len(self.keys))

    def best(self, terms: np.ndarray, least: int, top: int) -> list[tuple[int, int]]:
        """Documents with the ``top`` highest sums of impacts over ``terms``, as ``(-score, document)``.

        Documents that score under ``least`` may be left out. An interval of documents can hold no score above the sum
        of its lists' highest impacts. The interval with the highest bound comes first: its
        document with the highest single impact is scored and splits it in two.
        """
        found: list[tuple[int, int]] = []
        waiting: list[tuple] = []

        def add(left: np.ndarray, right: np.ndarray) -> None:
            highest = self.highest(left, right)
            impacts = self.impact[highest]
            bounds, leading = impacts.sum(1), highest[np.arange(len(left)), impacts.argmax(1)]
            for i in np.flatnonzero(bounds >= least):
                heapq.heappush(waiting, (-int(bounds[i]), len(found), int(i), int(leading[i]), left[i], right[i]))

        add(self.starts[terms][None], self.starts[terms + 1][None])
        while waiting and -waiting[0][0] >= least:
            taken = [heapq.heappop(waiting) for _ in range(min(STEP, len(waiting)))]
            left, right = np.stack([t[4] for t in taken]), np.stack([t[5] for t in taken])
            docs = self.keys[[t[3] for t in taken]] % self.n_docs
            wanted = terms[None] * self.n_docs + docs[:, None]
            at = np.searchsorted(self.keys, wanted)
            holds = (at < right) & (self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)
            scores = (self.impact[at] * holds).sum(1)
            found = heapq.nsmallest(top, [*found, *zip((-scores).tolist(), docs.tolist(), strict=True)])
            if len(found) == top:
                least = max(least, -found[-1][0])
            add(np.concatenate([left, at + holds]), np.concatenate([at, right]))
        return found


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, documents: int, length: int,
            top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for every query; what earlier blocks hold raises the bar for later ones."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    missing = np.iinfo(np.int64).max
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(batch.column("terms").value_lengths().to_numpy())
        cuts = np.unique(np.append(np.searchsorted(sizes, np.arange(POSTINGS, sizes[-1], POSTINGS)), batch.num_rows))
        for lo, hi in zip([0, *cuts[:-1]], cuts, strict=True):
            part = batch.slice(lo, hi - lo)
            ids = part.column("doc_id").fill_null(missing).to_numpy()
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            held = part.column("terms").value_lengths().to_numpy()
            terms, counts = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.int64)
            norm = 10 + 90 * part.column("length").to_numpy() * documents // length
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norm, held)))
            block = PostingLists(terms, np.repeat(place, held), impacts, len(weights), len(ids))
            for i, query in enumerate(queries):
                least = -best[i][-1][0] if len(best[i]) == top else 1
                new = [(score, int(ids[order[doc]])) for score, doc in block.best(query, least, top)]
                best[i] = heapq.nsmallest(top, [*best[i], *new])
    rows = [(i, None if doc == missing else doc, -score) for i, found in enumerate(best) for score, doc in found]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    kinds = [pa.int32(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["query", "doc_id", "score"])


def _answer(docs: DataFrame, ids: list[int | None], texts: pa.Array, top: int) -> DataFrame | None:
    """Results for one block of queries; rows with the same id form one query."""
    codes, _, _, offsets = symbols.word_codes(texts, SEPARATORS, symbols.LOWER)
    terms = np.unique(codes)
    if not len(terms):
        return None
    places: dict[int | None, list[np.ndarray]] = {}
    for i, item in enumerate(ids):
        places.setdefault(item, []).append(np.searchsorted(terms, codes[offsets[i]:offsets[i + 1]]))
    asked = {item: np.unique(np.concatenate(parts)) for item, parts in places.items() if sum(map(len, parts))}
    queries = list(asked.values())
    counted = stored(map_batches(docs, lambda batches: _frequencies(batches, terms), _FREQUENCIES), "term_frequencies")
    documents, length = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    if not documents:
        return None
    held = np.zeros(len(terms), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    found = map_batches(counted, lambda batches: _search(batches, queries, weights, documents, length, top), _FOUND)
    names = docs.sparkSession.createDataFrame(list(enumerate(asked)), "query int, item_id long")
    return found.join(names, "query").select("item_id", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring documents for each query text.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored. Terms are
    runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case. A document's score
    sums, over the query's different terms, the term's rarity times its saturated, length-adjusted frequency.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ascending id, ids that are null
    last. Documents that score 0 are left out, so a query without known terms has no rows. Null and empty texts hold
    no terms. Queries with the same id count as one query with all their terms; repeated documents rank one by one.

    Documents are read once for each ``QUERIES`` queries. Every task searches its own documents and returns ``top`` of
    them for each query, so little is left to merge.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    wanted = queries.select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-wanted.count() // QUERIES))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks() if part.num_rows else pa.array([], pa.string())
        answer = _answer(rows, part.column("item_id").to_pylist(), texts, top)
        found = found if answer is None else found.unionByName(answer)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= top)
