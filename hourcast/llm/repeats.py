"""Bring together all places of a corpus where a long enough passage may repeat.

Every window of ``width`` symbols (words or bytes) names an anchor: the ``gram`` consecutive
symbols in it with the smallest hash. Equal windows name equal anchors at the same offset, so
windows need comparing only within one anchor's group. Neighbouring windows mostly share an
anchor and travel as one segment. Anchors that occur once in the corpus cannot lead to a
repeat; their segments never leave the task that read them. Under very common anchors each window
travels alone, by its own hash, so that no task has to hold all texts that share a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm import symbols
from hourcast.llm.work import map_batches

GROUP_BYTES = 4 << 20
# Segments under an anchor with more occurrences are split into single windows.
COMMON = 1 << 14
_SEGMENTS = "key long, doc_id long, row long, start long, windows int, content binary"
SPANS = "row long, start long, end long"


@dataclass(frozen=True)
class Alphabet:
    """How texts become symbols: ``codes(texts)`` gives all symbols' hashes and each text's offsets."""

    codes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    width: int
    gram: int
    as_bytes: bool
    block: int = symbols.STEP


def anchors(codes: np.ndarray, offsets: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Segments of all texts: text number, first window, number of windows and anchor hash."""
    hashes = symbols.rolling(codes, gram)
    reach = width - gram + 1
    count = len(hashes) - reach + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least, place, span = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while span < reach:
        step = min(span, reach - span)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        span += step
    new = np.ones(count, bool)
    new[1:] = place[1:count] != place[:count - 1]
    new[offsets[:-1][offsets[:-1] < count]] = True
    # Windows that reach into the next text are none; each text's run of them starts a segment of its own.
    tails = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    new[tails[tails < count]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, first, "right") - 1
    windows = np.diff(np.append(first, count))
    real = first + width <= offsets[1:][text]
    return text[real], first[real], windows[real], least[first[real]]


def _keys(batches: Iterator[pa.RecordBatch], alphabet: Alphabet) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in symbols.pieces(batch, "text"):
            codes, offsets = alphabet.codes(part.column("text"))
            text, _, _, keys = anchors(codes, offsets, alphabet.width, alphabet.gram)
            order = np.lexsort((keys, text))
            text, keys = text[order], keys[order]
            # An anchor counts once or, if its text repeats it, twice.
            third = np.zeros(len(keys), bool)
            third[2:] = (keys[2:] == keys[:-2]) & (text[2:] == text[:-2])
            rows = part.column("row").to_numpy()[text[~third]]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys[~third].view(np.int64))], ["row", "key"])


def _listed(lists: pa.Array, text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in the list of its text."""
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    known = np.unique(symbols.mix(symbols.mix(lists.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64)))
    if not len(known):
        return np.zeros(len(keys), bool)
    mine = symbols.mix(symbols.mix(keys) + text.astype(np.uint64))
    return known[np.minimum(np.searchsorted(known, mine), len(known) - 1)] == mine


def _copies(ids: np.ndarray, start: np.ndarray, content: tuple[np.ndarray, ...], keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which of the places must be compared with other blocks, and which are known to repeat."""
    order = np.lexsort((start, ids, *content))
    same = np.zeros(len(order), bool)
    same[1:] = np.logical_and.reduce([c[order][1:] == c[order][:-1] for c in content])
    if not keep_first:
        # One more copy elsewhere in the block decides for the place that is sent, too.
        return order[~same], order[same | np.append(same[1:], False)[:len(same)]]
    # Ties in document and start are no earlier occurrence.
    tie = np.zeros(len(order), bool)
    tie[1:] = same[1:] & (ids[order][1:] == ids[order][:-1]) & (start[order][1:] == start[order][:-1])
    return order[~same | tie], order[same & ~tie]


def _single_windows(codes: np.ndarray, width: int, first: np.ndarray, windows: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    start: np.ndarray, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """The windows of these segments one by one, under a hash of their whole content with a second hash as content.

    Of equal windows only one is sent; runs of windows that are known to repeat become one span.
    """
    segment = np.repeat(np.arange(len(windows)), windows)
    inner = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = first[segment] + inner
    one, two = symbols.rolling(codes, width)[place], symbols.rolling(symbols.mix(codes), width)[place]
    ids, rows, start = ids[segment], rows[segment], start[segment] + inner
    sent, done = _copies(ids, start, (two, one), keep_first)
    second = pa.Array.from_buffers(pa.binary(8), len(sent), [None, pa.py_buffer(two[sent].tobytes())]).cast(pa.binary())
    yield _batch(one[sent], ids[sent], rows[sent], start[sent], np.zeros(len(sent)), second)
    done = np.sort(done)
    head = np.flatnonzero((np.diff(done, prepend=-2) != 1) | (inner[done] == 0))
    run = np.diff(np.append(head, len(done)))
    done = done[head]
    yield _batch(symbols.mix(rows[done].view(np.uint64)), ids[done], rows[done], start[done], run, pa.nulls(len(done), pa.binary()))


def _batch(keys: np.ndarray, ids: np.ndarray, rows: np.ndarray, start: np.ndarray, windows: np.ndarray, content: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(keys.view(np.int64)), pa.array(ids), pa.array(rows), pa.array(start.astype(np.int64)),
        pa.array(windows.astype(np.int32)), content], ["key", "doc_id", "row", "start", "windows", "content"])


def _segments(batches: Iterator[pa.RecordBatch], alphabet: Alphabet, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Segments under repeated anchors; of equal ones in a block only one, and spans for the others."""
    width = alphabet.width
    for batch in batches:
        for part in symbols.pieces(batch, "text", alphabet.block):
            codes, offsets = alphabet.codes(part.column("text"))
            text, first, windows, keys = anchors(codes, offsets, width, alphabet.gram)
            chosen = _listed(part.column("keys"), text, keys)
            text, first, windows, keys = text[chosen], first[chosen], windows[chosen], keys[chosen]
            last = first + windows + width - 1
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * symbols.powers(symbols.BASE, len(codes)), dtype=np.uint64)])
            whole = symbols.mix((sums[last] - sums[first]) * symbols.powers(symbols.BASE_INVERSE, len(codes) + 1)[first] + windows.astype(np.uint64))
            ids = part.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()[text]
            rows, start = part.column("row").to_numpy()[text], first - offsets[text]
            sent, done = _copies(ids, start, (whole, keys), keep_first)
            common = _listed(part.column("common"), text[sent], keys[sent])
            if common.any():
                split = sent[common]
                yield from _single_windows(codes, width, first[split], windows[split], ids[split], rows[split], start[split], keep_first)
                sent = sent[~common]
            raw = symbols.text_bytes(part.column("text"))[0] if alphabet.as_bytes else codes
            content = [raw[a:b].tobytes() for a, b in zip(first[sent].tolist(), last[sent].tolist(), strict=True)]
            both = np.concatenate([sent, done])
            spread = np.concatenate([keys[sent], symbols.mix(rows[done].view(np.uint64))])
            yield _batch(spread, ids[both], rows[both], start[both], windows[both],
                         pa.concat_arrays([pa.array(content, pa.binary()), pa.nulls(len(done), pa.binary())]))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``GROUP_BYTES`` from batches sorted by key, cut only where the key changes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > GROUP_BYTES:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield table.slice(0, cut)
                rest = table.slice(cut).combine_chunks()
                held, size = rest.to_batches(), rest.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _repeated_windows(table: pa.Table, keep_first: bool) -> np.ndarray:
    """Numbers of the single windows that repeat, or with ``keep_first`` that have an earlier copy."""
    key, ids, start = (table.column(c).to_numpy() for c in ("key", "doc_id", "start"))
    second = np.frombuffer(b"".join(table.column("content").to_pylist()), np.int64)
    order = np.lexsort((start, ids, second, key))
    head = np.ones(len(order), bool)
    head[1:] = (key[order][1:] != key[order][:-1]) | (second[order][1:] != second[order][:-1])
    group = np.cumsum(head) - 1
    if not keep_first:
        return order[np.bincount(group)[group] > 1]
    lead = order[head][group]
    return order[(ids[order] != ids[lead]) | (start[order] != start[lead])]


def _compare(batches: Iterator[pa.RecordBatch], decide: Callable, width: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches):
        sent = pc.is_valid(table.column("content"))
        single = pc.and_(sent, pc.equal(table.column("windows"), 0))
        if pc.any(single).as_py():
            alone = table.filter(single).combine_chunks()
            found = _repeated_windows(alone, keep_first)
            start = alone.column("start").to_numpy()[found]
            yield pa.RecordBatch.from_arrays([
                pa.array(alone.column("row").to_numpy()[found]), pa.array(start), pa.array(start + width)], ["row", "start", "end"])
            table = table.filter(pc.invert(single))
            sent = pc.is_valid(table.column("content"))
        done, open_rows = table.filter(pc.invert(sent)), table.filter(sent).combine_chunks()
        start = done.column("start").to_numpy()
        yield pa.RecordBatch.from_arrays([
            pa.array(done.column("row").to_numpy()), pa.array(start), pa.array(start + done.column("windows").to_numpy() + width - 1),
        ], ["row", "start", "end"])
        if open_rows.num_rows:
            segment, first, last = decide(open_rows)
            start = open_rows.column("start").to_numpy()[segment]
            yield pa.RecordBatch.from_arrays([
                pa.array(open_rows.column("row").to_numpy()[segment]), pa.array(start + first), pa.array(start + last)], ["row", "start", "end"])


def row_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, text)


def with_repeats(docs: DataFrame, alphabet: Alphabet, decide: Callable, keep_first: bool) -> DataFrame:
    """All texts with the spans that repeat: ``doc_id``, ``text`` and ``spans`` (symbol offsets).

    ``decide`` gets the segments of whole anchor groups and returns, for each span it found, the
    segment's number and the span's ends within the segment.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.col("text")
    texts = docs.select(doc_id.alias("doc_id"), text, row_key(doc_id, text).alias("row"))
    keys = map_batches(texts.select("row", "text"), partial(_keys, alphabet=alphabet), "row long, key long")
    shared = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    wanted = shared.groupBy("row").agg(
        F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("n") > COMMON, F.col("key"))).alias("common"))
    chosen = texts.join(wanted, "row").select("doc_id", "text", "row", "keys", "common")
    segments = map_batches(chosen, partial(_segments, alphabet=alphabet, keep_first=keep_first), _SEGMENTS)
    sorted_segments = segments.repartition("key").sortWithinPartitions("key")
    spans = map_batches(sorted_segments, partial(_compare, decide=decide, width=alphabet.width, keep_first=keep_first), SPANS)
    each = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(each, "row", "left").select("doc_id", "text", "spans")


def covered(part: pa.RecordBatch, sizes: np.ndarray) -> np.ndarray:
    """Whether each symbol of the texts, laid end to end, lies in a span of its text."""
    spans, base = part.column("spans"), np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
    flat = spans.flatten()
    change = np.zeros(base[-1] + 1, np.int64)
    np.add.at(change, base[owner] + flat.field("start").to_numpy(), 1)
    np.add.at(change, base[owner] + flat.field("end").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0
