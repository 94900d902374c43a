"""Removal of passages that occur more than once, by relative Lempel-Ziv parsing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.llm import repeats, symbols
from hourcast.llm.work import map_batches

GRAM = 8


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    codes, _, _, offsets = symbols.word_codes(texts)
    return codes, offsets


def parse(codes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily factor each text against all others and the rest of itself.

    The reference is the block of texts itself, indexed by its ``width``-word strings. Where such a
    string occurs elsewhere, a factor starts and runs on as long as both places agree. The next string
    to look up is the first that reaches past the factor's end, so repeats across factor boundaries
    are found as well. All texts are parsed at once. Returns text numbers and word offsets of factors.
    """
    hashes = symbols.rolling(codes, width)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(hashes)]
    inside = np.flatnonzero(np.arange(len(hashes)) + width <= offsets[1:][text])
    order = inside[np.argsort(hashes[inside], kind="stable")]
    source = np.full(len(hashes) + 1, -1)
    same = hashes[order][1:] == hashes[order][:-1]
    source[order[1:][same]] = order[:-1][same]
    source[order[:-1][same]] = order[1:][same]
    # The next place at or after each where a factor can start.
    starts = np.where(source[:-1] >= 0, np.arange(len(hashes)), len(hashes))
    following = np.append(np.minimum.accumulate(starts[::-1])[::-1], len(hashes))
    ends = offsets[1:]
    at, who, found = offsets[:-1].copy(), np.arange(len(ends)), []
    while True:
        at = following[np.minimum(at, len(hashes))]
        going = at + width <= ends[who]
        at, who = at[going], who[going]
        if not len(at):
            break
        other, length = source[at], np.full(len(at), width)
        limit = np.minimum(ends[who] - at, ends[text[other]] - other)
        active = np.flatnonzero(length < limit)
        while len(active):
            active = active[codes[at[active] + length[active]] == codes[other[active] + length[active]]]
            length[active] += 1
            active = active[length[active] < limit[active]]
        found.append((who, at - offsets[who], at - offsets[who] + length))
        at = at + length - width + 1
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))


def _factors(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    content = table.column("content").to_pylist()
    return parse(np.frombuffer(b"".join(content), np.uint64), np.cumsum([0, *[len(c) // 8 for c in content]]), width)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in symbols.pieces(batch, "text"):
            _, first, last, offsets = symbols.word_codes(part.column("text"))
            data, _ = symbols.text_bytes(part.column("text"))
            gone = repeats.covered(part, np.diff(offsets))
            total = np.append(0, np.cumsum(gone))
            texts = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                if total[b] == total[a]:
                    words = [data[first[a]:last[b - 1]].tobytes().split()] if b > a else [[]]
                else:
                    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8))) + a
                    words = [data[first[x]:last[y - 1]].tobytes().split() for x, y in zip(edge[::2], edge[1::2], strict=True)]
                texts.append(b" ".join(word for some in words for word in some))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
                pa.array((total[offsets[1:]] - total[offsets[:-1]]).astype(np.int64)), pa.array(texts, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word inside a ``width``-word passage that occurs anywhere else.

    Both occurrences go, within one document as well as between documents; repeated rows count as
    separate documents. Words are split at ASCII white space and compared exactly; passages are
    judged on the input. Returns one row per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``
    (remaining words joined by single spaces). Null and blank texts have no words.
    """
    alphabet = repeats.Alphabet(_word_codes, width, min(GRAM, width), False, 4 * symbols.STEP)
    found = repeats.with_repeats(docs, alphabet, partial(_factors, width=width), keep_first=False)
    return map_batches(found, _cut, "doc_id long, n_words long, n_removed long, kept string")
