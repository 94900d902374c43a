"""Exact removal of repeated byte strings by deep-shallow suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.llm import repeats, symbols
from hourcast.llm.work import map_batches

GRAM = 32
SHALLOW = 24


def _byte_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = symbols.text_bytes(texts)
    return symbols.BYTE_CODES[data], offsets


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix of ``data``, equal for those that agree in ``length`` bytes.

    Multikey quicksort splits the suffixes by eight bytes at a time down to a shallow depth. What
    still agrees then goes to blind tries: each group's first suffix is the trie's spine, the others
    branch off where they first differ from it, and suffixes that share a branch form the next
    group, so long common prefixes are never sorted byte by byte.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    label, order, group = np.zeros(len(starts), np.int64), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    named = 0

    def split(keys: list[np.ndarray]) -> None:
        """Order the open suffixes by group and keys, name those that are alone and regroup the rest."""
        nonlocal order, group, named
        by = np.lexsort((*keys[::-1], group)) if named or group.any() else np.argsort(keys[0])
        new = np.zeros(len(by), bool)
        new[:1] = True
        for key in (group, *keys):
            key = key[by]
            new[1:] |= key[1:] != key[:-1]
        order, group = order[by], np.cumsum(new) - 1
        alone = np.bincount(group, minlength=1)[group] == 1
        label[order[alone]] = named + np.arange(alone.sum())
        named += int(alone.sum())
        order, group = order[~alone], group[~alone]

    for depth in range(0, min(SHALLOW, length - 7), 8):
        split([eight[starts[order] + depth].astype(np.uint64)])
    while len(order):
        head = np.ones(len(group), bool)
        head[1:] = group[1:] != group[:-1]
        spine = starts[order][np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
        agreed, differs = np.full(len(order), length), np.zeros(len(order), np.uint8)
        open_rows = np.arange(len(order))
        for depth in range(0, length, 8):
            a, b = eight[spine[open_rows] + depth].astype(np.uint64), eight[starts[order[open_rows]] + depth].astype(np.uint64)
            same = a == b
            off = np.flatnonzero(~same)
            if len(off):
                bits = (a[off] ^ b[off]).astype(">u8").view(np.uint8).reshape(-1, 8)
                at = depth + (bits != 0).argmax(1)
                rows = open_rows[off]
                agreed[rows] = np.minimum(at, length)
                differs[rows] = np.where(at < length, padded[starts[order[rows]] + np.minimum(at, length)], 0)
                open_rows = open_rows[same]
        same = agreed == length
        _, names = np.unique(group[same], return_inverse=True)
        label[order[same]] = named + names
        named += int(names.max()) + 1
        order, group, agreed, differs = order[~same], group[~same], agreed[~same], differs[~same]
        if len(order):
            split([agreed, differs])
    return label


def _earlier_copies(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    content, windows = table.column("content").to_pylist(), table.column("windows").to_numpy().astype(np.int64)
    data, offsets = np.frombuffer(b"".join(content), np.uint8), np.cumsum([0, *map(len, content)])
    segment = np.repeat(np.arange(len(windows)), windows)
    inner = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
    label = equal_strings(data, offsets[segment] + inner, width)
    ids, at = table.column("doc_id").to_numpy()[segment], table.column("start").to_numpy()[segment] + inner
    order = np.lexsort((at, ids, label))
    first = np.ones(len(order), bool)
    first[1:] = label[order][1:] != label[order][:-1]
    lead = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[lead]) | (at[order] != at[lead])
    begins = later & ~(np.append(False, later[:-1]) & (inner > 0))
    ends = later & ~(np.append(later[1:], False) & np.append(inner[1:] > 0, False))
    return segment[begins], inner[begins], inner[ends] + width


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in symbols.pieces(batch, "text"):
            data, offsets = symbols.text_bytes(part.column("text"))
            gone = repeats.covered(part, np.diff(offsets))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[offsets[:-1][offsets[:-1] < len(gone)]] = gone[offsets[:-1][offsets[:-1] < len(gone)]]
            totals = [np.append(0, np.cumsum(x)) for x in (gone, begins)]
            removed, runs = (t[offsets[1:]] - t[offsets[:-1]] for t in totals)
            kept, left = data[~gone].tobytes(), offsets - totals[0][offsets]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs),
                pa.array([kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)], pa.binary()),
            ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, null first, or the same document and a smaller offset; rows
    that share an id do not precede each other at equal offsets. Strings never span documents and are
    judged on the input. Returns one row per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the remaining bytes, which may cut a character). Null texts count as empty.
    """
    alphabet = repeats.Alphabet(_byte_codes, length, min(GRAM, length), True)
    found = repeats.with_repeats(docs, alphabet, partial(_earlier_copies, width=length), keep_first=True)
    return map_batches(found, _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
