"""Array helpers shared by the text operators: words, shingles and their 64-bit hashes.

A task sees texts as Arrow batches. These helpers hash every word of a batch with
a few whole-array NumPy steps instead of a Python loop over words. Words are maximal
runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Work arrays cover about a megabyte of text at a time, whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that all output bits depend on all input bits."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {int(BASE): np.ones(1, np.uint64), int(BASE_INVERSE): np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``; kept for the next call."""
    known = _powers[int(base)]
    if len(known) < n:
        known = np.full(max(n, 2 * len(known)), base, np.uint64)
        known[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(known)
    return known[:n]


def rolling(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive codes, by starting position."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    out = np.empty(len(codes) - width + 1, np.uint64)
    for lo in range(0, len(out), STEP):
        part = codes[lo:lo + STEP + width - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(BASE, len(part)), dtype=np.uint64)])
        size = len(part) - width + 1
        out[lo:lo + size] = mix((sums[width:] - sums[:size]) * powers(BASE_INVERSE, size))
    return out


def pieces(batch: pa.RecordBatch, column: str, limit: int = STEP) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = sizes[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(row, end - row)
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in a row, and each text's offsets (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_codes(data: np.ndarray, first: np.ndarray, last: np.ndarray, letters: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes ``first[i]`` to ``last[i]`` for each of the ascending, separate spans."""
    codes = np.empty(len(first), np.uint64)
    lo = 0
    while lo < len(first):
        hi = max(lo + 1, int(np.searchsorted(last, first[lo] + STEP, "right")))
        part = data[first[lo]:last[hi - 1]]
        part = BYTE_CODES[part if letters is None else letters[part]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers(BASE, len(part)), dtype=np.uint64)])
        a, b = first[lo:hi] - first[lo], last[lo:hi] - first[lo]
        codes[lo:hi] = mix((sums[b] - sums[a]) * powers(BASE_INVERSE, len(part))[a] + (b - a).astype(np.uint64))
        lo = hi
    return codes


def word_codes(texts: pa.Array, spaces: np.ndarray = SPACES, letters: np.ndarray | None = None
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, their first and past-last byte, and each text's offsets in these arrays.

    ``letters`` maps bytes before hashing, for instance to lower case.
    """
    data, offsets = text_bytes(texts)
    inside = ~spaces[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    first, last = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    return span_codes(data, first, last, letters), first, last, np.searchsorted(first, offsets)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
