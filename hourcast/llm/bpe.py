"""Byte-level BPE: texts to token ids and back, with batched merge rounds in NumPy."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hourcast.llm import symbols
from hourcast.llm.work import map_batches

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Kinds of bytes for finding gaps that no word crosses; 0 is white space and all that may be part of it.
_LETTER, _DIGIT, _MARK, _WIDE = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _MARK
_KINDS[48:58] = _DIGIT
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[195:225] = _KINDS[228:245] = _WIDE
_END = 255
REMEMBERED = 400_000
BLOCK = 1 << 20
TOGETHER = 8192
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _gaps(data: np.ndarray) -> np.ndarray:
    """Whether the text may be cut before each byte without cutting or joining words.

    Cuts fall before a space that visible text follows, between a letter and a following digit or
    mark, and around a lone line feed between marks or letters. Fewer cuts would be as right, only
    slower.
    """
    kind = _KINDS[data]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    cut = (data == 32) & (after > 0)
    cut |= (before == _LETTER) & ((kind == _DIGIT) | (kind == _MARK))
    feed = (data == 10) & (before > 0) & (before < _WIDE) & (after > 0)
    cut |= feed | np.roll(feed, 1)
    return cut


class Memo:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    ``encode_new`` turns unseen pieces into their ids, little-endian 32-bit integers. Known pieces
    are looked up for a whole block of texts at once. The memory is emptied once it holds
    ``REMEMBERED`` pieces, which bounds it and changes no result.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], special: dict[str, int]):
        self.encode_new, self.special = encode_new, special
        self.cuts = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(special, key=len, reverse=True)) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.codes, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, codes: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.codes) > REMEMBERED:
            self._forget()
        special = {t.encode(): np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        plain = [piece for piece in pieces if piece not in special]
        special.update(zip(plain, self.encode_new([piece.decode() for piece in plain]), strict=True))
        new = [special[piece] for piece in pieces]
        counts = np.array([len(x) // 4 for x in new], np.int64)
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(new), "<u4")])
        at = np.searchsorted(self.codes, codes)
        self.codes, self.starts, self.counts = (
            np.insert(old, at, more) for old, more in ((self.codes, codes), (self.starts, starts), (self.counts, counts)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and each text's offsets; null texts have none."""
        data, offsets = symbols.text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # A byte that no text holds ends each of them, so that neighbours cannot affect each other.
        apart = np.insert(data, offsets[1:], _END)
        cut = _gaps(apart)
        for found in self.cuts.finditer(apart.tobytes()) if self.special else ():
            cut[found.start():found.end()] = False
            cut[[found.start(), found.end()]] = True
        cut = np.delete(cut, offsets[1:] + np.arange(len(offsets) - 1))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(data))
        codes = symbols.span_codes(data, first, last)
        unique = np.unique(codes)
        which = np.searchsorted(unique, codes)
        sample = np.empty(len(unique), np.int64)
        sample[which] = np.arange(len(codes))
        for _ in range(2):
            at = np.minimum(np.searchsorted(self.codes, unique), max(0, len(self.codes) - 1))
            new = self.codes[at] != unique if len(self.codes) else np.ones(len(unique), bool)
            if not new.any():
                break
            if len(self.codes) > REMEMBERED:
                new[:] = True
            spans = zip(first[sample[new]].tolist(), last[sample[new]].tolist(), strict=True)
            self._learn(unique[new], [data[a:b].tobytes() for a, b in spans])
        at = np.searchsorted(self.codes, unique)
        counts, starts = self.counts[at][which], self.starts[at][which]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(first, offsets)]


class ByteBpe:
    """A byte-level BPE vocabulary as sorted arrays of mergeable pairs."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges] or [0], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges] or [0], np.int64)
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers.

        The symbols of all words lie in one array. Each round looks up the rank of every pair by
        binary search over the sorted pair keys, finds each word's lowest and merges all its
        occurrences there; words without a pair left drop out.
        """
        sizes = np.array([len(word) for word in words], np.int64)
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_words = [ids[:0]], [word[:0]]
        while len(ids):
            last = np.append(word[1:] != word[:-1], True)
            pairs = ids << 32
            pairs[:-1] |= ids[1:]
            pairs[last] = -1
            at = np.searchsorted(self.keys, pairs)
            at[at == len(self.keys)] = 0
            ranks = self.ranks[at]
            ranks[self.keys[at] != pairs] = _NEVER
            starts = np.flatnonzero(np.append(True, last[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
            going = best < _NEVER
            done_ids.append(ids[~going])
            done_words.append(word[~going])
            hits = np.flatnonzero((ranks == best) & going)
            # Equal neighbours as in "aaa" overlap: of a run of hits every second one counts.
            run = np.append(True, np.diff(hits) != 1) if len(hits) else np.zeros(0, bool)
            hits = hits[(np.arange(len(hits)) - np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))) % 2 == 0]
            ids[hits] = self.merged[ranks[hits]]
            going[hits + 1] = False
            ids, word = ids[going], word[going]
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        flat = np.concatenate(done_ids)[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [[piece] if piece.lstrip(" ").isalpha() and piece[1:2] != " " else WORDS.findall(piece) for piece in pieces]
        new = list({word for words in split for word in words})
        ids = {}
        for lo in range(0, len(new), TOGETHER):
            some = new[lo:lo + TOGETHER]
            ids.update(zip(some, self.merge_words([word.encode() for word in some]), strict=True))
        return [ids[words[0]] if len(words) == 1 else b"".join([ids[word] for word in words]) for words in split]

    def memo(self) -> Memo:
        return Memo(self.encode_pieces, self.special)

    def decode(self, ids: np.ndarray) -> str:
        known = self.bytes_of
        return b"".join([known.get(i, b"") for i in ids.tolist()]).decode("utf-8", "replace")


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file that the driver can open; tasks get the text, not the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_json: str) -> tuple[ByteBpe, Memo]:
    """One vocabulary and memory for each Python worker, so that later tasks start with known pieces."""
    vocabulary = ByteBpe(tokenizer_json)
    return vocabulary, vocabulary.memo()


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    memo = _vocabulary(tokenizer_json)[1]
    for batch in batches:
        for part in symbols.pieces(batch, "text", BLOCK):
            ids, offsets = memo.encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("row"), symbols.lists(ids.view(np.int32), offsets)], ["row", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(tokenizer_json)[0]
    for batch in batches:
        column = batch.column("ids")
        texts = pa.array([vocabulary.decode(column[i].values.to_numpy()) if column[i].is_valid else None
                          for i in range(len(column))], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])


def encode_texts(docs: DataFrame, tokenizer_json: str, carry: str = "struct(doc_id)") -> DataFrame:
    """Token ids of every text: columns ``row`` (the expression ``carry``) and ``ids``.

    The ids are those of the vocabulary's reference implementation without added start or end
    tokens; special tokens written out in a text get their own id. Null and empty texts have
    no ids. One output row per input row.
    """
    rows = docs.selectExpr(f"{carry} AS row", "text")
    kind = rows.schema["row"].dataType.simpleString()
    return map_batches(rows, partial(_encode, tokenizer_json=tokenizer_json), f"row {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded``, the text that the column ``ids`` stands for; null ids give null.

    Special tokens are spelled out, ids outside the vocabulary are left out and bytes that are
    not valid UTF-8 become replacement characters.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_batches(encoded, partial(_decode, tokenizer_json=tokenizer_json), f"{fields}, decoded string")
