"""Token sequences in length-delimited binary files with an index for random access.

A record is: payload length (unsigned 64-bit), masked checksum of those eight bytes, payload,
masked checksum of the payload; all integers are little-endian. The payload holds a
document's token ids, in 16 bits each if the vocabulary allows, otherwise in 32. Checksums are
CRC-32, rotated and offset so that data which itself holds checksums stays safe.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourcast.llm import symbols
from hourcast.llm.bpe import BLOCK, TOGETHER, Memo
from hourcast.llm.work import map_batches, stored
from hourcast.session import new_run_folder

READ_BLOCK = 64 << 20
_INDEX = "doc_id long, file string, part int, offset long, size long, part_start long, n_tokens long"


def masked_checksum(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join([head, struct.pack("<I", masked_checksum(head)), payload, struct.pack("<I", masked_checksum(payload))])


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ``ValueError`` if it is cut off or damaged."""
    if len(record) < 16 or struct.unpack_from("<I", record, 8)[0] != masked_checksum(record[:8]):
        raise ValueError("damaged record length")
    payload = record[12:-4]
    if struct.unpack_from("<Q", record)[0] != len(payload) or struct.unpack("<I", record[-4:])[0] != masked_checksum(payload):
        raise ValueError("damaged record payload")
    return payload


@lru_cache(maxsize=1)
def _memo(tokenizer_json: str) -> Memo:
    """One tokenizer and memory for each Python worker, so that later tasks start with known pieces."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_new(pieces: list[str]) -> list[bytes]:
        return [np.array(encoded.ids, "<u4").tobytes() for lo in range(0, len(pieces), TOGETHER)
                for encoded in tokenizer.encode_batch_fast(pieces[lo:lo + TOGETHER], add_special_tokens=False)]

    return Memo(encode_new, {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()})


def _tokens(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, width: int
            ) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids of the documents and their token ids with the end token, as bytes."""
    memo = _memo(tokenizer_json)
    end = np.array([end_id], f"<u{width}").tobytes()
    for batch in batches:
        for part in symbols.pieces(batch, "text", BLOCK):
            ids, offsets = memo.encode(part.column("text"))
            flat = ids.astype(f"<u{width}").tobytes()
            ends = (offsets * width).tolist()
            yield part.column("doc_id"), [flat[a:b] + end for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_json: str, end_id: int, width: int
           ) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    store, base = FileSystem.from_uri(folder)
    store.create_dir(base)
    # A repeated task writes another file; the index names only the file of the task that counts.
    name, file, at, tokens = f"part-{part:06d}-{uuid.uuid4().hex}.records", None, 0, 0
    for doc_ids, payloads in _tokens(batches, tokenizer_json, end_id, width):
        file = file or store.open_output_stream(f"{base}/{name}")
        framed = [frame(payload) for payload in payloads]
        file.write(b"".join(framed))
        sizes = np.array([len(record) for record in framed], np.int64)
        counts = (sizes - 16) // width
        yield pa.RecordBatch.from_arrays([
            doc_ids, pa.array([name] * len(sizes), pa.string()), pa.array(np.full(len(sizes), part, np.int32)),
            pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(tokens + np.cumsum(counts) - counts), pa.array(counts),
        ], ["doc_id", "file", "part", "offset", "size", "part_start", "n_tokens"])
        at, tokens = at + int(sizes.sum()), tokens + int(counts.sum())
    if file:
        file.close()


def write_token_records(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> tuple[str, DataFrame]:
    """Tokenize all texts and write them in ascending ``doc_id`` order; returns the folder and its index.

    The index has one row per row of ``docs``: ``doc_id``, ``file``, ``offset`` and ``size`` of the
    record, ``start`` (tokens of all records before it) and ``n_tokens``, end token included. Null
    ids come first, equal ids are ordered by a hash of their text. Null and empty texts hold only the end
    token. Files are named by the order of their contents.
    """
    width = 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
    folder = new_run_folder(docs.sparkSession, "token_records")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    index = stored(map_batches(ordered, partial(
        _write, folder=folder, tokenizer_json=tokenizer_json, end_id=end_id, width=width), _INDEX), "token_index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return folder, index.join(parts, "part").select(
        "doc_id", "file", "offset", "size", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, base = FileSystem.from_uri(folder)
    name, file = None, None
    for batch in batches:
        column = batch.to_pydict()
        ids = []
        for wanted, offset, size, count in zip(column["file"], column["offset"], column["size"], column["n_tokens"], strict=True):
            if wanted != name:
                name, file = wanted, store.open_input_file(f"{base}/{wanted}")
            payload = unframe(file.read_at(size, offset))
            ids.append(np.frombuffer(payload, f"<u{len(payload) // count}").astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])


def read_token_records(folder: str, index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists: its rows with ``ids``, little-endian 32-bit token ids.

    Any subset or order of the index will do, for instance a shuffled one. Every record's
    checksums are verified.
    """
    near = index.repartition("file", F.floor(F.col("offset") / READ_BLOCK)).sortWithinPartitions("file", "offset")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in near.schema)
    return map_batches(near, partial(_read, folder=folder), f"{fields}, ids binary")
