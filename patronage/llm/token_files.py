"""Token ids in files of fixed-width packed integers.

A file holds segments of a corpus in document order, one after another::

    magic     8 bytes   b"TOKPACK1"
    width     uint32    bits per id
    documents uint32
    keys      int64     each document's key (the smallest int64 for null)
    starts    uint64    each document's first id within the segment, and the end
    ids       packed    ids one after another, lowest bit first
    end       1 byte    line feed

Id ``i`` begins at bit ``i * width``, and every 8 ids fill ``width`` whole bytes,
so any range can be read alone and unpacked at once.  Numbers are little-endian.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.tokens import Encoder, read_definition

MAGIC = b"TOKPACK1"
# A segment is closed when it holds this many ids; a file holds this many segments.
# A file is read as one value, of which a task holds several copies, so files stay small.
SEGMENT_IDS = 1 << 20
SEGMENTS_PER_FILE = 4
# Ids packed in one pass, a multiple of 8 so that each pass ends at a byte.
PACKED_IDS = 1 << 16
NULL_KEY = -(1 << 63)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids below ``2**width`` into ``width`` bits each."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    out = []
    for i in range(0, len(ids), PACKED_IDS):
        part = ids[i : i + PACKED_IDS].astype(np.uint32)
        bits = (part[:, None] >> np.arange(width, dtype=np.uint32)) & 1
        out.append(np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes())
    return b"".join(out)


def unpack(data: bytes | memoryview, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of packed data, read from the bytes that hold them."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", end - start, start * width // 8).astype(np.uint32)
    first = start // 8
    held = np.frombuffer(data, np.uint8, -(-end * width // 8) - first * width, first * width)
    bits = np.unpackbits(held, bitorder="little")[(start - first * 8) * width :][: (end - start) * width]
    return bits.reshape(-1, width).astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))


def segment(keys: list[int | None], documents: list[bytes], width: int) -> bytes:
    """A file's content from keys and ids (unsigned 32-bit) of documents."""
    starts = np.concatenate([[0], np.cumsum([len(d) // 4 for d in documents])]).astype("<u8")
    head = MAGIC + np.array([width, len(keys)], "<u4").tobytes()
    key_bytes = np.array([NULL_KEY if k is None else k for k in keys], "<i8").tobytes()
    return head + key_bytes + starts.tobytes() + pack(np.frombuffer(b"".join(documents), "<u4"), width)


class Segment:
    """Random access to the documents of a segment.  ``size`` is its length in bytes, line feed included."""

    def __init__(self, content: bytes | memoryview):
        if bytes(content[:8]) != MAGIC:
            raise ValueError("not a token file")
        self.width, n = np.frombuffer(content, "<u4", 2, 8).tolist()
        self.keys = [None if k == NULL_KEY else k for k in np.frombuffer(content, "<i8", n, 16).tolist()]
        self.starts = np.frombuffer(content, "<u8", n + 1, 16 + 8 * n).tolist()
        self._ids = memoryview(content)[16 + 16 * n + 8 :]
        self.size = 16 + 16 * n + 8 + -(-self.starts[-1] * self.width // 8) + 1

    def ids(self, document: int) -> np.ndarray:
        return unpack(self._ids, self.width, self.starts[document], self.starts[document + 1])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode all texts and write them to a new folder, in ascending order of ``key``.

    ``tokenizer`` is the path of a tokenizer file.  ``end_id`` follows each document.
    Null and empty texts give the end id alone; null keys come first; rows that
    repeat a key are kept, one after another; an empty table gives no ids.  Other
    columns are not read.  The files are written by Spark's own writer, so a task
    that is repeated leaves no second copy.
    """
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key")
    encode = functools.partial(_segments, definition=read_definition(tokenizer), end_id=end_id)
    packed = ordered.sortWithinPartitions("key").mapInArrow(encode, "content binary")
    packed.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def _segments(batches, definition: bytes, end_id: int):
    encoder, end = Encoder.of(definition), end_id.to_bytes(4, "little")
    width = max(encoder.vocabulary - 1, end_id).bit_length()
    keys, documents, held = [], [], 0

    def closed():
        content = segment(keys, documents, width)
        keys.clear()
        documents.clear()
        return pa.record_batch([pa.array([content], pa.binary())], ["content"])

    for batch in batches:
        for key, ids in zip(batch.column(0), encoder.encode_all(batch.column(1))):
            keys.append(key.as_py())
            documents.append(ids + end)
            held += len(documents[-1]) // 4
            if held >= SEGMENT_IDS:
                held = 0
                yield closed()
    if keys:
        yield closed()


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """What the files hold, a row per document: ``key``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as unsigned 32-bit integers)."""
    files = spark.read.format("binaryFile").load(path).where("length > 8").select("path", "content")
    held = files.mapInArrow(
        _documents, "path string, key long, first long, start long, n_tokens long, ids_crc32 long, total long"
    )
    totals = held.groupBy("path").agg(F.min("first").alias("first"), F.max("total").alias("total"))
    before = W.orderBy("first", "path").rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select("path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return held.join(offsets, "path").select(
        F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def segments_of(content: pa.Buffer) -> Iterator[Segment]:
    """The segments of a file's content."""
    data, at = memoryview(content), 0
    while at + 8 < len(data):
        found = Segment(data[at:])
        at += found.size
        yield found


def _documents(batches):
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            first, before = None, 0
            for part in segments_of(content.as_buffer()):
                n = len(part.keys)
                if first is None:
                    first = NULL_KEY if part.keys[0] is None else part.keys[0]
                crcs = [zlib.crc32(part.ids(i).astype("<u4").tobytes()) for i in range(n)]
                starts = np.array(part.starts, np.int64)
                columns = [
                    pa.array([path.as_py()] * n), pa.array(part.keys, pa.int64()), pa.array([first] * n, pa.int64()),
                    pa.array(starts[:-1] + before), pa.array(np.diff(starts)), pa.array(crcs, pa.int64()),
                ]
                before += part.starts[-1]
                columns.append(pa.array([before] * n, pa.int64()))
                yield pa.record_batch(columns, ["path", "key", "first", "start", "n_tokens", "ids_crc32", "total"])
