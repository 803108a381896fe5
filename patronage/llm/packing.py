"""Packing documents into training sequences of one length with little padding.

Documents longer than a sequence give whole sequences first.  The histogram of the
remaining lengths is then covered by combinations of at most two lengths that fill a
sequence exactly: non-negative least squares gives how often each combination is
repeated.  What rounding leaves over is packed greedily, cut where a sequence ends.

Only the histogram and the plan, both bounded by the sequence length, reach the
driver; documents find their place from their rank among those of equal length.
Each piece is delivered with its token ids.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.common import side, stored
from patronage.llm.tokens import Encoder, read_definition

SEQUENCE = 4096
STEPS = 400
# A task hands on its pieces when their ids take so many bytes.
BATCH_BYTES = 16 << 20

PIECES = "task int, number long, doc_id long, doc_tokens long, start long, length int, ids binary"


def combinations(counts: np.ndarray) -> np.ndarray:
    """Combinations of at most two lengths that fill a sequence exactly.

    ``counts[i]`` is the number of pieces of length ``i``.  A row (a, times, b) means
    ``times`` pieces of length a and one of length b; b is 0 if there is none.
    """
    window = len(counts) - 1
    lengths = np.flatnonzero(counts[:window])
    times = window // np.maximum(lengths, 1)
    a = np.repeat(lengths, times)
    times = np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times) + 1
    b = window - a * times
    possible = (counts[b] > 0) | (b == 0)
    return np.stack([a, times, b], 1)[possible & (counts[a] >= times)]


def repeat_counts(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats of each combination whose lengths best match the histogram.

    Accelerated projected gradient steps; each length's error is weighed by its
    count, so that rare lengths are matched as closely as common ones.
    """
    a, times, b = rows.T
    weight = np.concatenate([[0.0], 1 / np.maximum(counts[1:], 1)])
    n = len(counts)
    members = weight * (np.bincount(a, times, n) + np.bincount(b, minlength=n))
    # Scaling each combination by its own curvature keeps the steps stable.
    size = 1 / ((times + 1) * np.maximum(members[a], members[b]))
    x = previous = np.zeros(len(rows))
    for step in range(STEPS):
        y = x + step / (step + 3) * (x - previous)
        error = weight * (np.bincount(a, times * y, n) + np.bincount(b, y, n) - counts)
        previous, x = x, np.maximum(0, y - size * (times * error[a] + error[b]))
    return x


def plan_sequences(counts: np.ndarray) -> tuple[pd.DataFrame, int]:
    """Where the pieces of each length go, and the number of sequences planned.

    A row covers the ranks from ``rank`` on (up to the length's next row) of one
    ``length``: ``times`` pieces per sequence, from ``sequence`` on, the first at
    ``offset``.  With ``times`` 0 the pieces are left over and are laid end to end
    from position ``offset`` of the sequences after the planned ones.
    """
    window, left = len(counts) - 1, counts.astype(np.int64).copy()
    taken = np.zeros(len(counts), np.int64)
    sequence = int(counts[window])
    plan = [(window, 0, 1, 0, 0)]
    left[window] = 0
    rows = combinations(counts)
    repeats = np.rint(repeat_counts(rows, counts)).astype(np.int64)
    # A second look at every combination uses up what rounding left.
    for wanted in (repeats, np.full(len(rows), counts.sum())):
        for i in np.argsort(-wanted, kind="stable"):
            a, times, b = rows[i].tolist()
            n = min(int(wanted[i]), int(left[a]) // (times + (a == b)), int(left[b]) if b else 1 << 62)
            if n <= 0:
                continue
            for length, each, offset in ((a, times, 0), (b, 1, times * a)):
                if length:
                    plan.append((length, int(taken[length]), each, sequence, offset))
                    taken[length] += n * each
                    left[length] -= n * each
            sequence += n
    position = 0
    for length in np.flatnonzero(left)[::-1].tolist():
        plan.append((length, int(taken[length]), 0, sequence, position))
        position += length * int(left[length])
    columns = ["length", "rank", "times", "sequence", "offset"]
    return pd.DataFrame(plan, columns=columns).sort_values(["length", "rank"]), sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = SEQUENCE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file; ``end_id`` follows each document.
    Returns one row per piece: the key, ``start`` (the document's ids before it),
    ``length``, ``ids`` (as little-endian unsigned 32-bit integers), ``doc_tokens``
    (the document's ids), ``sequence_id`` and ``offset`` within the sequence.  The
    pieces of a sequence, in the order of their offsets, hold all its ids.  All
    sequences are full but at most one.

    Null and empty texts hold the end id alone.  Null keys stay null and rows that
    repeat a key are packed as separate documents.  An empty table gives an empty
    result.  Other columns are not read.
    """
    encode = functools.partial(_pieces, definition=read_definition(tokenizer), end_id=end_id, window=window)
    pieces = stored(
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, PIECES),
        "token-pieces",
    )
    tasks = stored(pieces.groupBy("length", "task").count(), "task-lengths")
    counts = np.zeros(window + 1, np.int64)
    for length, n in tasks.groupBy("length").agg(F.sum("count")).collect():  # at most one row per length
        counts[length] = n
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    before = stored(
        tasks.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "task-ranks"
    )
    plan = plan_sequences(counts)[0]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return _places(length.to_numpy(np.int64), rank.to_numpy(np.int64), plan, window)

    placed = pieces.join(side(before, 24), ["length", "task"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    # A piece that reaches over the end of its sequence goes on at the start of the next one.
    first = F.least(F.col("length"), window - F.col("place.offset")).cast("int")
    part = lambda skip, length, sequence, offset: F.struct(
        (F.col("start") + skip).alias("start"), length.cast("long").alias("length"),
        F.substring("ids", 4 * skip + 1, 4 * length).alias("ids"), sequence.alias("sequence_id"), offset.alias("offset"),
    )
    whole = part(F.lit(0), first, F.col("place.sequence_id"), F.col("place.offset"))
    rest = part(first, F.col("length") - first, F.col("place.sequence_id") + 1, F.lit(0).cast("long"))
    parts = F.when(first < F.col("length"), F.array(whole, rest)).otherwise(F.array(whole))
    return placed.select(F.col("doc_id").alias(key), "doc_tokens", F.inline(parts))


def _pieces(batches, definition: bytes, end_id: int, window: int):
    """Whole sequences of each document and its rest, numbered among the task's pieces of equal length."""
    encoder, end = Encoder.of(definition), end_id.to_bytes(4, "little")
    task, numbers = TaskContext.get().partitionId(), [0] * (window + 1)
    for batch in batches:
        out, held = [], 0
        for key, ids in zip(batch.column(0), encoder.encode_all(batch.column(1))):
            ids += end
            for start in range(0, len(ids), 4 * window):
                part = ids[start : start + 4 * window]
                length = len(part) // 4
                out.append((task, numbers[length], key.as_py(), len(ids) // 4, start // 4, length, part))
                numbers[length] += 1
                held += len(part)
                if held >= BATCH_BYTES:
                    yield _batch(out)
                    out, held = [], 0
        if out:
            yield _batch(out)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
    names = ["task", "number", "doc_id", "doc_tokens", "start", "length", "ids"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)


def _places(length: np.ndarray, rank: np.ndarray, plan: pd.DataFrame, window: int) -> pd.DataFrame:
    """Sequence and offset at which the pieces with these ranks among their length start."""
    first = plan["length"].to_numpy(np.int64) << 40 | plan["rank"].to_numpy(np.int64)
    found = plan.iloc[np.searchsorted(first, length << 40 | rank, "right") - 1]
    nth, times = rank - found["rank"].to_numpy(), found["times"].to_numpy()
    loose = times == 0
    offset = found["offset"].to_numpy() + np.where(loose, nth, nth % np.maximum(times, 1)) * length
    return pd.DataFrame({
        "sequence_id": found["sequence"].to_numpy() + np.where(loose, offset // window, nth // np.maximum(times, 1)),
        "offset": np.where(loose, offset % window, offset),
    })
