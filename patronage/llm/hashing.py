"""Word and shingle hashes of whole Arrow text columns, computed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed in one pass; bounds the temporary arrays.
CHUNK_BYTES = 1 << 19
# Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C17 | 3
INVERSE = pow(BASE, -1, 1 << 64)
_KEPT: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte; capital letters count as small ones, white space as 0."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    values = mix(codes, 1)
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


BYTE_VALUES = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_KEPT.get(base, ())) >= n:
        return _KEPT[base][:n]
    out = _KEPT[base] = np.empty(max(n, CHUNK_BYTES + 1), np.uint64)
    out[0] = 1
    out[1:] = np.uint64(base)
    np.multiply.accumulate(out, out=out)
    return out[:n]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 64-bit hash of every word in UTF-8 bytes."""
    values = BYTE_VALUES[data]
    inside = np.concatenate([[False], values != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(BASE, len(data)))])
    return starts, mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(data) + 1)[starts], 2)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A shingle is ``width`` successive words, small letters for A-Z; a shorter
    text gives its whole word sequence as one shingle, a text without words or a
    null an empty set.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield from _sets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], width)
        first = last


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    if not len(data):
        yield from (np.empty(0, np.uint64) for _ in offsets[1:])
        return
    # A text's last word must end where the text ends, so a blank parts the texts.
    spaced = np.insert(data, offsets[1:-1], 32) if len(offsets) > 2 else data
    offsets = offsets + np.concatenate([np.arange(len(offsets) - 1), [len(offsets) - 2]])
    starts, words = word_hashes(spaced)
    bounds = np.searchsorted(starts, offsets)
    bounds[-1] = len(starts)
    whole = sum_of(words, width) if len(words) >= width else np.empty(0, np.uint64)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield distinct(whole[a : b - width + 1])
        elif b > a:
            yield mix(sum_of(words[a:b], b - a), b - a)
        else:
            yield np.empty(0, np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def sum_of(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` successive words."""
    n = len(words) - width + 1
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i : i + n]
    return mix(total, 3)
