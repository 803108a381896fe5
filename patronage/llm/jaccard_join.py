"""Exact Jaccard similarity join of documents over word shingles.

The join works in the metric space of shingle sets under the Jaccard distance.  Most
documents share nothing with any other, so they lie at distance 1 from every pivot
document and no pivot drawn at random can tell them apart.  Pivots are therefore found by
content:

1. *Cells.*  The range of shingle hashes is divided into a few more parts than two linked
   sets can differ in, so two linked documents agree entirely in some part that is not
   empty.  The first document with a part's content is a pivot, and every document with
   that content lies in the pivot's cell.  A document on the boundary of several cells lies
   in each of them, so linked documents always meet in a cell.
2. *Joining a cell.*  A pivot's distance to every member is computed and members within the
   threshold are linked to it.  By the triangle inequality a linked member can reach an
   unlinked one only if it lies in a window next to the nearest unlinked one; the others are
   done.  What remains is joined again with the next pivot.
3. *Large cells* are spread over tasks.  Each round measures all members against many
   pivots.  Documents that are connected already need no comparison with each other, so the
   next pivots come from those outside the largest connected part; a cell of near copies is
   done after a round or two, whatever its size.

Links inside a pivot's ball are implied by the links to the pivot, so a large group of near
copies yields one link per member, not one per pair.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import side, stored
from patronage.llm.components import connected_components
from patronage.llm.hashing import mix, shingle_sets

# Sets up to this size have a region per shingle.
SMALL_SET = 24
# Each size class ends at this many times its start.
CLASS_RATIO = 1.6
# A cell with at most this many shingles in all its sets is joined within one task.
TASK_SHINGLES = 1_000_000
# Pivots of a large cell in its first round; each further round takes PIVOT_GROWTH times as many, up to MOST_PIVOTS.
FIRST_PIVOTS, PIVOT_GROWTH, MOST_PIVOTS = 64, 8, 4096


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets are similar, exactly.

    Words are runs of non-blank characters with A-Z lower-cased; a document's set
    holds its distinct shingles of ``width`` words (with fewer words, the whole
    sequence as one).  Two documents are linked when
    ``100 * |intersection| >= percent * |union|``.

    Returns one row per input row: the key, ``n_shingles`` (long) and
    ``component_id`` (the smallest key that can be reached over links, itself
    included).  Null and empty texts have an empty set and no links.  Rows that
    repeat a key count as one document that has the links of each of its rows;
    rows with a null key keep a null ``component_id`` and link nothing.  An empty
    table gives an empty result.  Other columns are not read.

    Shingles are compared by 64-bit hashes.  The regions of step 1 miss a pair at
    the very threshold with a probability below one in ten million.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    sets = stored(
        docs.mapInArrow(functools.partial(_fingerprints, width=width), "doc long, digest long, n long, f1 long, f2 long"),
        "shingle-counts",
    )
    equal = sets.where("n > 0 and doc is not null").groupBy("f1", "f2")
    first = stored(equal.agg(F.min("doc").alias("first"), F.count("*").alias("rows")), "shingle-groups")
    copies = (
        sets.where("n > 0 and doc is not null")
        .join(side(first.where("rows > 1"), 40), ["f1", "f2"])
        .select("doc", "digest", "first")
        .where("doc != first")
    )
    copies = stored(copies, "copies")
    # One document of each group of equal sets goes on; other texts under a copy's key go on too.
    gone = side(copies.select("doc", "digest").distinct(), 24)
    single = docs.where("doc is not null").join(gone, ["doc", "digest"], "left_anti").select("doc", "text")
    near = _links(single, _cells(single, width, percent), sets, width, percent)
    found = stored(connected_components(near.union(copies.select("doc", "first"))), "components")
    return sets.join(side(found, 24), sets.doc == found.id, "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def _fingerprints(batches, width: int):
    """Set size and an order-free 128-bit fingerprint of each text's shingle set."""
    for batch in batches:
        rows = [
            (len(s), int(mix(s, 11).sum().view(np.int64)), int(mix(s, 12).sum().view(np.int64)))
            for s in shingle_sets(batch.column(1), width)
        ]
        n, f1, f2 = (pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], [])))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), n, f1, f2], ["doc", "digest", "n", "f1", "f2"])


def size_classes(n: int, percent: int) -> list[tuple[int, int, int]]:
    """The size classes in which a set of ``n`` shingles is compared: (number, parts, differences).

    A set belongs to its own class and, if a larger partner may lie there, to the
    next one.  ``differences`` is the most by which it differs from a linked set of
    that class.  Class 0 has a part per shingle (parts 0).
    """
    out = [(0, 0, n - -(-percent * n // 100))] if n <= SMALL_SET else []
    number, start = 1, SMALL_SET + 1
    while 100 * n >= percent * start:
        end = int(start * CLASS_RATIO) + 1
        if n < end:
            most = 2 * (end - 1) * (100 - percent) // (100 + percent)
            differ = min(n * (100 - percent) // percent, (n + end - 1) * (100 - percent) // (100 + percent))
            out.append((number, most + 4 + most // 5, differ))
        number, start = number + 1, end
    return out


def regions(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Ids of the regions that a sorted shingle set lies in.

    Linked sets agree in more parts than they need to, so the parts with the fewest
    shingles, which unrelated documents share most easily, are left out: as many sizes
    as leave one part beyond the possible differences.  Of two linked sets, the one that
    leaves out more sizes still has an agreeing part, which the other one keeps too.
    """
    found = []
    for number, parts, differ in size_classes(len(shingles), percent):
        if not parts:
            # Sets that overlap this much share one of their first shingles in any common order.
            found.append(mix(shingles[: differ + 1], 20))
            continue
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sizes = np.diff(np.append(starts, len(shingles)))
        up_to = np.cumsum(np.bincount(sizes))
        left_out = np.flatnonzero(up_to < max(1, len(starts) - differ))[-1]
        ids = mix(np.add.reduceat(mix(shingles, 21), starts) + part[starts], 21 + number)
        found.append(ids[sizes > left_out])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _regions(batches, width: int, percent: int):
    for batch in batches:
        found = [regions(s, percent) if len(s) else s for s in shingle_sets(batch.column(1), width)]
        docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(r) for r in found])
        flat = np.concatenate(found) if found else np.empty(0, np.uint64)
        for i in range(0, len(flat), 1 << 18):
            part = slice(i, i + (1 << 18))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[part], pa.int64()), pa.array(flat[part].view(np.int64))], ["doc", "region"]
            )


def _cells(single: DataFrame, width: int, percent: int) -> DataFrame:
    """Each pivot with the documents of its cell, itself included: ``cell``, ``doc``."""
    members = single.mapInArrow(functools.partial(_regions, width=width, percent=percent), "doc long, region long")
    firsts = members.groupBy("region").agg(F.min("doc").alias("cell"), F.max("doc").alias("last")).where("cell != last")
    firsts = stored(firsts.select("region", "cell"), "shared-regions")
    return stored(members.join(side(firsts, 16), "region").select("cell", "doc").distinct(), "cells")


def _links(single: DataFrame, cells: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect exactly the documents that are similar: ``a``, ``b``."""
    sizes = cells.join(sets.groupBy("doc").agg(F.sum("n").alias("n")), "doc").groupBy("cell").agg(F.sum("n").alias("n"))
    large = stored(
        sizes.where(F.col("n") > TASK_SHINGLES).select("cell", F.ceil(F.col("n") / TASK_SHINGLES).alias("chunks")), "large-cells"
    )
    texts = single.join(side(cells, 24), "doc")
    small = texts.join(side(large, 24), "cell", "left_anti").select("cell", "doc", "text")
    small = small.repartition("cell").sortWithinPartitions("cell", "doc")
    links = small.mapInArrow(functools.partial(_join_cells, width=width, percent=percent), "a long, b long")
    if large.limit(1).count():
        chunk = F.pmod(F.xxhash64("doc"), F.col("chunks")).alias("chunk")
        spread = texts.join(side(large, 24), "cell").select("cell", chunk, "doc", "text")
        spread = spread.mapInArrow(functools.partial(_sets, width=width), "cell long, chunk long, doc long, shingles array<long>")
        links = links.union(_join_large(stored(spread, "large-cell-sets"), large, percent))
    return stored(links, "near-links")


def cell_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches ordered by cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column(0).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        if held and held[0].column(0)[0].as_py() != cells[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(bounds, bounds[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(cells):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _join_cells(batches, width: int, percent: int):
    for cell in cell_slices(batches):
        sets = list(shingle_sets(cell.column("text"), width))
        a, b = join_sets(cell.column("doc").to_numpy(), sets, percent)
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


class SetTable:
    """Shingle sets laid out so that one set is compared with all of them at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.known, self._codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self._marked = np.zeros(len(self.known) + 1, bool)

    def compare(self, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Common and united shingles of every set with the one that has these codes."""
        self._marked[codes] = True
        running = np.concatenate([[0], np.cumsum(self._marked[self._codes])])
        self._marked[codes] = False
        common = running[self._starts[1:]] - running[self._starts[:-1]]
        return common, self.sizes + size - common

    def own(self, i: int) -> np.ndarray:
        return self._codes[self._starts[i] : self._starts[i + 1]]

    def codes_of(self, shingles: np.ndarray) -> np.ndarray:
        """Codes of the shingles that occur in the table."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return at[self.known[at] == shingles]


def join_sets(docs: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the documents of one cell, pivot after pivot, until none remains.

    Documents near a boundary are linked to several pivots.  The links are merged here, so
    that one per document goes out and all of them connect what the found links connect.
    """
    table = SetTable(sets)
    alive = np.ones(len(docs), bool)
    reach = (100 - percent) / 100 + 1e-9
    top = np.arange(len(docs))
    while alive.any():
        # Connected documents need no comparison with each other, so none of the largest part becomes a pivot.
        outside = alive & (top != np.bincount(top[alive]).argmax())
        if not outside.any():
            break
        pivot = outside.argmax()
        common, union = table.compare(table.own(pivot), table.sizes[pivot])
        linked = alive & (100 * common >= percent * union)
        distance = 1 - common / union
        joined = np.unique(top[linked])
        top[np.isin(top, joined)] = joined[0]
        alive[pivot] = linked[pivot] = False
        apart = alive & ~linked
        if not apart.any():
            break
        alive &= ~linked | (distance >= distance[apart].min() - reach)
    tied = top != np.arange(len(docs))
    return docs[tied], docs[top[tied]]


def _sets(batches, width: int):
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(3), width)]
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        flat = pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.ListArray.from_arrays(pa.array(offsets), flat)], ["cell", "chunk", "doc", "shingles"]
        )


def _join_large(members: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Join large cells in rounds.  The sets are stored once; a round passes on ids alone."""
    everywhere = large.select("cell", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    waiting, core, links, count = members.select("cell", "doc"), None, None, FIRST_PIVOTS
    while True:
        # One pivot per share of the hash range: the choice needs no sorting of a whole cell.
        share = F.pmod(F.xxhash64("doc", F.lit(count)), F.lit(count))
        pivots = waiting.groupBy("cell", share.alias("share")).agg(F.min("doc").alias("doc")).drop("share")
        pivots = stored(members.join(side(stored(pivots, "pivots"), 24), ["cell", "doc"]).select(
            "cell", F.col("doc").alias("pivot"), "shingles"), "pivot-sets")
        measure = functools.partial(_measure, percent=percent)
        found = members.groupBy("cell", "chunk").cogroup(pivots.join(everywhere, "cell").groupBy("cell", "chunk"))
        found = stored(found.applyInPandas(measure, "cell long, doc long, pivot long, member boolean"), "measured")
        near = found.where("doc != pivot").select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
        links = near if links is None else links.union(near)
        # Pivots with a common member belong to one part of the cell.
        parts = found.where("not member").select("cell", "doc", "pivot").distinct().groupBy("cell").applyInPandas(
            _pivot_parts, "cell long, pivot long, part long"
        )
        linked = found.where("member").join(side(stored(parts, "pivot-parts"), 32), ["cell", "pivot"]).select("cell", "doc", "part")
        if core is None:
            sizes = linked.groupBy("cell", "part").count()
            grown = sizes.groupBy("cell").agg(F.max_by("part", F.struct("count", "part")).alias("part"))
        else:
            grown = linked.join(core, ["cell", "doc"], "left_semi").select("cell", "part").distinct()
        # All documents of the core are connected; a part that shares one with it joins it.
        joined = linked.join(side(stored(grown, "grown-parts"), 24), ["cell", "part"]).select("cell", "doc")
        core = stored(joined if core is None else core.union(joined).distinct(), "connected-core")
        done = core.union(pivots.select("cell", F.col("pivot").alias("doc")))
        waiting = stored(waiting.join(done, ["cell", "doc"], "left_anti"), "waiting")
        if not waiting.limit(1).count():
            return links
        count = min(count * PIVOT_GROWTH, MOST_PIVOTS)


def _measure(members: pd.DataFrame, pivots: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Link a chunk's members to pivots within the threshold.

    Returns a row per linked member with one of its pivots, and rows (``member`` is false)
    that tie each pivot to the first one it shares a member with, perhaps itself.
    """
    names = pivots["pivot"].to_numpy()
    first, top = np.full(len(members), -1), np.arange(len(names))
    if len(members) and len(names):
        table = SetTable([s.view(np.uint64) for s in members["shingles"]])
        for i, shingles in enumerate(pivots["shingles"]):
            common, union = table.compare(table.codes_of(shingles.view(np.uint64)), len(shingles))
            linked = 100 * common >= percent * union
            joined = np.unique(np.append(top[first[linked & (first >= 0)]], i))
            top[np.isin(top, joined)] = joined[0]
            first[linked & (first < 0)] = i
    linked = first >= 0
    return pd.DataFrame({
        "cell": np.append(members["cell"][linked], pivots["cell"]).astype("int64"),
        "doc": np.append(members["doc"][linked], names).astype("int64"),
        "pivot": np.append(names[first[linked]], names[top]).astype("int64"),
        "member": np.arange(linked.sum() + len(names)) < linked.sum(),
    })


def _pivot_parts(ties: pd.DataFrame) -> pd.DataFrame:
    """Connected parts of one cell's pivots."""
    top = {p: p for p in ties["doc"]}

    def find(p):
        while top[p] != p:
            top[p] = p = top[top[p]]
        return p

    for a, b in zip(ties["doc"], ties["pivot"]):
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return pd.DataFrame({"cell": ties["cell"].iloc[0], "pivot": list(top), "part": [find(p) for p in top]})


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest key stays.

    Rows with a null key stay.  Of rows that repeat a key, all stay or go together.
    """
    groups = jaccard_components(docs.select(key, "text"), width, percent, key)
    gone = stored(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "near-copies")
    return docs.join(side(gone, 16), key, "left_anti").select(docs.columns)
