"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are fitted on a bounded sample and then index every vector.  A query walks
all trees through one shared priority queue: the branch whose splitting planes it
violates least comes next, whichever tree it is in, until the leaves reached hold the
wanted number of vectors.  Their vectors are then ranked by exact inner products.
"""

from __future__ import annotations

import functools
import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.common import stored
from patronage.llm.vectors import matrix, usable

SAMPLE_VECTORS = 20_000
TREES = 4
DEPTH = 8
# Vectors looked at per query, over all trees, as a share of the table.  Random vectors of
# 64 components, the hardest case, need this much for a recall of 0.9; clustered ones far less.
SEARCHED = 1.2
# At least so many vectors per tree are looked at for each neighbour wanted.
LEAST_SEARCHED = 20
# Vectors and queries that one task compares.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024


@dataclass(frozen=True)
class Forest:
    """Splitting planes of all trees: ``planes[t, node]`` and ``cuts[t, node]``, the root at 1.

    Vectors get one more component that makes them equally long, so that the largest
    inner product is the smallest distance.
    """

    planes: np.ndarray
    cuts: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 0) -> Forest:
        rng = np.random.default_rng(seed)
        longest = float(np.linalg.norm(sample, axis=1).max())
        planes = rng.standard_normal((trees, 2**depth, sample.shape[1] + 1))
        planes /= np.linalg.norm(planes, axis=2)[:, :, None]
        forest = cls(planes, np.zeros((trees, 2**depth)), longest)
        x = forest.lengthened(sample)
        for t in range(trees):
            node = np.ones(len(x), int)
            for _ in range(depth):
                at = np.einsum("ij,ij->i", x, planes[t][node])
                for n in np.unique(node):
                    forest.cuts[t, n] = np.median(at[node == n])
                node = 2 * node + (at > forest.cuts[t][node])
        return forest

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(1)))
        return np.column_stack([x, missing])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered from 0 over all trees."""
        x, (trees, size) = self.lengthened(x), self.cuts.shape
        out = np.empty((len(x), trees), np.int32)
        for t in range(trees):
            node = np.ones(len(x), int)
            while node[0] < size:
                node = 2 * node + (np.einsum("ij,ij->i", x, self.planes[t][node]) > self.cuts[t][node])
            out[:, t] = node - size + t * size
        return out

    def search(self, query: np.ndarray, held: list[int], wanted: float) -> np.ndarray:
        """Leaves that a query reaches before they hold ``wanted`` vectors; ``held`` counts each leaf's."""
        trees, size = self.cuts.shape
        margins = (self.planes[:, :, :-1] @ query - self.cuts).tolist()
        queue = [(0.0, t, 1) for t in range(trees)]
        reached = np.zeros(trees * size, bool)
        while queue and wanted > 0:
            violated, t, node = heapq.heappop(queue)
            while node < size:
                margin = margins[t][node]
                near = 2 * node + (margin > 0)
                heapq.heappush(queue, (violated + margin * margin, t, near ^ 1))
                node = near
            leaf = node - size + t * size
            reached[leaf] = True
            wanted -= held[leaf]
        return reached


def nearest_vectors(
    table: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
    searched: float = SEARCHED,
) -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``, by inner product.

    Both tables hold ``key`` and ``vector``; a query is not its own neighbour.  Returns
    ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller key), the
    neighbour's key and ``score`` (double precision).

    Null keys and vectors that are null, empty, zero, hold null or non-finite components
    or differ in length from the commonest length take no part, as queries or as
    neighbours.  Repeated rows count once in both tables.  Of equal vectors only the ``k + 1`` with the smallest keys are indexed;
    the others could never be returned.  Without usable vectors the result is empty.
    """
    vectors = usable(table.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")))
    copy = F.row_number().over(W.partitionBy("vector").orderBy("key"))
    rows = stored(
        vectors.where("key is not null").distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"),
        "search-vectors",
    )
    asked = usable(queries.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))).distinct()
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return table.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    width, n = widths
    of_width = F.size("vector") == width
    sample = rows.where(of_width).orderBy(F.xxhash64("key"), "key").limit(SAMPLE_VECTORS).select("vector")
    forest = Forest.fit(matrix(sample.toPandas()["vector"]))
    blocks, query_blocks = -(-n // VECTOR_BLOCK), -(-asked.count() // QUERY_BLOCK)
    index = functools.partial(_indexed, forest=forest)
    indexed = stored(
        rows.where(of_width).mapInPandas(index, "key long, vector array<double>, leaves array<int>"), "indexed-vectors"
    )
    held = np.zeros(forest.cuts.size, int)
    for leaf, count in indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():  # a row per leaf at most
        held[leaf] = count
    # Small tables are searched whole, so that no query gets fewer than k neighbours without need.
    wanted = max(searched * n, TREES * LEAST_SEARCHED * (k + 1))
    find = functools.partial(_searched, forest=forest, held=held.tolist(), wanted=wanted)
    reached = asked.where(of_width & F.col("key").isNotNull()).mapInPandas(
        find, "key long, vector array<double>, reached binary"
    )
    block = lambda count: F.pmod(F.xxhash64("key"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))
    left = reached.withColumn("b", every(blocks)).withColumn("q", block(max(query_blocks, 1)))
    right = indexed.withColumn("q", every(query_blocks)).withColumn("b", block(blocks))
    best = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInPandas(
        functools.partial(rank_candidates, k=k), "query_id long, key long, score double"
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("key").alias(key), "score"
    )


def _indexed(frames, forest: Forest):
    for f in frames:
        if len(f):
            yield f.assign(leaves=list(forest.leaves(matrix(f["vector"]))))


def _searched(frames, forest: Forest, held: list[int], wanted: float):
    for f in frames:
        found = [np.packbits(forest.search(np.asarray(q), held, wanted)).tobytes() for q in f["vector"]]
        yield f.assign(reached=found)


def rank_candidates(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` vectors of a block for each query, among those in the leaves it reached."""
    out = []
    if len(queries) and len(vectors):
        q, x = matrix(queries["vector"]), matrix(vectors["vector"])
        leaves = np.stack(vectors["leaves"].to_numpy())
        reached = np.unpackbits(np.frombuffer(b"".join(queries["reached"]), np.uint8).reshape(len(q), -1), axis=1) > 0
        scores = np.full((len(q), len(x)), -np.inf)
        for tree in leaves.T:
            order = np.argsort(tree, kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(tree[order])) + 1):
                who = np.flatnonzero(reached[:, tree[members[0]]])
                scores[np.ix_(who, members)] = q[who] @ x[members].T
        keys, ids = vectors["key"].to_numpy(), queries["key"].to_numpy()
        scores[ids[:, None] == keys] = -np.inf
        for i, row in enumerate(scores):
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            # Products of whole blocks may differ in the last bits, which would part ties.
            near = np.flatnonzero((row >= least - 1e-12 * max(1.0, abs(least))) & (row > -np.inf)
                                  if np.isfinite(least) else row > -np.inf)
            exact = np.einsum("ij,j->i", x[near], q[i])
            best = np.lexsort((keys[near], -exact))[:k]
            out.append(pd.DataFrame({"query_id": ids[i], "key": keys[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "key": [], "score": []})
