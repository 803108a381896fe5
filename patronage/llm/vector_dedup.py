"""Near-duplicate vectors by 8-bit tile products with error bounds.

Vectors are scaled to length 1 and rounded to 8-bit integers.  The vectors of a label
are dealt into tiles, and every pair of tiles is multiplied in integers.  The length of
a vector's rounding error bounds how far such a product can be from the true cosine;
only pairs that may reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import side, stored
from patronage.llm.components import connected_components
from patronage.llm.vectors import matrix, usable

# Vectors per tile; a task holds two tiles and their product.
TILE = 1536


def near_vectors(
    table: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key that can be reached over links, itself included) and
    ``kept`` (whether the row's key is its component's).

    Rows with a null label or key, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing; so do vectors of different lengths.  Equal
    vectors are compared as one and count as linked with each other.  An empty table
    gives an empty result.
    """
    rows = table.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    group = ["label", "vector"]
    equal = stored(
        usable(rows.where("key is not null and label is not null")).groupBy(*group).agg(
            F.min("key").alias("first"), F.count("*").alias("rows")
        ),
        "equal-vectors",
    )
    # Tiles per group of comparable vectors, so that a large label has many.
    groups = equal.groupBy("label", F.size("vector").alias("width")).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = (
        equal.withColumn("width", F.size("vector"))
        .join(side(stored(groups, "vector-groups"), 40), ["label", "width"])
        .withColumn("tile", F.pmod(F.xxhash64("first"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("label", "width", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"),
                "first", "rows", "vector")
    )
    link = functools.partial(link_tiles, threshold=threshold)
    links = stored(
        dealt.groupBy("label", "width", "i", "j").applyInPandas(link, "first long, links long, tied long"), "vector-links"
    )
    counts = links.groupBy("first").agg(F.sum("links").alias("links"))
    tops = connected_components(links.select(F.col("first").alias("a"), F.col("tied").alias("b")))
    linked = stored(
        equal.join(counts, "first", "left")
        .join(tops, F.col("first") == F.col("id"), "left")
        .select(*group, (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "first").alias("component_id"))
        .where("n_links > 0"),
        "linked-vectors",
    )
    found = usable(rows.where("label is not null and key is not null")).join(linked, group).select(
        "key", "n_links", "component_id"
    )
    found = stored(found.distinct(), "linked-keys")
    component = F.coalesce("component_id", "key")
    return rows.select("key").join(side(found, 32), "key", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"),
    )


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row, and the length of each row's rounding error."""
    scale = np.abs(x).max(1) / 127
    q = np.rint(x / scale[:, None])
    # Integers of up to 8 bits are exact in single precision, and so are their sums of products.
    return q.astype(np.float32), scale, np.linalg.norm(x - q * scale[:, None], axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors with a product of at least ``threshold``, in double precision."""
    (p, s, e), (q, t, f) = quantise(x), quantise(y)
    found = []
    width = x.shape[1]
    for i in range(0, len(x), 256):
        part = slice(i, i + 256)
        # Sums beyond 2**24 would be rounded in single precision.
        product = p[part] @ q.T if width <= 1040 else p[part].astype(np.float64) @ q.T
        near = product * s[part, None] * t
        bound = e[part, None] * (1 + f) + (1 + e[part, None]) * f
        a, b = np.nonzero(near + bound >= threshold - 1e-9)
        for k in range(0, len(a), 1 << 16):
            u, v = a[k : k + (1 << 16)] + i, b[k : k + (1 << 16)]
            sure = np.einsum("ij,ij->i", x[u], y[v]) >= threshold
            found.append((u[sure], v[sure]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def link_tiles(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a pair of tiles: per vector the rows it links with, and one vector it is tied to.

    The ties connect exactly the vectors that links connect, so they stand for all pairs.
    """
    rows = rows.sort_values("first", ignore_index=True)
    x = matrix(rows["vector"])
    x /= np.linalg.norm(x, axis=1)[:, None]
    first_tile = (rows["tile"] == rows["i"]).to_numpy()
    left = np.flatnonzero(first_tile)
    right = left if rows["i"][0] == rows["j"][0] else np.flatnonzero(~first_tile)
    a, b = close_pairs(x[left], x[right], threshold)
    a, b = left[a], right[b]
    if left is right:
        a, b = a[a < b], b[a < b]
    copies = rows["rows"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    top = np.arange(len(rows))
    while True:
        least = np.minimum(top[a], top[b])
        lower = top.copy()
        np.minimum.at(lower, top[a], least)
        np.minimum.at(lower, top[b], least)
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        lower = lower[lower]
        if (lower == top).all():
            break
        top = lower
    keys = rows["first"].to_numpy()
    out = pd.DataFrame({"first": keys, "links": links.astype(np.int64), "tied": keys[top]})
    return out[out["links"] > 0]
