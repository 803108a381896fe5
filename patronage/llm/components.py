"""Connected components of a link table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` holds pairs of long ids, in any direction and possibly repeated;
    pairs with a null and pairs of an id with itself are ignored.  Returns one
    row per id that has a link: ``id``, ``component`` (the smallest id that can
    be reached, itself included).

    Each round hangs every id's larger neighbours, then its smaller ones, under
    the smallest neighbour, which halves long chains; it ends when the pairs no
    longer change.  Pairs never outnumber the links, and sums and minima are
    combined within tasks, so an id with very many links is no bottleneck.
    """
    pairs = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "links",
    )
    before = _state(pairs)
    while before[0]:
        both = pairs.union(pairs.select("v", "u"))
        pairs = _hang(both, F.col("v") > F.col("u"))
        pairs = stored(_hang(pairs, F.lit(True)), "links")
        after = _state(pairs)
        if after == before:
            break
        before = after
    top = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(top)


def _hang(pairs: DataFrame, moved) -> DataFrame:
    """Link the chosen neighbours of every ``u``, and ``u`` itself, to its smallest neighbour."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    hung = pairs.where(moved).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return hung.union(own).where("u != v").distinct()


def _state(pairs: DataFrame) -> tuple:
    row = pairs.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)
