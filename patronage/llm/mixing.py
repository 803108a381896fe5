"""Mixing text sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed pseudo-random order.  A
document's virtual finish time is the number of words its source has served up
to and including it, divided by the source's target, so all sources reach their
targets at time 1, when the total budget is used up.  Sorting by finish time
interleaves the sources evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.common import side, stored, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# A source's documents are dealt to so many slots; each slot is ordered by itself.
SLOTS = 1024


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's target in words.

    ``sources`` has a row per source: ``source`` and ``source_size`` (its words).
    In code point order, null last, the sources weigh ``weights``, repeating, and
    share the words of all sources.  A target stops at ``repeats`` times the
    source's size; the excess is shared again by weight.
    """
    order = W.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")
    )
    limit = F.col("source_size") * float(repeats)
    by_need = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = W.partitionBy()
    known = (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("before", F.coalesce(F.sum("limit").over(by_need.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights_left", F.sum("weight").over(by_need.rowsBetween(W.currentRow, W.unboundedFollowing)))
        .withColumn("total", F.sum("source_size").over(everything))
        # Sources fill up in order of limit / weight; the ones that would pass their limit stop there.
        .withColumn("full", F.col("limit") * F.col("weights_left") <= (F.col("total") - F.col("before")) * F.col("weight"))
    )
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    share = F.col("weight") * rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return known.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(share).alias("target"))


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    repeats: int = MAX_REPEATS,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
    carry: bool = False,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``key``, ``size`` (its words), ``source_size``
    and ``target`` (its source's words and target), ``taken`` (the words the mix
    takes, repeats counted), ``copies`` (times the document is taken) and
    ``finish`` (virtual finish time of its first copy).  With ``carry`` the whole
    input row comes along as ``row``.

    Documents are taken whole.  The one that is being served when its source
    reaches the target is taken if at least half of it fits, so a source misses its
    target by at most half a document.  Null and empty texts have size 0 and are
    taken once or not at all.  Rows that repeat a key are separate documents; ties
    in the order are between rows equal in key and size.  A null source is a source
    of its own.  An empty table gives an empty result.
    """
    place = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    rows = docs.select(
        F.col(key).alias("key"),
        # A null source needs a value to be grouped and joined by.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("queue"),
        word_count(F.col(text)).alias("size"),
        place.alias("place"),
        F.pmod(place, F.lit(SLOTS)).alias("slot"),
        *([F.struct("*").alias("row")] if carry else []),
    )
    slots = stored(rows.groupBy("queue", "slot").agg(F.sum("size").alias("words")), "mix-slots")
    sources = slots.groupBy("queue").agg(F.sum("words").alias("source_size"))
    named = sources.withColumn("source", F.when(F.col("queue") != "", F.substring("queue", 2, 1 << 30)))
    targets = source_targets(named.select("source", "source_size"), weights, repeats).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"), "source_size", "target"
    )
    # A slot starts where the slots before it end; all rows of a source carry its target,
    # so that documents are joined by slot and no task gets a whole source.
    earlier = W.partitionBy("queue").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    starts = stored(
        slots.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").join(targets, "queue"),
        "mix-starts",
    )
    in_slot = W.partitionBy("queue", "slot").orderBy("place", "key", "size").rowsBetween(W.unboundedPreceding, 0)
    served = (
        rows.withColumn("served", F.sum("size").over(in_slot))
        .join(side(starts, 80), ["queue", "slot"])
        .withColumn("served", F.col("served") + F.col("start"))
    )
    copies = sum((_fits(i).cast("int") for i in range(repeats)), F.lit(0))
    return served.withColumn(
        "copies", F.when(F.col("size") > 0, copies).otherwise(_fits(0).cast("int"))
    ).select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies",
        F.try_divide(F.col("served"), F.col("target")).alias("finish"),
        *(["row"] if carry else []),
    )


def _fits(copy: int) -> Column:
    """Whether at least half of this copy is served within the target."""
    return copy * F.col("source_size") + F.col("served") - F.col("size") / 2 <= F.col("target")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: rows of ``docs`` in order of virtual finish time, repeated as planned.

    Rows, columns and odd values are treated as by :func:`mix_plan`.
    """
    plan = mix_plan(docs, weights, repeats, carry=True).where("copies > 0")
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    served = plan.select("row", "finish", "source_size", "target", copy.alias("copy"))
    finish = F.col("finish") + F.try_divide(F.col("copy") * F.col("source_size"), F.col("target"))
    return served.orderBy(finish, "row.doc_id").select("row.*")
