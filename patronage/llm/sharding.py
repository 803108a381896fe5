"""Dealing rows to shards by jump consistent hashing.

Each key jumps along the shard numbers 0, 1, 2, ... in steps that its hash decides; the
last number it touches below the shard count is its shard.  Adding a shard only moves the
keys that land exactly on the new number, and no table of shards is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Keys rarely jump this often, even among a million shards; those that do go on separately.
JUMPS = 64
# A task numbers the slots of about so many rows.
TASK_ROWS = 200_000


def jump_hash(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards`` and among one more: a struct of ``shard`` and ``grown_shard``.

    A null key has a shard like any other key.  Keys of different types with the same
    text form share a shard.
    """

    def jump(at, _):
        seed = F.xxhash64(at["seed"])
        # A random number above 0 and up to 1 decides how far the key jumps.
        part = (F.shiftrightunsigned(seed, 33) + 1) / F.lit(float(1 << 31))
        landed = F.struct(seed.alias("seed"), at["next"].alias("shard"), F.floor((at["next"] + 1) / part).alias("next"))
        return F.when(at["next"] < shards, landed).otherwise(at)

    start = F.struct(
        F.xxhash64(key.cast("string")).alias("seed"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next")
    )

    def finish(at):
        grown = F.when(at["next"] == shards, F.lit(shards)).otherwise(at["shard"])
        return F.struct(at["shard"].cast("int").alias("shard"), grown.cast("int").alias("grown_shard"))

    def go_on(at):
        return F.when(at["next"] < shards, F.aggregate(F.sequence(F.lit(JUMPS + 1), F.lit(shards)), at, jump)).otherwise(at)

    steps = F.sequence(F.lit(1), F.lit(min(JUMPS, shards)))
    return F.aggregate(steps, start, jump, lambda at: finish(go_on(at) if shards > JUMPS else at))


def shard_rows(rows: DataFrame, shards: int, key: str = "doc_id", task_rows: int = TASK_ROWS) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` there (from 0, without gaps) and its ``grown_shard``.

    ``shard`` depends on the key and the shard count alone; ``grown_shard`` is the shard if
    there were one more.  Columns of these names are replaced, all others are kept.  Rows
    that repeat a key share a shard and have slots of their own; a null key is a key like
    any other; an empty table gives an empty result.
    """
    # Each shard is numbered in as many parts as its share of the rows needs.
    parts = rows.count() // (shards * task_rows) + 1
    kept = rows.drop("shard", "slot", "grown_shard")
    placed = kept.select(
        F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("row"),
        jump_hash(F.col(key), shards).alias("place"),
        F.pmod(F.xxhash64(F.lit("part"), F.col(key).cast("string")), F.lit(parts)).alias("part"),
    ).select("row", "part", "place.*")
    earlier = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    within = W.partitionBy("shard", "part").orderBy(f"row.{key}", F.xxhash64("row"))
    return (
        placed.join(starts, ["shard", "part"])
        .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
        .select("row.*", "shard", "slot", "grown_shard")
    )


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write rows to a new folder with one folder of Parquet files per shard."""
    shard_rows(rows, shards, key).drop("grown_shard").write.partitionBy("shard").parquet(path)
