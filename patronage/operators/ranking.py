"""Global ranks without moving every row into one task.

``row_number`` over an unpartitioned window sorts the whole table in a single
task.  Instead the rows are range-partitioned on the full sort key, sorted
within each range, and numbered locally; a small per-range count (one row per
range) gives each range its offset.  Range boundaries only balance the work;
they never change the answer, because the sort key is unique (it always ends
with the customer key).  A single hot value is split across ranges by the key.
"""

from __future__ import annotations

import os.path
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import durable

_PID = "__range_id"
_MID = "__local_id"


def _ranged(df: DataFrame, order_by: Sequence[Column], num_ranges: int | None) -> DataFrame:
    """Rows in sorted ranges, with the range's id and an id that ascends within it.

    Without ``num_ranges`` adaptive execution merges neighbouring ranges of small tables.
    """
    ranges = (num_ranges,) if num_ranges else ()
    return durable(
        df.repartitionByRange(*ranges, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    num_ranges: int | None = None,
) -> tuple[DataFrame, int]:
    """Add ``name`` = position 1..n of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.  Returns the numbered rows and ``n``.
    """
    spark = df.sparkSession
    ranged = _ranged(df, order_by, num_ranges)
    counts = ranged.groupBy(_PID).count().collect()  # one row per range
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[_PID]):
        offsets.append((row[_PID], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, __offset long")
    # The offset table has one row per range.
    numbered = ranged.join(F.broadcast(offset_df), _PID).withColumn(
        name,
        F.col("__offset")
        + (F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33))
        + F.lit(1),
    )
    return numbered.drop(_PID, _MID, "__offset"), running


def rank_first(
    df: DataFrame,
    value: str,
    key: str,
    name: str = "rank",
    ascending: bool = True,
    num_ranges: int | None = None,
    total_name: str | None = None,
) -> DataFrame:
    """Unique rank 1..n by ``value`` then ``key``; rows with null ``value`` get a null rank.

    Equal values are ranked by ``key`` ascending, like a stable sort on a table
    ordered by key.  ``total_name``, if given, holds ``n`` on every row.
    """
    v = F.col(value).asc() if ascending else F.col(value).desc()
    present = df.where(F.col(value).isNotNull())
    missing = df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("long"))
    ranked, n = global_row_number(present, [v, F.col(key).asc()], name, num_ranges)
    out = ranked.unionByName(missing)
    if total_name:
        out = out.withColumn(total_name, F.lit(n).cast("long"))
    return out


def rank_within_groups(
    df: DataFrame,
    group: str,
    value: str,
    key: str,
    name: str = "rank",
    num_ranges: int | None = None,
) -> DataFrame:
    """Rank 1..n_g by (``value``, ``key``) within each ``group``; null values get null.

    Rows are sorted in ranges of (group, value, key), and each range counts its rows per
    group.  A row's rank is its place in its range plus the group's rows in earlier
    ranges.  Rows meet these counts by range and group, so a group that holds most rows
    stays split over many tasks.  Adds ``<name>_n``, the group's non-null count.
    """
    present = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    ranged = _ranged(present, [F.col(group).asc(), F.col(value).asc(), F.col(key).asc()], num_ranges)
    parts = ranged.groupBy(_PID, group).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    # At most one row per range and one per group.
    of_group = Window.partitionBy(group)
    offsets = parts.select(
        _PID,
        group,
        (F.sum("__n").over(of_group.orderBy(_PID)) - F.col("__n") - F.col("__first") + 1).alias("__shift"),
        F.sum("__n").over(of_group).alias(f"{name}_n"),
    )
    ranked = ranged.join(offsets, [_PID, group]).withColumn(name, F.col(_MID) + F.col("__shift"))
    ranked = ranked.drop(_PID, _MID, "__shift")
    missing = (
        df.where(F.col(value).isNull() | F.col(group).isNull())
        .withColumn(name, F.lit(None).cast("long"))
        .withColumn(f"{name}_n", F.lit(None).cast("long"))
    )
    return ranked.unionByName(missing)


def rows_at_places(df: DataFrame, group: str, parts: Sequence[Column], places: Callable[[Column], Column]) -> DataFrame:
    """The sort keys found at given places of each group's ascending order.

    ``parts`` order the rows one after the other; a first part with few distinct values
    keeps the work small.  Rows are only counted per value of a part, and then only those
    that agree with a wanted place in the parts before, so they are neither sorted nor
    shuffled.  ``places`` gives an array of places, counted from 0, for a group's size.

    Returns ``group``, ``size``, ``place`` and the parts as ``part_0``, ``part_1``...
    """
    names = [f"part_{i}" for i in range(len(parts))]
    # A null part inside a struct is the least value and equals itself.
    rows = df.select(group, *[F.struct(p.alias("v")).alias(n) for n, p in zip(names, parts)])
    found = None
    for i, name in enumerate(names):
        known = [group, *names[:i]]
        # A row per group and place at most.
        near = rows if found is None else rows.join(F.broadcast(found.select(*known).distinct()), known, "left_semi")
        counts = near.groupBy(*known, name).agg(F.count("*").alias("__n"))
        together = Window.partitionBy(*known)
        counts = counts.withColumn("__before", F.sum("__n").over(together.orderBy(name)) - F.col("__n"))
        if found is None:
            counts = counts.withColumn("size", F.sum("__n").over(together))
            counts = counts.withColumn("place", F.explode(F.array_distinct(places(F.col("size"))))).withColumn("__at", F.col("place"))
        else:
            counts = counts.join(F.broadcast(found), known)
        here = counts.where("__at >= __before AND __at < __before + __n")
        found = durable(here.select(*known, name, "size", "place", (F.col("__at") - F.col("__before")).alias("__at")))
    return found.select(group, "size", "place", *[F.col(f"{n}.v").alias(n) for n in names])


def key_parts(df: DataFrame, key: str) -> list[Column]:
    """A key as parts for :func:`rows_at_places`: text is split after the first characters that differ."""
    if df.schema[key].dataType.typeName() != "string":
        return [F.col(key)]
    ends = df.agg(F.min(key), F.max(key)).first()
    alike = len(os.path.commonprefix([end or "" for end in ends]))
    return [F.substring(key, 1, alike + 3), F.col(key)]


def rank_bin(rank: Column, n: Column, k: int) -> Column:
    """Near-equal-size bin 1..k of rank ``i`` among ``n``: ``max(1, ceil(k(i-1)/(n-1)))``.

    One bin (1) when ``n`` is 1; null rank gives null.  Integer arithmetic only.
    """
    i = rank.cast("long")
    nn = n.cast("long")
    ceil_div = F.floor((F.lit(k) * (i - 1) + nn - 2) / (nn - 1)).cast("int")
    return (
        F.when(i.isNull(), F.lit(None).cast("int"))
        .when(nn <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1), ceil_div))
    )
