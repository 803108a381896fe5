"""Exact quantiles that stay bounded in memory at any table size.

A quantile at probability ``p`` of ``n`` non-null values is the linear
interpolation at zero-based position ``(n-1)p`` of the sorted values (the
median of 1, 2, 3, 4 is 2.5).

Spark's ``percentile`` aggregate computes exactly this but keeps every
distinct value of a group in one buffer, merged in one task for a global
quantile.  :func:`exact_quantiles` selects the needed values digit by digit
instead: the bits of a double, read as a whole number, sort like the doubles.
A pass counts values per next 20 or so bits and keeps, for every needed position, the
one group that holds it.  Three passes fix all 64 bits, whatever the data; a
group of equal values ends the search earlier.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Each pass fixes the bits down to this one.
PASSES = (42, 20, 0)


def quantile_column(col: str | Column, probs: Sequence[float]) -> Column:
    """Aggregate expression: array of exact quantiles of ``col`` at ``probs`` (``percentile``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def interpolate(lo_value: float, hi_value: float, fraction: float) -> float:
    if fraction == 0.0 or lo_value == hi_value:
        return lo_value
    return lo_value + fraction * (hi_value - lo_value)


def order_bits(values: np.ndarray) -> np.ndarray:
    """Whole numbers that sort like the doubles (and, given as doubles' bits, the bits again)."""
    bits = (values + 0.0).view(np.int64) if values.dtype == np.float64 else values
    return np.where(bits < 0, bits ^ np.int64((1 << 63) - 1), bits)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns; ``{column: [q(p) for p in probs]}``.

    A column without non-null values gives ``None`` at every probability; NaN
    counts as the largest value.  Only one row per column and probability
    reaches the driver in each pass.
    """
    columns = list(columns)

    @F.pandas_udf("long")
    def bits(values: pd.Series) -> pd.Series:
        return pd.Series(order_bits(values.to_numpy(np.float64)))

    each = F.array(*(F.struct(F.lit(i).alias("col"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)))
    values = df.select(F.inline(each)).where("v is not null").select("col", bits("v").alias("bits"))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes, found = _select(values, probs)
    finally:
        values.unpersist()
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        places = [(sizes[i] - 1) * p for p in probs] if i in sizes else []
        out[c] = [
            interpolate(found[i, math.floor(at)], found[i, math.ceil(at)], at - math.floor(at)) for at in places
        ] or [None] * len(probs)
    return out


def _select(values: DataFrame, probs: Sequence[float]) -> tuple[dict, dict]:
    """Each column's number of values, and the values at the positions around ``(n-1)p``."""
    sizes: dict[int, int] = {}
    found: dict[tuple[int, int], float] = {}
    open_: list[tuple[int, int, int, int]] = []  # column, digits so far, position among them, position in the column
    above = 0
    for shift in PASSES:
        digits = F.shiftright("bits", shift).alias("digits")
        if sizes:
            wanted = values.sparkSession.createDataFrame(open_, "col int, known long, at long, place long")
            groups = F.broadcast(wanted.select("col", "known").distinct())  # a row per column and probability at most
            rows = values.withColumn("known", F.shiftright("bits", above)).join(groups, ["col", "known"])
        else:
            rows = values.withColumn("known", F.lit(0).cast("long"))
        counts = rows.groupBy("col", "known", digits).agg(F.count("*").alias("n"), F.min("bits").alias("lo"), F.max("bits").alias("hi"))
        group = W.partitionBy("col", "known")
        counts = counts.withColumn("before", F.sum("n").over(group.orderBy("digits")) - F.col("n"))
        if sizes:
            counts = counts.join(F.broadcast(wanted), ["col", "known"])
        else:
            counts = counts.withColumn("size", F.sum("n").over(group))
            around = [end((F.col("size") - 1) * F.lit(float(p))).cast("long") for p in probs for end in (F.floor, F.ceil)]
            counts = counts.withColumn("at", F.explode(F.array_distinct(F.array(*around)))).withColumn("place", F.col("at"))
        hits = counts.where("at >= before and at < before + n").collect()
        if not sizes:
            sizes = {r["col"]: r["size"] for r in hits}
        open_ = []
        for r in hits:
            if r["lo"] == r["hi"]:
                found[r["col"], r["place"]] = float(order_bits(np.array([r["lo"]])).view(np.float64)[0])
            else:
                open_.append((r["col"], r["digits"], r["at"] - r["before"], r["place"]))
        above = shift
        if not open_:
            break
    return sizes, found
