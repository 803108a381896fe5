"""Distribution tables: the data behind histograms and box plots.

One statistics aggregate fixes the bin layout; one grouped count fills the
bins; the bin list is joined on so empty bins appear with ``n = 0``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.stats import exact_quantiles


def _bins_table(df: DataFrame, column: str, k: int, lo: float, hi: float) -> DataFrame:
    spark = df.sparkSession
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / k
    edges = [(i + 1, lo + i * width, lo + (i + 1) * width) for i in range(k)]
    edges[-1] = (k, edges[-1][1], hi)
    bins = spark.createDataFrame(edges, "bin int, lower double, upper double")
    v = F.col(column).cast("double")
    # Equal-width bins closed on the left; the maximum falls in the last bin.
    index = F.least(
        F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(k)
    )
    counts = (
        df.where(v.isNotNull())
        .groupBy(index.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        bins.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
        .orderBy("bin")
    )


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, n long")


def histogram_fixed(df: DataFrame, column: str, k: int = 10, span: tuple | None = None) -> DataFrame:
    """``k`` equal-width bins over ``[min, max]`` of the non-null values.

    ``span`` is that minimum and maximum, if they are already known.
    """
    v = F.col(column).cast("double")
    lo, hi = span or df.agg(F.min(v), F.max(v)).first()
    return _empty(df) if lo is None else _bins_table(df, column, k, lo, hi)


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bin count from the larger of the Freedman-Diaconis and Sturges-capped rules.

    Width ``min(max(2 IQR n^(-1/3), range / (2 sqrt n)), range / (log2 n + 1))``,
    count ``ceil(range / width)``, at least one.
    """
    rng = hi - lo
    if rng == 0 or n == 0:
        return 1
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(max(fd, rng / (2.0 * math.sqrt(n))), rng / (math.log2(n) + 1.0))
    return max(1, math.ceil(rng / width))


def histogram_auto(df: DataFrame, column: str) -> DataFrame:
    """Equal-width histogram whose bin count is chosen from the data."""
    v = F.col(column).cast("double")
    stats = df.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if not stats["n"]:
        return _empty(df)
    q1, q3 = exact_quantiles(df, [column], [0.25, 0.75])[column]
    k = auto_bin_count(stats["n"], stats["lo"], stats["hi"], q1, q3)
    return _bins_table(df, column, k, stats["lo"], stats["hi"])


def box_summary(df: DataFrame, column: str, whisker: float = 1.5, quartiles: Sequence | None = None) -> DataFrame:
    """Quartiles, whiskers (most extreme values within ``whisker`` IQR) and outlier counts.

    The quartiles (three numbers) come from :func:`exact_quantiles`, unless they are
    already known; one aggregate then applies them as literals.
    """
    v = F.col(column).cast("double")
    q = quartiles or exact_quantiles(df, [column], [0.25, 0.5, 0.75])[column]
    if q[0] is None:
        return df.sparkSession.createDataFrame(
            [(0, None, None, None, None, None, None, 0, 0)],
            "n long, q1 double, median double, q3 double, iqr double, whisker_low double, "
            "whisker_high double, n_low_outliers long, n_high_outliers long",
        )
    q1, median, q3 = q
    iqr = q3 - q1
    lo, hi = q1 - whisker * iqr, q3 + whisker * iqr
    return df.where(v.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(q1).alias("q1"),
        F.lit(median).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"),
        F.min(F.when(v >= F.lit(lo), v)).alias("whisker_low"),
        F.max(F.when(v <= F.lit(hi), v)).alias("whisker_high"),
        F.count_if(v < F.lit(lo)).cast("long").alias("n_low_outliers"),
        F.count_if(v > F.lit(hi)).cast("long").alias("n_high_outliers"),
    )
