"""Percentile fences and outlier capping.

With ``lo`` and ``hi`` the 1st and 99th percentiles of a column, the fences
are ``lo - 1.5 (hi - lo)`` and ``hi + 1.5 (hi - lo)``.  A value strictly
beyond a fence (compared with the unrounded fence) is replaced by the fence
rounded half to even.  Fences of all columns come from one aggregate; capping
is a narrow projection with the fences as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import config as C
from patronage.functions.stats import exact_quantiles


def fences(
    df: DataFrame,
    columns: Sequence[str] = C.CHANNEL_COLUMNS,
    low: float = 0.01,
    high: float = 0.99,
    factor: float = 1.5,
) -> dict[str, tuple[float | None, float | None, float | None, float | None]]:
    """``{column: (p_low, p_high, low_fence, up_fence)}`` from one aggregate."""
    qs = exact_quantiles(df, columns, [low, high])
    out = {}
    for c in columns:
        p_lo, p_hi = qs[c]
        if p_lo is None:
            out[c] = (None, None, None, None)
            continue
        spread = p_hi - p_lo
        out[c] = (p_lo, p_hi, p_lo - factor * spread, p_hi + factor * spread)
    return out


def outlier_fences(
    df: DataFrame,
    columns: Sequence[str] = C.CHANNEL_COLUMNS,
    low: float = 0.01,
    high: float = 0.99,
    factor: float = 1.5,
) -> DataFrame:
    """One row per column: percentiles, fences and counts of values beyond each fence."""
    f = fences(df, columns, low, high, factor)
    counts = df.agg(
        *[
            F.count_if(F.col(c) < F.lit(f[c][2])).alias(f"lo{i}")
            for i, c in enumerate(columns)
        ],
        *[
            F.count_if(F.col(c) > F.lit(f[c][3])).alias(f"hi{i}")
            for i, c in enumerate(columns)
        ],
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(f[c][0]).cast("double").alias("p01"),
                        F.lit(f[c][1]).cast("double").alias("p99"),
                        F.lit(f[c][2]).cast("double").alias("low_fence"),
                        F.lit(f[c][3]).cast("double").alias("up_fence"),
                        F.col(f"lo{i}").cast("long").alias("n_low"),
                        F.col(f"hi{i}").cast("long").alias("n_high"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def cap_outliers(
    df: DataFrame,
    columns: Sequence[str] = C.CHANNEL_COLUMNS,
    low: float = 0.01,
    high: float = 0.99,
    factor: float = 1.5,
) -> DataFrame:
    """Replace values beyond the fences with the fences rounded half to even.

    Each column is capped with its own fences; nulls and the row count are kept.
    """
    f = fences(df, columns, low, high, factor)
    capped = {}
    for c in columns:
        _, _, lo, hi = f[c]
        if lo is None:
            continue
        v = F.col(c)
        capped[c] = (
            F.when(v < F.lit(lo), F.bround(F.lit(lo), 0))
            .when(v > F.lit(hi), F.bround(F.lit(hi), 0))
            .otherwise(v)
        )
    return df.withColumns(capped) if capped else df
