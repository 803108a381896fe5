"""Lifetime model inputs per customer, in weeks.

From the capped channel totals: ``frequency`` (total orders),
``recency_cltv_weekly`` (first to latest order), ``T_weekly`` (first order to
the analysis date) and ``monetary_cltv_avg`` (spend per order).  Only repeat
buyers (``frequency > 1``) are kept.  ``frequency`` counts all orders, not
repeat orders; ``repeat_only=True`` subtracts the first order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import config as C
from patronage.functions.dates import elapsed_weeks
from patronage.operators.outliers import cap_outliers
from patronage.operators.rfm import _as_of_column

FEATURE_COLUMNS = ["customer_id", "recency_cltv_weekly", "T_weekly", "frequency", "monetary_cltv_avg"]


def lifetime_features_from_totals(
    df: DataFrame,
    as_of=None,
    key: str = C.KEY,
    first_date: str = C.FIRST_DATE,
    last_date: str = C.LAST_DATE,
    orders=(C.ORDERS_ONLINE, C.ORDERS_OFFLINE),
    values=(C.VALUE_OFFLINE, C.VALUE_ONLINE),
    repeat_only: bool = False,
    keep=(),
) -> DataFrame:
    """Weekly lifetime features of repeat buyers from per-channel totals (no capping)."""
    as_of_col = _as_of_column(df, as_of, last_date)
    frequency = (F.col(orders[0]) + F.col(orders[1])).cast("double")
    total = (F.col(values[0]) + F.col(values[1])).cast("double")
    out = df.select(
        F.col(key).alias("customer_id"),
        elapsed_weeks(F.col(last_date), F.col(first_date)).alias("recency_cltv_weekly"),
        elapsed_weeks(as_of_col, F.col(first_date)).alias("T_weekly"),
        frequency.alias("frequency"),
        F.try_divide(total, frequency).alias("monetary_cltv_avg"),
        *keep,
    ).where(F.col("frequency") > 1)
    if repeat_only:
        out = out.withColumn("frequency", F.col("frequency") - 1)
    return out


def lifetime_features(
    df: DataFrame,
    as_of=None,
    low: float = 0.01,
    high: float = 0.99,
    repeat_only: bool = False,
    keep=(),
) -> DataFrame:
    """Cap the four channel columns at their percentile fences, then build the features.

    The analysis date defaults to the latest order of the uncapped input plus two days.
    """
    as_of_col = _as_of_column(df, as_of, C.LAST_DATE)
    capped = cap_outliers(df, C.CHANNEL_COLUMNS, low, high)
    return lifetime_features_from_totals(capped, as_of=as_of_col, repeat_only=repeat_only, keep=keep)
