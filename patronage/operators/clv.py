"""Discounted customer lifetime value and value tiers.

``clv = sum over months i = 1..n of M [E(i f) - E((i-1) f)] / (1 + d)^i``
with ``M`` the expected order value, ``E`` the BG/NBD expected purchases,
``f`` weeks per month (4.345) and ``d`` the monthly discount rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators import bgnbd, gamma_gamma
from patronage.operators.binning import bin_by_edges, bin_label, check_edges, quantile_edges

WEEKS_PER_MONTH = 4.345
TIER_LABELS = ["D", "C", "B", "A"]


def add_lifetime_value(
    features: DataFrame, bg, gg, months: int = 6, discount_rate: float = 0.01,
    name: str = "clv", weeks_per_month: float = WEEKS_PER_MONTH,
    x: str = "frequency", t: str = "recency_cltv_weekly", T: str = "T_weekly",
    m: str = "monetary_cltv_avg",
) -> DataFrame:
    """Add the discounted lifetime value over ``months`` months."""
    horizons = {f"__e{i}": i * weeks_per_month for i in range(1, months + 1)}
    with_e = bgnbd.with_expected_purchases(features, horizons, bg, x, t, T)
    value = gamma_gamma.expected_order_value(x, m, *gg)
    total = F.lit(0.0)
    for i in range(1, months + 1):
        previous = F.col(f"__e{i - 1}") if i > 1 else F.lit(0.0)
        total = total + (F.col(f"__e{i}") - previous) / F.lit((1.0 + discount_rate) ** i)
    return with_e.withColumn(name, value * total).drop(*horizons)


def value_tiers(df: DataFrame, column: str = "clv", name: str = "segment", labels=TIER_LABELS) -> DataFrame:
    """Quartile tiers by edges (D lowest, A highest); equal values share a tier."""
    k = len(labels)
    edges = quantile_edges(df, [column], k)[column]
    check_edges(column, edges)
    b = bin_by_edges(F.col(column), edges)
    return df.withColumn(name, bin_label(b, labels))
