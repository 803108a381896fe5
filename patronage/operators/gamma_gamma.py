"""Gamma-Gamma spend model: likelihood and expected average order value.

``x`` is the number of orders and ``m`` the mean order value; parameters
``p, q, v``.  Formulas follow Fader and Hardie (2013).  When ``q <= 1`` the
population mean order value does not exist; fits flag it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.special import lgamma_sql, num


class GammaGammaParams(NamedTuple):
    p: float
    q: float
    v: float


def log_likelihood(x: str, m: str, p, q, v) -> Column:
    """Per-customer Gamma-Gamma log-likelihood; ``x, m`` are column names."""
    x, m = f"({x})", f"({m})"
    p, q, v = (num(z) for z in (p, q, v))
    px = f"({p} * {x})"
    return F.expr(
        f"{lgamma_sql(f'{px} + {q}')} - {lgamma_sql(px)} - {lgamma_sql(q)} + {q} * ln({v})"
        f" + ({px} - 1D) * ln({m}) + {px} * ln({x}) - ({px} + {q}) * ln({x} * {m} + {v})"
    )


def expected_order_value(x: str, m: str, p, q, v) -> Column:
    """Expected average order value ``p (v + x m) / (p x + q - 1)``; null if ``m`` is null."""
    p, q, v = (num(z) for z in (p, q, v))
    return F.expr(f"{p} * ({v} + `{x}` * `{m}`) / ({p} * `{x}` + {q} - 1D)")
