"""BG/NBD purchase model: likelihood, conditional expectations, count probabilities.

Notation: ``x`` repeat-purchase count (here the frequency column), ``t``
weeks from first to latest purchase, ``T`` customer age in weeks; parameters
``r, alpha`` (purchase rate) and ``a, b`` (drop-out).  Parameters may be
floats (one model) or columns (one model per group, joined from a small
parameter table).  Formulas follow Fader, Hardie and Lee (2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.special import hyp2f1_slope, lgamma_sql, num


class BgNbdParams(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


# Parameters used when none are fitted: the published fit of the retailer's data.
DEFAULT_PARAMS = BgNbdParams(0.66, 0.91, 2.13, 6.90)


def log_likelihood(x: str, t: str, T: str, r, alpha, a, b) -> Column:
    """Per-customer BG/NBD log-likelihood, with a log-sum-exp for the last term.

    ``x, t, T`` are column names; parameters are floats or column names.
    """
    x, t, T = f"({x})", f"({t})", f"({T})"
    r, alpha, a, b = (num(v) for v in (r, alpha, a, b))
    head = (
        f"{lgamma_sql(f'{r} + {x}')} + {lgamma_sql(f'{b} + {x}')} - {lgamma_sql(f'{a} + {b} + {x}')}"
        f" - {lgamma_sql(r)} + {lgamma_sql(f'{a} + {b}')} - {lgamma_sql(b)} + {r} * ln({alpha})"
    )
    first = f"(-({r} + {x}) * ln({alpha} + {T}))"
    second = f"(ln({a}) - ln({b} + {x} - 1D) - ({r} + {x}) * ln({alpha} + {t}))"
    top = f"greatest({first}, {second})"
    both = f"({top} + ln(exp({first} - {top}) + exp({second} - {top})))"
    return F.expr(f"({head}) + (CASE WHEN {x} > 0D THEN {both} ELSE {first} END)")


def with_expected_purchases(
    df: DataFrame,
    horizons: dict[str, float],
    params,
    x: str = "frequency",
    t: str = "recency_cltv_weekly",
    T: str = "T_weekly",
    logs: Sequence[str] = (),
) -> DataFrame:
    """Add one column per horizon: expected purchases in the next ``h`` weeks given (x, t, T).

    Uses the Euler transform of the hypergeometric term,
    ``(1-z)^(r+x) 2F1(r+x, b+x; c; z) = (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)``,
    whose series converges fast, with ``c = a+b+x-1`` and ``z = h/(alpha+T+h)``;
    the denominator is computed in logs.  Null when an input is null; 0 for
    ``h <= 0``.  Parameters are floats or column names.  The steps are
    separate projections so every expression stays small.

    ``logs`` names columns for the logarithms of the first horizons' values.  They stay
    finite for accounts with so many purchases that the value itself rounds to 0.
    """
    r, alpha, a, b = (num(v) for v in params)
    xs, ts, Ts = f"`{x}`", f"`{t}`", f"`{T}`"
    silence = f"({r} + {xs}) * (ln({alpha} + {Ts}) - ln({alpha} + {ts}))"
    helpers = {
        "__c": F.expr(f"{a} + {b} + {xs} - 1D"),
        "__d": F.expr(f"1D + CASE WHEN {xs} > 0D THEN {a} / ({b} + {xs} - 1D) * exp({silence}) ELSE 0D END"),
    }
    if logs:
        odds = f"(ln({a} / ({b} + {xs} - 1D)) + {silence})"
        log_d = f"greatest({odds}, 0D) + log1p(exp(-abs({odds})))"
        helpers["__log_d"] = F.expr(f"CASE WHEN {xs} > 0D THEN {log_d} ELSE 0D END")
    for i, h in enumerate(horizons.values()):
        helpers[f"__z{i}"] = F.expr(f"{num(h)} / ({alpha} + {Ts} + {num(h)})")
    big_a, big_b = f"({a} + {b} - 1D - {r})", f"({a} - 1D)"
    out = df.withColumns(helpers)
    series = {
        f"__f{i}": hyp2f1_slope(F.expr(big_a), F.expr(big_b), F.col("__c"), F.col(f"__z{i}"))
        for i in range(len(horizons))
    }
    out = out.withColumns(series)
    values = {}
    for i, (name, h) in enumerate(horizons.items()):
        # (1 - (1-z)^(a-1) 2F1) / (a-1), written so that nothing cancels at or near a = 1.
        log_rest = f"ln(1D - __z{i})"
        power = f"(CASE WHEN {big_b} = 0D THEN {log_rest} ELSE expm1({big_b} * {log_rest}) / {big_b} END)"
        if_active = f"__c * (-{power} - exp({big_b} * {log_rest}) * __f{i})"
        values[name] = F.lit(0.0) if h <= 0 else F.expr(f"{if_active} / __d")
        if i < len(logs):
            values[logs[i]] = F.lit(-math.inf) if h <= 0 else F.expr(f"ln({if_active}) - __log_d")
    out = out.withColumns(values)
    return out.drop(*helpers, *series)


def with_probability_alive(
    df: DataFrame,
    params,
    x: str = "frequency",
    t: str = "recency_cltv_weekly",
    T: str = "T_weekly",
    name: str = "p_alive",
) -> DataFrame:
    """Add ``name``: the probability that a customer with (x, t, T) has not dropped out.

    ``1 / (1 + a / (b + x - 1) * ((alpha + T) / (alpha + t))^(r + x))`` for
    ``x > 0``, with the power taken in logs; 1 for ``x = 0`` (a customer who
    never repeated cannot have dropped out after a repeat); null when an
    input is null.  Parameters are floats or column names.
    """
    r, alpha, a, b = (num(v) for v in params)
    xs, ts, Ts = f"`{x}`", f"`{t}`", f"`{T}`"
    return df.withColumn(
        name,
        F.expr(
            f"1D / (1D + CASE WHEN {xs} IS NULL THEN NULL WHEN {xs} > 0D THEN {a} / ({b} + {xs} - 1D) * "
            f"exp(({r} + {xs}) * (ln({alpha} + {Ts}) - ln({alpha} + {ts}))) ELSE 0D END)"
        ),
    )


def _log_beta(x: float, y: float) -> float:
    return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)


def count_probabilities_sql(T: str, r: float, alpha: float, a: float, b: float, k_max: int = 6) -> list[str]:
    """SQL for ``P(k)`` purchases by age ``T``, k = 0..k_max.

    ``N(j) = Gamma(r+j)/(Gamma(r) j!) (1-w)^r w^j`` with ``w = T / (alpha + T)``;
    ``P(k) = B(a, b+k)/B(a, b) N(k) + [k>0] B(a+1, b+k-1)/B(a, b) (1 - N(0) - ... - N(k-1))``.
    The gamma and beta factors depend on the parameters only and are
    computed once; each row evaluates powers of ``w``.
    """
    w = f"(({T}) / ({num(alpha)} + ({T})))"
    base = f"pow(1D - {w}, {num(r)})"

    def n_of(j: int) -> str:
        coef = math.exp(math.lgamma(r + j) - math.lgamma(r) - math.lgamma(j + 1))
        return f"({num(coef)} * {base} * pow({w}, {j}D))"

    log_b = _log_beta(a, b)
    probs = []
    for k in range(k_max + 1):
        p = f"{num(math.exp(_log_beta(a, b + k) - log_b))} * {n_of(k)}"
        if k > 0:
            shifted = math.exp(_log_beta(a + 1, b + k - 1) - log_b)
            cum = " + ".join(n_of(j) for j in range(k))
            p = f"{p} + {num(shifted)} * (1D - ({cum}))"
        probs.append(f"({p})")
    return probs


def frequency_calibration(
    features: DataFrame,
    params: BgNbdParams = DEFAULT_PARAMS,
    x: str = "frequency",
    T: str = "T_weekly",
    k_max: int = 6,
) -> DataFrame:
    """Actual and model-expected customers per purchase count 0..k_max and ``k_max + 1`` or more.

    One aggregate sums the closed-form probabilities over customers and counts
    the actual purchase counts; the result has ``k_max + 2`` rows.
    """
    rows = features.where(F.col(x).isNotNull() & F.col(T).isNotNull())
    probs = [F.expr(p) for p in count_probabilities_sql(f"`{T}`", *params, k_max=k_max)]
    bucket = F.least(F.col(x), F.lit(float(k_max + 1)))
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(p).alias(f"e{k}") for k, p in enumerate(probs)],
        *[F.count_if(bucket == F.lit(float(k))).alias(f"a{k}") for k in range(k_max + 2)],
    )
    tail = F.col("n") - sum((F.coalesce(F.col(f"e{k}"), F.lit(0.0)) for k in range(k_max + 1)), F.lit(0.0))
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("k"),
                        F.col(f"a{k}").cast("long").alias("n_actual"),
                        (F.coalesce(F.col(f"e{k}"), F.lit(0.0)) if k <= k_max else tail)
                        .cast("double")
                        .alias("n_expected"),
                    )
                    for k in range(k_max + 2)
                ]
            )
        )
    )
