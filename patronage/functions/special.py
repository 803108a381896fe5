"""Special functions as Spark SQL expressions.

Spark SQL has no log-gamma function.  ``lgamma_sql`` writes the Lanczos
approximation (g = 7, nine coefficients, about 15 significant digits) as
built-in arithmetic, so it runs inside whole-stage code generation.
Expressions are generated as SQL text and parsed once with ``F.expr``:
building a deep expression one PySpark operator at a time costs a gateway
round trip per node.

The Gauss hypergeometric function needs a data-dependent number of series
terms (ten to several hundred per row).  As a built-in ``aggregate`` over a
per-row sequence it is interpreted element by element; it is instead summed
by an Arrow-batched NumPy ``pandas_udf`` that advances all unfinished rows of
a batch together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lanczos approximation of the gamma function, g = 7, n = 9 (published coefficients).
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = (
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
)

_REL_EPS = 1e-17


def num(v) -> str:
    """SQL for a parameter: a float becomes an exact double literal, a string is used as is."""
    if isinstance(v, str):
        return f"({v})"
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def _lgamma_right_sql(z: str) -> str:
    zm = f"({z} - 1D)"
    series = " + ".join(
        [num(LANCZOS_COEFFICIENTS[0])]
        + [f"{num(c)} / ({zm} + {i}D)" for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1)]
    )
    t = f"({zm} + {num(LANCZOS_G + 0.5)})"
    return f"({num(0.5 * math.log(2.0 * math.pi))} + ({zm} + 0.5D) * ln({t}) - {t} + ln({series}))"


def lgamma_sql(x: str) -> str:
    """SQL for the natural log of the gamma function of a positive argument."""
    reflected = f"(ln({num(math.pi)} / sin({num(math.pi)} * ({x}))) - {_lgamma_right_sql(f'(1D - ({x}))')})"
    return f"(CASE WHEN ({x}) < 0.5D THEN {reflected} ELSE {_lgamma_right_sql(f'({x})')} END)"


def lgamma(x: str) -> Column:
    """log Gamma of a SQL expression (a column name, for example)."""
    return F.expr(lgamma_sql(x))


def hyp2f1_slope_numpy(a, b, c, z) -> np.ndarray:
    """``(2F1(a, b; c; z) - 1) / b`` for ``0 <= z < 1``, vectorised over arrays; regular at ``b = 0``.

    The terms are ``t_1 = a z / c``, ``t_(j+1) = t_j z (a+j)(b+j) / ((c+j)(j+1))``.
    Each row stops once it is past any sign change of ``(a+j)(b+j)`` and its latest
    term is below ``1e-17`` of the sum, however many terms that takes; later
    iterations only touch unfinished rows.  Other inputs, NaN included, give NaN.
    """
    a, b, c, z = (np.atleast_1d(np.asarray(v, dtype=float)) for v in np.broadcast_arrays(a, b, c, z))
    known = np.isfinite(a + b + c) & (z >= 0) & (z < 1)
    t = np.full(z.shape, np.nan)
    t[known] = a[known] * z[known] / c[known]
    total = t.copy()
    settle = np.maximum(np.maximum(-a, -b), 0.0) + 1.0
    idx = np.flatnonzero(known)
    j = 1
    while idx.size:
        tj = t[idx] * z[idx] * (a[idx] + j) * (b[idx] + j) / ((c[idx] + j) * (j + 1.0))
        t[idx] = tj
        total[idx] += tj
        j += 1
        idx = idx[(j <= settle[idx]) | (np.abs(tj) > _REL_EPS * np.abs(total[idx]))]
    return total


def hyp2f1_numpy(a, b, c, z) -> np.ndarray:
    """Gauss hypergeometric ``2F1(a, b; c; z)`` for ``0 <= z < 1``, vectorised over arrays."""
    return 1.0 + np.asarray(b, dtype=float) * hyp2f1_slope_numpy(a, b, c, z)


@F.pandas_udf(T.DoubleType())
def hyp2f1_slope(a: pd.Series, b: pd.Series, c: pd.Series, z: pd.Series) -> pd.Series:
    """``(2F1(a, b; c; z) - 1) / b`` of four double columns, summed per Arrow batch with NumPy.

    The series needs from ten to several hundred terms per row depending on
    ``z``; a vectorised loop over the batch is several times faster than a
    per-row higher-order function, and only this function leaves the JVM.
    """
    return pd.Series(hyp2f1_slope_numpy(a.to_numpy(float), b.to_numpy(float), c.to_numpy(float), z.to_numpy(float)))
