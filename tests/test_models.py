"""Lifetime-value models: fixed-parameter vectors, special functions and fits."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from patronage.functions.special import hyp2f1_numpy, lgamma
from patronage.operators import bgnbd, clv, gamma_gamma

FEATURES = "frequency double, recency_cltv_weekly double, T_weekly double, monetary_cltv_avg double"
BG = bgnbd.BgNbdParams(0.66, 0.91, 2.13, 6.90)
GG = gamma_gamma.GammaGammaParams(6.0, 4.0, 15.0)

# (x, t, T, E(12), E(24), M, clv) at the parameters above with m = 100.
VECTORS = [
    (2, 30, 40, 0.451359, 0.827621, 86.000000, 73.772858),
    (5, 10, 100, 0.000011, 0.000021, 93.636364, 0.002041),
    (20, 95, 100, 1.817469, 3.345382, 98.292683, 340.946936),
    (200, 50, 52, 1.499860, 2.518726, 99.825436, 257.708037),
    (2, 0, 2 / 7, 4.140556, 4.790369, 86.000000, 409.640510),
]


def test_fixed_parameter_vectors(spark):
    rows = [(float(x), float(t), float(T), 100.0) for x, t, T, *_ in VECTORS]
    df = spark.createDataFrame(rows, FEATURES)
    scored = bgnbd.with_expected_purchases(df, {"e12": 12.0, "e24": 24.0}, BG)
    scored = clv.add_lifetime_value(scored, BG, GG).withColumn(
        "M", gamma_gamma.expected_order_value("frequency", "monetary_cltv_avg", *GG)
    )
    got = {(r["frequency"], r["T_weekly"]): r for r in scored.collect()}
    for x, t, T, e12, e24, m, value in VECTORS:
        r = got[(float(x), float(T))]
        assert r["e12"] == pytest.approx(e12, abs=1e-6)
        assert r["e24"] == pytest.approx(e24, abs=1e-6)
        assert r["M"] == pytest.approx(m, abs=1e-6)
        assert r["clv"] == pytest.approx(value, abs=1e-6)


def test_published_worked_example(spark):
    df = spark.createDataFrame([(2.0, 30.43, 38.86, None)], FEATURES)
    out = bgnbd.with_expected_purchases(df, {"e": 39.0}, (0.243, 4.414, 0.793, 2.426)).first()
    assert out["e"] == pytest.approx(1.226028, abs=1e-6)


def test_expectation_is_zero_at_zero_and_grows(spark):
    df = spark.createDataFrame([(3.0, 20.0, 50.0, 10.0), (1.0, 0.0, 1.0, None)], FEATURES)
    out = bgnbd.with_expected_purchases(df, {"e0": 0.0, "e1": 1.0, "e5": 5.0, "e50": 50.0}, BG)
    for r in out.collect():
        assert r["e0"] == 0.0
        assert 0 < r["e1"] < r["e5"] < r["e50"]


def test_null_inputs_give_null(spark):
    df = spark.createDataFrame([(3.0, None, 50.0, 10.0), (3.0, 20.0, 50.0, None)], FEATURES)
    out = clv.add_lifetime_value(df, BG, GG).collect()
    assert all(r["clv"] is None for r in out)


def test_hyp2f1_closed_forms():
    z = np.array([0.1, 0.5, 0.9, 0.99])
    assert np.allclose(hyp2f1_numpy(1.0, 1.0, 2.0, z), -np.log1p(-z) / z, rtol=1e-12)
    assert np.allclose(hyp2f1_numpy(0.5, 0.5, 1.5, z ** 2), np.arcsin(z) / z, rtol=1e-12)
    # A non-positive integer parameter ends the series.
    assert np.allclose(hyp2f1_numpy(-2.0, 3.0, 4.0, z), 1 - 1.5 * z + 0.6 * z ** 2, rtol=1e-12)


def test_count_probabilities_sum_to_one_and_mean(spark):
    # P(k) for k up to a large bound sums to 1, with mean E(T) of a new customer.
    T = 2.0
    df = spark.createDataFrame([(T,)], "T_weekly double")
    probs = bgnbd.count_probabilities_sql("T_weekly", 0.243, 4.414, 0.793, 2.426, k_max=12)
    row = df.select(*[F.expr(p).alias(f"p{k}") for k, p in enumerate(probs)]).first()
    p = np.array([row[f"p{k}"] for k in range(13)])
    assert p.sum() == pytest.approx(1.0, abs=1e-8)
    r, alpha, a, b = 0.243, 4.414, 0.793, 2.426
    mean_new = (a + b - 1) / (a - 1) * (1 - ((alpha / (alpha + T)) ** r) * hyp2f1_numpy(r, b, a + b - 1, T / (alpha + T)))
    assert float((p * np.arange(13)).sum()) == pytest.approx(float(mean_new[0]), rel=1e-5)


def _bgnbd_sample(n, r, alpha, a, b, horizon, seed):
    """Customers simulated from the BG/NBD story (made up for the test)."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lam = rng.gamma(r, 1 / alpha)
        p = rng.beta(a, b)
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam)
            if t > horizon:
                break
            x += 1
            last = t
            if rng.random() < p:
                break
        rows.append((float(x), float(last), float(horizon), 10.0))
    return rows


def test_probability_alive_matches_closed_form(spark):
    r, alpha, a, b = bgnbd.DEFAULT_PARAMS
    rows = [(1, 0.0, 0.0, 5.0), (2, 3.0, 10.0, 12.0), (3, 7.0, 2.0, 40.0), (4, None, 1.0, 3.0)]
    df = spark.createDataFrame(rows, "k int, frequency double, recency_cltv_weekly double, T_weekly double")
    got = {row["k"]: row["p_alive"] for row in bgnbd.with_probability_alive(df, bgnbd.DEFAULT_PARAMS).collect()}

    def expected(x, t, T):
        if x == 0:
            return 1.0
        return 1.0 / (1.0 + a / (b + x - 1.0) * ((alpha + T) / (alpha + t)) ** (r + x))

    for k, x, t, T in rows[:3]:
        assert math.isclose(got[k], expected(x, t, T), rel_tol=1e-12)
    assert got[4] is None
    # A long silence after a busy start lowers the probability.
    assert got[3] < got[2] < got[1] == 1.0


def test_expected_purchases_are_smooth_around_a_equal_one(spark):
    df = spark.createDataFrame([(3.0, 20.0, 40.0), (1.0, 0.0, 0.3)], "frequency double, recency_cltv_weekly double, T_weekly double")

    def expected(a):
        rows = bgnbd.with_expected_purchases(df, {"e": 12.0}, (0.66, 0.91, a, 6.9)).collect()
        return np.array([r["e"] for r in rows])

    around = (expected(1 - 1e-4) + expected(1 + 1e-4)) / 2
    for a in (1.0, 1 + 1e-13, 1 - 1e-9):
        assert np.allclose(expected(a), around, rtol=1e-7)


def test_series_is_summed_until_it_converges():
    z = 1 - 1e-5
    assert np.allclose(hyp2f1_numpy(1.0, 1.0, 2.0, z), -np.log1p(-z) / z, rtol=1e-10)
