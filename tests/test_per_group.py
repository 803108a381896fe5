"""Per-channel jobs against brute-force and single-group versions."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from patronage.operators.lifetime import lifetime_features
from patronage.operators.rfm import rfm_metrics
from patronage.plans import rfm_jobs
from patronage.sources.snapshot import load_shoppers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_per_channel_match_brute_force(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = rfm_jobs.rfm_scores_per_channel(spark, base).toPandas().set_index("master_id")
    m = rfm_metrics(load_shoppers(spark, base).valid, keep=["order_channel"]).toPandas()
    m["channel"] = m["order_channel"].str.strip().str.lower()
    m = m[m["channel"].notna()]
    assert len(got) == len(m)
    for channel, g in m.groupby("channel"):
        for metric, col, reverse in (("recency", "recency_score", True), ("monetary", "monetary_score", False)):
            values = g[metric].dropna().astype(float)
            edges = np.quantile(values, [0, 0.2, 0.4, 0.6, 0.8, 1.0]) if len(values) else None
            repeated = edges is None or len(set(edges)) < 6
            for key, v in zip(g["master_id"], g[metric]):
                if repeated or pd.isna(v):
                    expected = None
                else:
                    b = 1 + sum(v > e for e in edges[1:-1])
                    expected = 6 - b if reverse else b
                actual = got.loc[key, col]
                assert (None if pd.isna(actual) else int(actual)) == expected
        ordered = g[g["frequency"].notna()].sort_values(["frequency", "master_id"])
        n = len(ordered)
        for i, key in enumerate(ordered["master_id"], start=1):
            expected = 1 if n == 1 else max(1, math.ceil(5 * (i - 1) / (n - 1)))
            assert int(got.loc[key, "frequency_score"]) == expected
