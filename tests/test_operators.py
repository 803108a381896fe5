"""Small hand-built frames with ties, nulls and awkward sizes."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from patronage.functions.dates import elapsed_days_between_timestamps, strict_date
from patronage.functions.stats import exact_quantiles
from patronage.operators.audience import audience
from patronage.operators.binning import DuplicateEdgesError, quantile_bins, rank_bins
from patronage.operators.distributions import histogram_fixed
from patronage.operators.outliers import cap_outliers
from patronage.operators.prepare import prepare_customers
from patronage.operators.ranking import rank_first
from patronage.operators.rfm import SEGMENT_RULES, segment_expression
from patronage.operators.reports import channel_switches


def values_frame(spark, values, name="x"):
    rows = [(f"k{i:03d}", None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"key string, {name} double")


def by_key(df, column):
    return [r[column] for r in df.orderBy("key").collect()]


def test_median_interpolates(spark):
    df = values_frame(spark, [1.0, 2.0, 3.0, 4.0])
    assert exact_quantiles(df, ["x"], [0.5])["x"] == [2.5]


def test_edge_bins_share_ties_and_leave_gaps(spark):
    df = values_frame(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 8])
    assert by_key(quantile_bins(df, "x", 5), "bin") == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]


def test_duplicate_edges_raise(spark):
    df = values_frame(spark, [1, 1, 1, 1, 2, 3])
    with pytest.raises(DuplicateEdgesError):
        quantile_bins(df, "x", 5)


def test_null_gets_null_bin(spark):
    df = values_frame(spark, [1, 2, None, 3, 4, 5])
    assert by_key(quantile_bins(df, "x", 5), "bin") == [1, 2, None, 3, 4, 5]


def test_rank_first_breaks_ties_by_key(spark):
    df = values_frame(spark, [2, 1, 2, None, 1])
    assert by_key(rank_first(df, "x", "key", "r"), "r") == [3, 1, 4, None, 2]


def test_rank_bins_of_seven(spark):
    df = values_frame(spark, [1, 2, 3, 4, 5, 6, 7])
    assert by_key(rank_bins(df, "x", "key", 5), "bin") == [1, 1, 2, 3, 4, 5, 5]


def test_rank_bins_single_row(spark):
    df = values_frame(spark, [4.0])
    assert by_key(rank_bins(df, "x", "key", 5), "bin") == [1]


@pytest.mark.parametrize("n", [2, 3, 11, 97, 250])
def test_rank_bins_match_formula_and_ignore_partitioning(spark, n):
    import math

    values = [float((i * 7) % 5) for i in range(n)]
    df = values_frame(spark, values).repartition(5)
    ranked = rank_first(df, "x", "key", "r", num_ranges=3)
    order = sorted(range(n), key=lambda i: (values[i], f"k{i:03d}"))
    expected_rank = {f"k{i:03d}": pos + 1 for pos, i in enumerate(order)}
    for row in ranked.collect():
        assert row["r"] == expected_rank[row["key"]]
    bins = {r["key"]: r["bin"] for r in rank_bins(df, "x", "key", 4).collect()}
    for key, i in expected_rank.items():
        assert bins[key] == max(1, math.ceil(4 * (i - 1) / (n - 1)))


def test_segment_grid_covers_all_codes(spark):
    grid = {
        "5": ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"],
        "4": ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
        "3": ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
        "2": ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
        "1": ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
    }
    codes = [(f"{r}{f}",) for r in "12345" for f in "12345"] + [(None,), ("66",)]
    df = spark.createDataFrame(codes, "code string")
    got = {r["code"]: r["s"] for r in df.select("code", segment_expression(F.col("code"), SEGMENT_RULES).alias("s")).collect()}
    for r, names in grid.items():
        for f, name in enumerate(names, start=1):
            assert got[f"{r}{f}"] == name
    assert got[None] is None
    assert got["66"] == "66"


def test_category_substring_is_case_sensitive(spark):
    # Made-up customers for the test.
    rows = [("a", "hibernating", "[XCOCUK]"), ("b", "hibernating", "[cocuk]"),
            ("c", "hibernating", "[]"), ("d", "hibernating", None), ("e", "champions", "[COCUK]")]
    df = spark.createDataFrame(rows, "master_id string, segment string, interested_in_categories_12 string")
    got = audience(df, ["hibernating"], ["COCUK"]).collect()
    assert [r["master_id"] for r in got] == ["a"]


def test_strict_dates(spark):
    rows = [("2023-02-28",), ("2023-02-30",), ("0000-00-00",), ("30.11.2022",), ("",), ("NA",), (None,), ("2024-2-01",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r["d"] for r in df.select(strict_date(F.col("t")).alias("d")).collect()]
    assert got == [datetime.date(2023, 2, 28), None, None, None, None, None, None, None]


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 3, 0, 0), datetime.datetime(2024, 1, 1, 1, 0)),
         (datetime.datetime(2024, 1, 1, 0, 0), datetime.datetime(2024, 1, 1, 1, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r["d"] for r in df.select(elapsed_days_between_timestamps(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [1, -1]


def test_cap_rounds_half_to_even_against_unrounded_fence(spark):
    # With 201 values, p01 and p99 sit exactly on the 3rd and 199th sorted values.
    def frame(p99, top):
        values = [0.0] * 3 + [0.5] * 195 + [p99] + [top] * 2
        return values_frame(spark, values)

    def capped_top(p99, top):
        return max(by_key(cap_outliers(frame(p99, top), ["x"], 0.01, 0.99), "x"))

    # p01 = 0, p99 = 1: upper fence 2.5, values above become round_half_even(2.5) = 2.
    assert capped_top(1.0, 100.0) == 2.0
    # p99 = 3: fence 7.5 becomes 8.
    assert capped_top(3.0, 100.0) == 8.0
    # A value equal to the unrounded fence stays; one just above is capped outward.
    assert capped_top(1.0, 2.5) == 2.5
    assert capped_top(3.0, 7.6) == 8.0


def test_histogram_fixed_closed_left_max_in_last(spark):
    df = values_frame(spark, [0, 1, 5, 9, 10])
    got = [r["n"] for r in histogram_fixed(df, "x", 10).collect()]
    assert got == [1, 1, 0, 0, 0, 1, 0, 0, 0, 2]


def test_prepare_is_idempotent(spark, data_root):
    from patronage.sources.snapshot import load_shoppers

    valid = load_shoppers(spark, f"{data_root}/sf0.001").valid
    once = prepare_customers(valid)
    twice = prepare_customers(once)
    assert once.schema == twice.schema
    assert once.exceptAll(twice).count() == 0


def test_approx_scores_differ_only_near_edges(spark, data_root):
    from patronage.operators.rfm import approx_rfm_scores, rfm_metrics, rfm_scores
    from patronage.sources.snapshot import load_shoppers

    metrics = rfm_metrics(load_shoppers(spark, f"{data_root}/sf0.01").valid).cache()
    exact = {r["master_id"]: r for r in rfm_scores(metrics).collect()}
    approx = {r["master_id"]: r for r in approx_rfm_scores(metrics).collect()}
    n = len(exact)
    assert set(exact) == set(approx)
    for name in ("recency_score", "monetary_score"):
        differing = [k for k in exact if exact[k][name] != approx[k][name]]
        assert all(abs(exact[k][name] - approx[k][name]) == 1 for k in differing)
        assert len(differing) <= 0.01 * n


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    n = 3001
    heavy = np.round(rng.lognormal(3, 2, n), 2)
    heavy[: n // 3] = 12.5  # one value holding a third of the rows
    heavy[7] = 1e9
    signed = rng.normal(0, 1e-3, n) * 10.0 ** rng.integers(-300, 300, n)
    signed[:5] = [0.0, -0.0, -1e308, 5e-324, -5e-324]
    small = rng.integers(0, 5, n).astype(float)
    rows = [(float(x), float(y) if i % 11 else None, float(z)) for i, (x, y, z) in enumerate(zip(heavy, small, signed))]
    df = spark.createDataFrame(rows, "h double, s double, g double").repartition(3)
    probs = [0.0, 0.01, 0.2, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = exact_quantiles(df, ["h", "s", "g"], probs)
    s_values = np.array([r[1] for r in rows if r[1] is not None])
    assert np.allclose(got["h"], np.quantile(heavy, probs), rtol=1e-12)
    assert np.allclose(got["s"], np.quantile(s_values, probs), rtol=1e-12)
    assert np.allclose(got["g"], np.quantile(signed, probs), rtol=1e-12, atol=0)
    empty = spark.createDataFrame([(None, 1.0)], "h double, s double")
    assert exact_quantiles(empty, ["h", "s"], [0.5]) == {"h": [None], "s": [1.0]}


def test_order_log_laws(spark, data_root):
    from patronage.sources.order_log import current_orders, read_purchases, refresh_snapshot
    from patronage.sources.snapshot import load_shoppers

    base = f"{data_root}/odd"
    log = read_purchases(spark, base)
    once = current_orders(log)
    assert once.count() == log.select("order_id").distinct().count()
    assert current_orders(once).exceptAll(once).count() == 0
    merged = refresh_snapshot(load_shoppers(spark, base).valid, once).cache()
    again = refresh_snapshot(merged, once)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_channel_switches_normalise_text_and_count_nulls_in_size(spark):
    rows = [
        (1, "a", " Store", "store"),  # same channel after trim and lower case
        (2, "a", "store", "app_ios"),
        (3, "a", "STORE", "APP_IOS "),
        (4, "a", None, "app_ios"),  # null main channel: no switch, but in the size
        (5, "b", "mobile_web", "desktop_web"),
        (6, None, "store", "app_ios"),  # no segment: left out
    ]
    df = spark.createDataFrame(rows, "k int, segment string, main string, latest string")
    got = [tuple(r) for r in channel_switches(df, "main", "latest").collect()]
    assert got == [("a", "store", "app_ios", 2, 0.5), ("b", "mobile_web", "desktop_web", 1, 1.0)]


def test_month_end_metrics_carry_totals_through_quiet_months(spark):
    from patronage.sources.order_log import month_end_rfm_metrics

    ts = datetime.datetime
    orders = [
        (1, "A", ts(2024, 1, 5, 9), "store", 10.0),
        (2, "A", ts(2024, 3, 20, 9), "app_ios", 5.5),
        (3, "A", ts(2024, 3, 21, 9), None, 7.0),  # no channel: latest day only, no count or spend
        (4, "B", ts(2024, 2, 10, 9), "mobile_web", 3.0),
        (5, None, ts(2024, 4, 2, 9), "store", 1.0),  # no customer: left out, even from the span
        (6, "B", None, "store", 2.0),  # no time: never before a month end
    ]
    df = spark.createDataFrame(
        orders, "order_id long, master_id string, order_ts timestamp, channel string, amount double"
    )
    got = sorted(tuple(r) for r in month_end_rfm_metrics(df).collect())
    d = datetime.date
    assert got == [
        ("A", d(2024, 1, 31), 2, 1.0, 10.0),
        ("A", d(2024, 2, 29), 38, 1.0, 10.0),
        ("A", d(2024, 3, 31), 2, 2.0, 15.5),
        ("B", d(2024, 2, 29), 2, 1.0, 3.0),
        ("B", d(2024, 3, 31), 42, 1.0, 3.0),
    ]


def test_quiet_months_of_customers_are_not_stored(spark, monkeypatch):
    from patronage.sources import order_log

    stored = []
    monkeypatch.setattr(order_log, "durable", lambda df: stored.append(df.count()) or df)
    times = [datetime.datetime(2020, 1, 5), datetime.datetime(2023, 12, 5)]
    orders = [(i, f"c{i}", t, "store", 1.0) for i, t in enumerate(times * 20)]
    df = spark.createDataFrame(orders, "order_id long, master_id string, order_ts timestamp, channel string, amount double")
    assert order_log.month_end_rfm_metrics(df).count() == 20 * 48 + 20
    assert max(stored) <= 48


def test_cohort_activity_counts_each_customer_once_per_month(spark):
    from patronage.sources.order_log import cohort_activity

    ts = datetime.datetime
    orders = [
        (1, "A", ts(2024, 1, 5, 9)),
        (2, "A", ts(2024, 1, 6, 9)),  # second January order: still one active month
        (3, "A", ts(2024, 3, 1, 0)),
        (4, "B", ts(2024, 1, 31, 23)),
        (5, "C", ts(2024, 2, 2, 9)),
        (6, "C", ts(2024, 3, 30, 9)),
        (7, None, ts(2024, 1, 9, 9)),  # no customer: left out
    ]
    df = spark.createDataFrame(orders, "order_id long, master_id string, order_ts timestamp")
    got = sorted(tuple(r) for r in cohort_activity(df).collect())
    d = datetime.date
    assert got == [
        (d(2024, 1, 1), 0, 2, 2, 1.0),
        (d(2024, 1, 1), 2, 2, 1, 0.5),
        (d(2024, 2, 1), 0, 1, 1, 1.0),
        (d(2024, 2, 1), 1, 1, 1, 1.0),
    ]


def test_store_segment_mix_reads_store_orders_only(spark):
    from patronage.sources.order_log import store_segment_mix

    orders = [
        (1, "A", "store", "ST-1", 10.0),
        (2, "A", "store", "ST-1", 5.0),
        (3, "B", "store", "ST-1", None),  # amount missing: an order without spend
        (4, "C", "store", "ST-2", 2.5),
        (5, "A", "app_ios", None, 99.0),  # online order: not a store order
        (6, "B", "store", None, 7.0),  # no store code: left out
        (7, None, "store", "ST-2", 1.0),  # no customer: left out
    ]
    current = spark.createDataFrame(
        orders, "order_id long, master_id string, channel string, store_code string, amount double"
    )
    segments = spark.createDataFrame([("A", "champions"), ("B", "champions")], "master_id string, segment string")
    got = sorted((tuple(r) for r in store_segment_mix(current, segments).collect()), key=str)
    assert got == [
        ("ST-1", "champions", 2, 3, 15.0, 1.0),
        ("ST-2", None, 1, 1, 2.5, 1.0),  # customer C has no segment
    ]


def test_sample_values_are_the_first_and_last_rows(spark):
    from patronage.operators.profile import sample_values

    df = spark.createDataFrame([(f"k{i:02d}", float(i) if i else None) for i in range(9)], "k string, v double").repartition(3)
    found = {r["column_name"]: (r["head"], r["tail"]) for r in sample_values(df, "k", 2).collect()}
    assert found == {"k": (["k00", "k01"], ["k07", "k08"]), "v": ([None, "1.0"], ["7.0", "8.0"])}


def test_a_rule_table_of_any_size_gives_each_code_its_first_rule(spark):
    from patronage.operators.rfm import rules_from_table

    rows = [(i, "[6-9][0-9]", "none") for i in range(2000)] + [(3001, "5[1-5]", "late"), (3000, "5[45]", "best"), (3002, "1", "part")]
    found = dict(rules_from_table(spark.createDataFrame(rows, "rule_no long, pattern string, segment string")))
    assert found == {"51": "late", "52": "late", "53": "late", "54": "best", "55": "best"}


def test_approximate_edges_lie_at_the_nearest_ranks(spark):
    from patronage.operators.rfm import approx_rfm_scores

    for n in (595, 601, 1003):
        rows = spark.range(n).selectExpr("cast(id as string) master_id", "cast(id as int) recency", "cast(id as double) monetary")
        scores = approx_rfm_scores(rows).groupBy("monetary_score").agg(F.max("monetary")).collect()
        edges = {r[0]: r[1] for r in scores}
        for j in range(1, 5):
            assert abs(edges[j] - j * (n - 1) / 5) <= 0.5


def test_approximate_counts_and_percentiles_are_close(spark, data_root):
    from patronage.plans import order_jobs, snapshot_jobs
    from patronage.sources.order_log import read_purchases

    base = os.path.join(data_root, "sf0.01")
    log = read_purchases(spark, base)
    rows, customers = order_jobs.approx_distinct_customers(spark, base).first()
    assert rows == log.count()
    assert customers == pytest.approx(log.agg(F.countDistinct("master_id")).first()[0], rel=0.04)
    close, exact = (f(spark, base).toPandas() for f in (snapshot_jobs.approx_describe_percentiles, snapshot_jobs.describe_percentiles))
    names = [c for c in close.columns if close[c].dtype == float]
    assert names and close.set_index(close.columns[0])[names].sort_index().to_numpy() == pytest.approx(
        exact.set_index(exact.columns[0])[names].sort_index().to_numpy(), rel=0.05
    )
