"""Physical plans: no row-at-a-time Python, no single-task sort of customer rows, pruned scans."""

import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.operators.ranking import rank_first, rank_within_groups
from patronage.operators.rfm import rfm_scores_by_group
from patronage.plans import rfm_jobs, snapshot_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [rfm_jobs.rfm_scores, rfm_jobs.rank_bins, snapshot_jobs.rank_customers_by_metric, rfm_jobs.segment_counts],
)
def test_ranked_jobs_avoid_single_task_windows(spark, data_root, job):
    # Global aggregates end in a single partition after partial aggregation;
    # what must not appear is a window (a sort of all customer rows in one task).
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert not re.search(r"\bWindow \[", plan)


def test_snapshot_scan_reads_only_needed_columns(spark, data_root):
    df = snapshot_jobs.channel_value_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_channel:string>" in plan


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(0, 3), st.just(7)), min_size=1, max_size=60),
    parts=st.integers(1, 5),
    ranges=st.integers(1, 6),
)
def test_rank_is_a_permutation_independent_of_partitioning(spark, values, parts, ranges):
    rows = [(f"k{i:03d}", None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, x double").repartition(parts)
    got = {r["key"]: r["r"] for r in rank_first(df, "x", "key", "r", num_ranges=ranges).collect()}
    present = sorted((v, k) for k, v in rows if v is not None)
    expected = {k: i + 1 for i, (_, k) in enumerate(present)}
    expected.update({k: None for k, v in rows if v is None})
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "small", None]), st.sampled_from([None, 0.0, 1.0, 2.5])),
        min_size=1,
        max_size=60,
    ),
    ranges=st.sampled_from([None, 1, 5]),
)
def test_ranks_within_groups_restart_where_groups_are_split_over_ranges(spark, rows, ranges):
    keyed = [(f"k{i:03d}", g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "key string, grp string, x double")
    got = {r["key"]: (r["r"], r["r_n"]) for r in rank_within_groups(df, "grp", "x", "key", "r", ranges).collect()}
    expected = {k: (None, None) for k, _, _ in keyed}
    for group in {g for _, g, _ in keyed if g}:
        members = sorted((v, k) for k, g, v in keyed if g == group and v is not None)
        expected.update({k: (i, len(members)) for i, (_, k) in enumerate(members, start=1)})
    assert got == expected


def test_scores_by_group_leave_rows_where_they_are(spark):
    df = spark.range(200).selectExpr(
        "if(id < 190, 'hot', 'small') as grp", "if(id = 7, null, concat('customer-', id)) as key",
        "cast(id % 90 as int) as recency", "cast(id % 3 as double) as frequency", "cast(id * id as double) as monetary",
    )
    scored = rfm_scores_by_group(df, "grp", "key")
    plan = plan_of(scored)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    hot = sorted((r["frequency"], r["key"] or "", r["frequency_score"]) for r in scored.where("grp = 'hot'").collect())
    assert [score for _, _, score in hot] == [max(1, -(-5 * i // 189)) for i in range(190)]


def test_segment_trend_equals_snapshots_cut_at_each_month_end(spark, data_root):
    import datetime

    from pyspark.sql import functions as F

    from patronage.plans import order_jobs

    base = os.path.join(data_root, "sf0.001")
    rows = order_jobs.rfm_segment_trend_monthly(spark, base).collect()
    for month_end in (datetime.date(2023, 12, 31), max(r["month_end"] for r in rows)):
        trend = {r["segment"]: r["n_customers"] for r in rows if r["month_end"] == month_end}
        cut = order_jobs.rfm_from_purchases(spark, base, until=month_end)
        expected = {r["segment"]: r["n"] for r in cut.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert trend == expected


def test_tier_migration_totals_match_tiers_at_each_cut_off(spark, data_root):
    from pyspark.sql import functions as F

    from patronage.plans import order_jobs

    base = os.path.join(data_root, "sf0.001")
    rows = order_jobs.clv_tier_migration(spark, base).collect()
    after: dict = {}
    for r in rows:
        after[r["tier_after"]] = after.get(r["tier_after"], 0) + r["n_customers"]
    now = order_jobs.clv_from_purchases(spark, base).groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    assert after == {r["segment"]: r["n"] for r in now.collect()}
    assert {r["tier_before"] for r in rows} <= {"A", "B", "C", "D", "absent"}


def test_holdout_by_tier_adds_up_to_the_holdout_evaluation(spark, data_root):
    import math

    from pyspark.sql import functions as F

    from patronage.plans import order_jobs

    base = os.path.join(data_root, "sf0.001")
    rows = order_jobs.holdout_by_clv_tier(spark, base).collect()
    assert {r["tier"] for r in rows} <= {"A", "B", "C", "D", "untiered"}
    n, actual, predicted = (
        order_jobs.clv_holdout_evaluation(spark, base)
        .agg(F.count(F.lit(1)), F.sum("actual_holdout"), F.sum("predicted_holdout"))
        .first()
    )
    assert sum(r["n_customers"] for r in rows) == n
    assert sum(r["actual_total"] for r in rows) == actual
    assert math.isclose(sum(r["predicted_total"] for r in rows), predicted, rel_tol=1e-9)


def test_segments_from_orders_read_no_baskets(spark, data_root):
    from patronage.plans.order_jobs import order_totals
    from patronage.sources.order_log import snapshot_from_orders

    snapshot = snapshot_from_orders(order_totals(spark, os.path.join(data_root, "sf0.001")))
    read = [line for line in plan_of(snapshot).splitlines() if "ReadSchema" in line]
    assert read and not any("categories" in line or "store_code" in line for line in read)
