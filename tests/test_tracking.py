"""Jobs that follow customers over time, on small tables and by their laws."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from patronage.operators.profile import describe_dates
from patronage.plans import clv_jobs, order_jobs, rfm_jobs, tracking_jobs
from patronage.plans.reference_sql import RECONCILE_SNAPSHOT_JOB
from patronage.sources.order_log import customer_months
from tests.helpers import assert_frames_match, duck

D = datetime.date


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dates_are_described_as_days(spark):
    rows = [(D(1970, 1, 1), None), (D(1970, 1, 3), None), (D(1969, 12, 31), None), (None, None)]
    found = describe_dates(spark.createDataFrame(rows, "a date, b date"), ["a", "b"], (25, 50)).collect()
    assert [tuple(r) for r in found] == [
        ("a", 3, pytest.approx(1 / 3), D(1969, 12, 31), -0.5, 0.0, D(1970, 1, 3)),
        ("b", 0, None, None, None, None, None),
    ]


def test_segment_runs_join_without_gaps(spark):
    months = [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31), D(2024, 4, 30)]
    rows = [("a", m, s) for m, s in zip(months, "xxyx")] + [("b", months[3], "x")]
    found = tracking_jobs.segment_runs(spark.createDataFrame(rows, "master_id string, month_end date, segment string"))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0], r[2])) == [
        ("a", "x", months[0], months[2], 2), ("a", "y", months[2], months[3], 1),
        ("a", "x", months[3], None, 1), ("b", "x", months[3], None, 1),
    ]


def test_snapshot_problems(spark):
    snapshot = spark.createDataFrame(
        [("ok", D(2024, 1, 1), D(2024, 3, 1), 5.0, 5.0, 90.0, 90.0), ("low", D(2024, 1, 5), D(2024, 1, 9), 0.0, None, 1.0, 9.5)],
        "master_id string, first_order_date date, last_order_date date, order_num_total_ever_online double,"
        " order_num_total_ever_offline double, customer_value_total_ever_offline double,"
        " customer_value_total_ever_online double",
    )
    time = lambda day: datetime.datetime(2024, 1, day, 12)
    orders = spark.createDataFrame(
        [(1, "ok", time(2), "store", 9.0), (2, "low", time(3), "app_ios", 10.0), (3, "low", time(11), "store", None),
         (4, "new", time(4), "store", 1.0), (5, "bad", time(4), "store", 1.0),
         (6, "new", datetime.datetime(2024, 3, 2), "store", 1.0)],
        "order_id long, master_id string, order_ts timestamp_ntz, channel string, amount double",
    )
    quarantine = spark.createDataFrame([("bad",)], "master_id string")
    found = tracking_jobs.snapshot_problems(snapshot, quarantine, orders)
    assert {tuple(r) for r in found.collect()} == {
        ("low", "early_order", 2.0), ("low", "late_order", 2.0), ("low", "online_orders", 1.0),
        ("low", "online_value", 0.5), ("new", "missing_customer", 1.0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = tracking_jobs.reconcile_snapshot_job(spark, folder).toPandas()
    assert_frames_match(found, duck(folder).execute(RECONCILE_SNAPSHOT_JOB).df())


def test_campaign_response_covers_both_audiences(spark, base):
    found = tracking_jobs.campaign_response_job(spark, base).toPandas()
    sizes = found.groupby("audience")["n_customers"].sum()
    assert sizes["loyal"] == rfm_jobs.audience_loyal(spark, base).count()
    assert sizes["winback"] == rfm_jobs.audience_winback(spark, base).count()
    assert (found["n_buyers"] <= found["n_orders"]).all() and found["n_orders"].sum() > 0


def test_stored_models_score_like_the_job_that_fitted_them(spark, base, monkeypatch):
    fitted = clv_jobs.clv_tier_job(spark, base)
    monkeypatch.setattr(clv_jobs, "fit_models", None)
    monkeypatch.setattr(tracking_jobs, "fit_models", None)
    scored = clv_jobs.clv_score_stored_models(spark, base).select(fitted.columns)
    assert scored.exceptAll(fitted).count() == fitted.exceptAll(scored).count() == 0
    changes = tracking_jobs.monthly_refresh_job(spark, base)
    tiers = changes.where("tier_before is not null").select(F.col("master_id").alias("customer_id"), "tier_before")
    assert tiers.exceptAll(fitted.select("customer_id", "segment")).count() == 0
    assert changes.count() == changes.select("master_id").distinct().count()
    assert changes.where("is_new and segment_before is not null").count() == 0


def test_tier_mix_lists_all_tiers(spark, base):
    found = clv_jobs.clv_tier_mix_by_channel(spark, base).toPandas()
    per_channel = found.groupby("channel").agg({"segment": "nunique", "n_customers": "sum", "channel_customers": "max"})
    assert (per_channel["segment"] == 4).all()
    assert (per_channel["n_customers"] == per_channel["channel_customers"]).all()


def test_one_penalizer_is_chosen(spark, base):
    found = order_jobs.bgnbd_penalizer_selection(spark, base, (0.001, 0.1)).orderBy("penalizer").collect()
    assert [r["chosen"] for r in found].count(True) == 1
    assert found[0]["objective"] <= found[1]["objective"] + 1e-6


def test_segment_history_has_one_segment_per_month_end(spark, base):
    found = tracking_jobs.segment_history_job(spark, base)
    last = found.where("valid_to is null")
    assert last.count() == found.select("master_id").distinct().count()


def test_no_task_gets_all_rows_of_a_month_end(spark, base):
    monthly = customer_months(order_jobs.order_totals(spark, base))
    plan = tracking_jobs.month_end_segments(monthly)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(month_end" not in plan
