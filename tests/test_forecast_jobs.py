"""Laws of the jobs that have no reference SQL, at the smallest scale."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from patronage.plans import behaviour_jobs, forecast_jobs, tracking_jobs


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_plan_adds_up_to_the_forecast(spark, base):
    plan = forecast_jobs.revenue_plan_job(spark, base).toPandas()
    from patronage.operators.estimators import BgNbd
    from patronage.plans.clv_jobs import lifetime_features

    features = lifetime_features(spark, base)
    sales = BgNbd().fit(features).transform(features).agg(F.sum("exp_sales_3_month"), F.sum("exp_sales_6_month"), F.count("*")).first()
    assert plan[plan.week <= 12].expected_orders.sum() == pytest.approx(sales[0], rel=1e-5)
    assert plan.expected_orders.sum() == pytest.approx(sales[1], rel=1e-5)
    assert plan[plan.week == 1].n_customers.sum() == sales[2]
    for _, weeks in plan.sort_values("week").groupby("channel"):
        assert len(weeks) == 24 and (weeks.expected_orders.diff().dropna() <= 1e-9).all()


def test_backtest_counts_every_later_order_of_its_customers(spark, base):
    found = forecast_jobs.lifetime_value_backtest_job(spark, base).toPandas()
    orders = forecast_jobs.known_orders(spark, base, "amount").toPandas()
    cutoff = orders.day.max() - datetime.timedelta(days=182)
    later = orders[(orders.day > cutoff) & orders.master_id.isin(found.master_id)]
    assert found.actual_orders.sum() == len(later) and found.actual_revenue.sum() == pytest.approx(later.amount.sum())
    assert (found.frequency > 1).all() and (found.predicted_orders > 0).all()


def test_the_better_purchase_model_is_kept(spark, base):
    saved, fresh = forecast_jobs.purchase_model_renewal_job(spark, base).collect()
    assert saved["fitted_until"] < fresh["fitted_until"] and saved["n_customers"] == fresh["n_customers"] == fresh["n_fitted"]
    assert saved["chosen"] == (saved["deviance"] <= fresh["deviance"]) != fresh["chosen"]


def test_models_are_compared_despite_an_account_with_millions_of_orders(spark, base, monkeypatch):
    features = forecast_jobs.purchase_features
    walk_in = [("walk-in", 3e6, 100.0, 101.0, 1000)]  # made up: its forecast rounds to 0
    added = spark.createDataFrame(walk_in, "master_id string, frequency double, recency_cltv_weekly double, T_weekly double, actual long")
    monkeypatch.setattr(forecast_jobs, "purchase_features", lambda *args: features(*args).unionByName(added))
    found = forecast_jobs.purchase_model_renewal_job(spark, base).collect()
    assert all(0 < r["deviance"] < float("inf") for r in found) and [r["chosen"] for r in found].count(True) == 1


def test_control_groups_have_their_exact_share(spark, base):
    groups = behaviour_jobs.campaign_control_groups(spark, base).toPandas()
    for _, g in groups.groupby(["audience", "segment"]):
        assert (~g.treated).sum() == len(g) // 10
    again = behaviour_jobs.campaign_control_groups(spark, base).toPandas()
    other = behaviour_jobs.campaign_control_groups(spark, base, seed=1).toPandas()
    held = lambda t: set(t[~t.treated].master_id)
    assert held(groups) == held(again) != held(other)


def test_past_segments_cover_all_orders(spark, base):
    found = tracking_jobs.revenue_by_past_segment(spark, base).toPandas()
    orders = forecast_jobs.known_orders(spark, base).toPandas()
    months = orders.groupby(orders.order_ts.dt.to_period("M")).size()
    for month, rows in found.groupby("month"):
        assert rows.n_orders.sum() == months[str(month)[:7]]
        assert ((rows.n_buyers <= rows.segment_customers) | (rows.segment == "new")).all() and (rows.n_buyers <= rows.n_orders).all()


def test_clusters_are_numbered_by_spend(spark, base):
    found = behaviour_jobs.behaviour_clusters(spark, base, k=4, seeds=(1,)).toPandas()
    means = found.groupby("cluster").monetary.mean()
    assert list(means.index) == [1, 2, 3, 4] and means.is_monotonic_increasing
