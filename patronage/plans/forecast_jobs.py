"""Jobs that put the lifetime models to use and to the test: back-tests, renewal, revenue plan, assumptions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import config as C
from patronage.functions.dates import elapsed_weeks
from patronage.operators.bgnbd import with_expected_purchases
from patronage.operators.estimators import BgNbd, BgNbdModel, GammaGamma
from patronage.operators.lifetime import FEATURE_COLUMNS, lifetime_features
from patronage.operators.ranking import rank_first
from patronage.plans.common import valid_snapshot
from patronage.session import durable, new_output_path
from patronage.sources.order_log import MONEY, current_orders, customer_order_totals, read_purchases
from patronage.sources.tables import write_table

BACKTEST_DAYS = 182
QUARTER_DAYS = 91
PLAN_WEEKS = 24


def known_orders(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Current versions of the orders of known customers, with their day and the given columns."""
    log = read_purchases(spark, base_dir).select(C.ORDER_ID, C.KEY, C.ORDER_TS, C.INGESTED_AT, *columns)
    return current_orders(log).where(F.col(C.KEY).isNotNull()).withColumn("day", F.col(C.ORDER_TS).cast("date"))


def _parameters(*models) -> list:
    """The models' parameters as columns."""
    named = [pair for model in models for pair in model.parameters._asdict().items()]
    return [F.lit(value).alias(name) for name, value in named]


def lifetime_value_backtest_job(spark: SparkSession, base_dir: str, days: int = BACKTEST_DAYS) -> DataFrame:
    """Fit both models to the orders up to ``days`` before the latest one and compare predicted with later revenue.

    Writes the customers' figures and their totals.
    """
    orders = durable(known_orders(spark, base_dir, C.ORDER_CHANNEL, C.AMOUNT))
    cutoff = orders.agg(F.max("day")).first()[0] - datetime.timedelta(days=days)
    totals = durable(customer_order_totals(orders.where(F.col("day") <= F.lit(cutoff))))
    known = durable(lifetime_features(totals).select(*FEATURE_COLUMNS))
    purchases = BgNbd().fit(known).setHorizons({"predicted_orders": days / 7.0})
    spend = GammaGamma().fit(known)
    later = orders.where(F.col("day") > F.lit(cutoff)).groupBy(F.col(C.KEY).alias("customer_id")).agg(
        F.count("*").alias("actual_orders"), F.sum(F.col(C.AMOUNT).cast(MONEY)).cast("double").alias("actual_revenue")
    )
    scored = spend.transform(purchases.transform(known)).join(later, "customer_id", "left")
    result = scored.select(
        F.col("customer_id").alias(C.KEY), "frequency", "monetary_cltv_avg", "predicted_orders",
        (F.col("predicted_orders") * F.col("exp_average_value")).alias("predicted_revenue"),
        F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
        F.coalesce("actual_revenue", F.lit(0.0)).alias("actual_revenue"), *_parameters(purchases, spend),
    )
    result = write_table(result, new_output_path(spark, "lifetime_value_backtest"))
    totals = [F.sum(c).alias(c) for c in ("predicted_orders", "actual_orders", "predicted_revenue", "actual_revenue")]
    write_table(result.agg(F.count("*").alias("n_customers"), *totals), new_output_path(spark, "lifetime_value_backtest_totals"))
    return result


def purchase_features(orders: DataFrame, until: datetime.date) -> DataFrame:
    """Purchase-model inputs of customers with several orders up to a day, and their number of later orders."""
    early = F.col("day") <= F.lit(until)
    first, last = (end(F.when(early, F.col("day"))) for end in (F.min, F.max))
    as_of = F.lit(until + datetime.timedelta(days=C.AS_OF_LAG_DAYS))
    per_customer = orders.groupBy(C.KEY).agg(
        F.count_if(early).cast("double").alias("frequency"), first.alias("first"), last.alias("last"), F.count_if(~early).alias("actual")
    )
    return per_customer.where("frequency > 1").select(
        C.KEY, "frequency", elapsed_weeks(F.col("last"), F.col("first")).alias("recency_cltv_weekly"),
        elapsed_weeks(as_of, F.col("first")).alias("T_weekly"), "actual",
    )


def purchase_model_renewal_job(spark: SparkSession, base_dir: str, days: int = QUARTER_DAYS) -> DataFrame:
    """Let a saved and a freshly fitted purchase model forecast the latest quarter, and keep the better one.

    The saved model is fitted to the orders up to two quarters ago and loaded again, the
    fresh one to those up to one quarter ago.  Saves the model with the smaller deviance.
    """
    orders = durable(known_orders(spark, base_dir))
    latest = orders.agg(F.max("day")).first()[0]
    cutoff, earlier = (latest - datetime.timedelta(days=n * days) for n in (1, 2))
    path = new_output_path(spark, "saved_purchase_model")
    BgNbd().fit(purchase_features(orders, earlier)).save(path)
    customers = durable(purchase_features(orders, cutoff))
    actual, predicted = F.col("actual"), F.col("predicted")
    # Forecasts of accounts with very many orders can round to 0; their logarithms stay exact.
    surprise = F.when(actual > 0, actual * (F.ln(actual) - F.col("ln_predicted"))).otherwise(0.0)
    tried = []
    for name, until, model in (("saved", earlier, BgNbdModel.load(path)), ("fresh", cutoff, BgNbd().fit(customers))):
        forecast = model.setHorizons({"predicted": days / 7.0}, logs=["ln_predicted"]).transform(customers)
        figures = forecast.agg(F.count("*"), F.sum("actual"), F.sum("predicted"), F.avg(2 * (surprise - actual + predicted))).first()
        fit = (name, until, int(model.get("customers")), *model.parameters, model.get("objective"))
        tried.append((model, (*fit, *figures)))
    best = min(tried, key=lambda m: m[1][-1])  # the saved one comes first and wins a tie
    best[0].save(new_output_path(spark, "current_purchase_model"))
    return spark.createDataFrame(
        [(*figures, model is best[0]) for model, figures in tried],
        "model string, fitted_until date, n_fitted long, r double, alpha double, a double, b double, objective double,"
        " n_customers long, actual_total long, predicted_total double, deviance double, chosen boolean",
    )


def revenue_plan_job(spark: SparkSession, base_dir: str, weeks: int = PLAN_WEEKS) -> DataFrame:
    """Expected orders and revenue per main channel for each of the next weeks, from both fitted models."""
    customers = valid_snapshot(spark, base_dir)
    channel = F.coalesce(F.lower(F.trim(F.col(C.CHANNEL))), F.lit("unknown")).alias("channel")
    known = durable(lifetime_features(customers, keep=[channel]).select("channel", *FEATURE_COLUMNS))
    purchases, spend = BgNbd().fit(known), GammaGamma().fit(known)
    ends = {f"until_{w}": float(w) for w in range(1, weeks + 1)}
    scored = spend.transform(with_expected_purchases(known, ends, purchases.parameters))
    value = F.coalesce("exp_average_value", F.lit(0.0))
    sums = [F.sum(end).alias(end) for end in ends] + [F.sum(value * F.col(end)).alias(f"value_{end}") for end in ends]
    totals = scored.groupBy("channel").agg(F.count("*").alias("n_customers"), *sums)
    start = customers.agg(F.max(C.LAST_DATE)).first()[0] + datetime.timedelta(days=C.AS_OF_LAG_DAYS)
    before = lambda prefix, w: F.col(f"{prefix}until_{w - 1}") if w > 1 else F.lit(0.0)
    rows = [
        F.struct(
            F.lit(w).alias("week"), F.lit(start + datetime.timedelta(days=7 * (w - 1))).alias("week_start"), "n_customers",
            (F.col(f"until_{w}") - before("", w)).alias("expected_orders"),
            (F.col(f"value_until_{w}") - before("value_", w)).alias("expected_revenue"),
        )
        for w in range(1, weeks + 1)
    ]
    return totals.select("channel", F.inline(F.array(*rows))).select("*", *_parameters(purchases, spend))


def _mean_ranks(rows: DataFrame, value: str) -> DataFrame:
    """Each value with the mean of the positions that it takes up in ascending order."""
    return rank_first(rows, value, "customer_id", "rank").groupBy(value).agg(F.avg("rank").alias(f"{value}_rank"))


def spend_independence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of customers' order counts with their average order value, plain and by rank.

    The spend model takes for granted that there is none.
    """
    known = durable(lifetime_features(valid_snapshot(spark, base_dir)).where("monetary_cltv_avg is not null").select(*FEATURE_COLUMNS))
    ranked = known
    for value in ("frequency", "monetary_cltv_avg"):
        ranked = ranked.join(_mean_ranks(known, value), value)
    varied = (F.min("frequency") < F.max("frequency")) & (F.min("monetary_cltv_avg") < F.max("monetary_cltv_avg"))
    return ranked.agg(
        F.count("*").alias("n_customers"),
        F.when(varied, F.corr("frequency", "monetary_cltv_avg")).alias("pearson"),
        F.when(varied, F.corr("frequency_rank", "monetary_cltv_avg_rank")).alias("spearman"),
    )
