"""Jobs that follow customers over time: campaign response, segment history, monthly refresh, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage import config as C
from patronage.operators.audience import (
    LOYAL_CATEGORIES,
    LOYAL_SEGMENTS,
    WINBACK_CATEGORIES,
    WINBACK_SEGMENTS,
    category_match,
)
from patronage.operators.lifetime import FEATURE_COLUMNS, lifetime_features
from patronage.operators.rfm import label_segments, rfm_scores_by_group, rfm_segmented
from patronage.plans.clv_jobs import fit_models, input_hash, score_lifetime_value, stored_models
from patronage.plans.common import segmented_snapshot, stored_segment_rules, valid_snapshot
from patronage.plans.order_jobs import order_totals, refresh_snapshot_upsert
from patronage.session import durable, new_output_path
from patronage.sources.order_log import (
    MONEY,
    customer_months,
    customer_order_totals,
    month_end_metrics_of,
)
from patronage.sources.snapshot import load_shoppers
from patronage.sources.tables import write_table


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders of known customers, with the columns these jobs need."""
    return order_totals(spark, base_dir).where(F.col(C.KEY).isNotNull())


def campaign_response_job(spark: SparkSession, base_dir: str, days: int | None = None) -> DataFrame:
    """Later orders of each campaign audience beside the other customers of the same segment.

    Counts orders placed after the snapshot's latest order day, for ``days`` days if given.
    """
    segment = F.col("segment")
    audience = (
        F.when(segment.isin(*LOYAL_SEGMENTS) & category_match(C.CATEGORIES, LOYAL_CATEGORIES), "loyal")
        .when(segment.isin(*WINBACK_SEGMENTS) & category_match(C.CATEGORIES, WINBACK_CATEGORIES), "winback")
        .otherwise("none")
    )
    customers = segmented_snapshot(spark, base_dir, keep=[C.CATEGORIES]).where(segment.isNotNull())
    snapshot_day = valid_snapshot(spark, base_dir).select(F.max(C.LAST_DATE)).scalar()
    day = F.col(C.ORDER_TS).cast("date")
    later = _orders(spark, base_dir).where(day > snapshot_day)
    if days is not None:
        later = later.where(day <= F.date_add(snapshot_day, days))
    bought = later.groupBy(C.KEY).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col(C.AMOUNT).cast(MONEY)).alias("spend")
    )
    totals = (
        customers.select(C.KEY, "segment", audience.alias("audience"))
        .join(bought, C.KEY, "left")
        .groupBy("segment", "audience")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count("orders").alias("n_buyers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("n_orders"),
            F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("revenue"),
        )
    )
    return totals.withColumns(
        {
            "buyer_share": F.col("n_buyers") / F.col("n_customers"),
            "revenue_per_customer": F.col("revenue") / F.col("n_customers"),
        }
    )


def segment_runs(scored: DataFrame) -> DataFrame:
    """Unbroken runs of month ends with the same segment, per customer, with validity dates."""
    by_customer = Window.partitionBy(C.KEY).orderBy("month_end")
    changed = ~F.col("segment").eqNullSafe(F.lag("segment").over(by_customer))
    return (
        scored.select(C.KEY, "month_end", "segment", changed.cast("int").alias("__changed"))
        .withColumn("__run", F.sum("__changed").over(by_customer))
        .groupBy(C.KEY, "__run", "segment")
        .agg(F.min("month_end").alias("valid_from"), F.count(F.lit(1)).alias("n_month_ends"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(C.KEY).orderBy("valid_from")))
        .select(C.KEY, "segment", "valid_from", "valid_to", "n_month_ends")
    )


def month_end_segments(monthly: DataFrame) -> DataFrame:
    """Each customer's segment at the end of every month with orders, from customers' monthly orders.

    Month ends that cannot be scored, because quantile edges repeat, are left out.
    """
    metrics = month_end_metrics_of(monthly, quiet_months=False)
    return label_segments(rfm_scores_by_group(metrics, "month_end")).where(
        F.col("recency_score").isNotNull() & F.col("monetary_score").isNotNull()
    )


def segment_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's RFM segments over time; writes the segment history table."""
    scored = month_end_segments(customer_months(_orders(spark, base_dir)))
    return write_table(segment_runs(scored), new_output_path(spark, "segment_history"))


def revenue_by_past_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month's buyers, orders and revenue by the segment customers were in before the month began.

    Customers without an earlier order count as "new".  Months without an earlier scored
    month end are left out.
    """
    monthly = durable(customer_months(_orders(spark, base_dir)))
    scored = month_end_segments(monthly).select(C.KEY, "month_end", "segment")
    # Both month tables have a row per calendar month.
    months = monthly.select("month").distinct().join(F.broadcast(scored.select("month_end").distinct()), F.expr("month_end < month"))
    months = durable(months.groupBy("month").agg(F.max("month_end").alias("month_end")))
    before = scored.join(F.broadcast(months), "month_end").select(C.KEY, "month", "segment")
    bought = monthly.join(F.broadcast(months.select("month")), "month").select(C.KEY, "month", "n_orders", "spend")
    # Split by customer, a customer's rows stay side by side and take little room.
    both = before.unionByName(bought, allowMissingColumns=True).repartition(C.KEY).groupBy(C.KEY, "month").agg(
        *[F.max(c).alias(c) for c in ("segment", "n_orders", "spend")]
    )
    totals = both.groupBy("month", F.coalesce("segment", F.lit("new")).alias("segment")).agg(
        F.count("segment").alias("customers"), F.count("n_orders").alias("n_buyers"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
        F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    size = F.when(F.col("segment") != "new", F.col("customers")).alias("segment_customers")
    return totals.select("month", "segment", size, "n_buyers", "n_orders", "revenue")


def monthly_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge new orders into the snapshot and show each customer's change of segment and value tier.

    Both sets are scored with the models fitted to the snapshot before the merge; a
    stored fit to the same customers is used again.  Writes the rescored customers.
    """
    before = valid_snapshot(spark, base_dir)
    after = refresh_snapshot_upsert(spark, base_dir)
    rules = stored_segment_rules(spark, base_dir)

    def segments(snapshot: DataFrame, name: str) -> DataFrame:
        return rfm_segmented(snapshot, rules=rules).select(C.KEY, F.col("segment").alias(name))

    def features(snapshot: DataFrame) -> DataFrame:
        return durable(lifetime_features(snapshot).select(*FEATURE_COLUMNS))

    known = features(before)
    models = stored_models(spark, "clv_tier_job", input_hash(known)) or fit_models(spark, known, "clv_tier_job")
    values_before = score_lifetime_value(known, models).select(
        F.col("customer_id").alias(C.KEY), F.col("segment").alias("tier_before")
    )
    values_after = score_lifetime_value(features(after), models).select(
        F.col("customer_id").alias(C.KEY), F.col("segment").alias("tier_after"), F.col("clv").alias("clv_after")
    )
    changes = (
        segments(after, "segment_after")
        .join(segments(before, "segment_before").withColumn("known", F.lit(True)), C.KEY, "left")
        .join(values_before, C.KEY, "left")
        .join(values_after, C.KEY, "left")
        .select(
            C.KEY, F.col("known").isNull().alias("is_new"), "segment_before", "segment_after",
            "tier_before", "tier_after", "clv_after",
        )
    )
    return write_table(changes, new_output_path(spark, "customers_rescored"))


def snapshot_problems(snapshot: DataFrame, quarantine: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose logged orders the snapshot does not account for, one row per problem.

    ``orders`` are current orders; those after the snapshot's latest order day are not
    compared.  Customers with a quarantined snapshot row are left out.
    """
    day = F.col(C.ORDER_TS).cast("date")
    logged = customer_order_totals(orders.where(day <= snapshot.select(F.max(C.LAST_DATE)).scalar()))
    logged = logged.join(quarantine.select(C.KEY), C.KEY, "left_anti")
    both = logged.alias("log").join(snapshot.withColumn("known", F.lit(True)).alias("snap"), C.KEY, "left")

    def problem(name: str, excess: Column) -> Column:
        return F.struct(F.lit(name).alias("problem"), excess.cast("double").alias("excess"))

    def above(column: str) -> Column:
        return F.col(f"log.{column}") - F.col(f"snap.{column}")

    def money_above(column: str) -> Column:
        return F.round(F.round(F.col(f"log.{column}"), 2) - F.round(F.col(f"snap.{column}"), 2), 2)

    n_logged = F.col(f"log.{C.ORDERS_ONLINE}") + F.col(f"log.{C.ORDERS_OFFLINE}")
    problems = F.array(
        problem("missing_customer", F.when(F.col("known").isNull(), n_logged)),
        problem("early_order", F.datediff(f"snap.{C.FIRST_DATE}", f"log.{C.FIRST_DATE}")),
        problem("late_order", F.datediff(f"log.{C.LAST_DATE}", f"snap.{C.LAST_DATE}")),
        problem("online_orders", above(C.ORDERS_ONLINE)),
        problem("offline_orders", above(C.ORDERS_OFFLINE)),
        problem("online_value", money_above(C.VALUE_ONLINE)),
        problem("offline_value", money_above(C.VALUE_OFFLINE)),
    )
    return both.select(C.KEY, F.inline(F.filter(problems, lambda p: p["excess"] > 0)))


def reconcile_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the stored snapshot against the order log before scoring."""
    loaded = load_shoppers(spark, base_dir)
    return snapshot_problems(loaded.valid, loaded.quarantine, _orders(spark, base_dir))
