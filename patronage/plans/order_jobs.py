"""Jobs over the raw order log: current versions, validation, snapshots and models from orders."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import config as C
from patronage.functions.dates import elapsed_weeks
from patronage.operators import bgnbd
from patronage.operators.lifetime import lifetime_features_from_totals
from patronage.operators.model_fits import BGNBD_PENALIZER
from patronage.operators.model_fits import bgnbd_fit as fit_bgnbd
from patronage.operators.profile import approx_distinct_count
from patronage.operators.rfm import (
    SEGMENT_RULES,
    label_segments,
    rfm_metrics,
    rfm_scores,
    rfm_scores_by_group,
)
from patronage.plans.clv_jobs import fitted_lifetime_value
from patronage.plans.common import valid_snapshot
from patronage.session import durable, new_output_path, state_path
from patronage.sources.order_log import (
    TOTALS_COLUMNS,
    cohort_activity,
    current_orders,
    month_end_rfm_metrics,
    read_purchases,
    refresh_customers,
    refresh_snapshot,
    snapshot_from_orders,
    store_segment_mix,
    validate_orders,
)
from patronage.sources.tables import table_path, write_table

# Default earlier cut-off day of the segment migration report.
MIGRATION_CUTOFF = datetime.date(2023, 12, 31)


def dedup_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every order; writes the deduplicated order table."""
    current = current_orders(read_purchases(spark, base_dir))
    return write_table(current, new_output_path(spark, "purchases_current"))


def validate_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows that break a rule, with the first rule broken.

    Writes the passing rows to the clean order table and the failures to a
    quarantine table; returns the failures.
    """
    passing, failing = validate_orders(read_purchases(spark, base_dir))
    write_table(passing, new_output_path(spark, "purchases_clean"))
    return write_table(failing, new_output_path(spark, "purchases_quarantine"))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with the columns that customer totals need; baskets are not read."""
    return current_orders(read_purchases(spark, base_dir), TOTALS_COLUMNS)


def snapshot_from_purchases(spark: SparkSession, base_dir: str, until=None) -> DataFrame:
    """One snapshot row per customer rolled up from the order log; writes the snapshot table."""
    log = read_purchases(spark, base_dir)
    snap = snapshot_from_orders(current_orders(log, [*TOTALS_COLUMNS, C.ORDER_CATEGORIES]), until=until)
    return write_table(snap, new_output_path(spark, "snapshot_from_purchases"))


# One row per stored refresh: the snapshot it belongs to, the latest ``ingested_at`` it has seen, and its folder.
REFRESH_SCHEMA = "snapshot string, seen timestamp_ntz, path string, written_at timestamp"


def refresh_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge orders after the snapshot's latest order day into the typed snapshot.

    Each run starts from the last stored refresh and merges the customers whose orders
    arrived since, keyed by ``master_id``, into a new version of the table.  A version
    counts once it is listed among the refreshes, so a run that failed leaves the last one
    in force.  A newly delivered snapshot starts afresh.
    """
    snapshot, log = valid_snapshot(spark, base_dir), read_purchases(spark, base_dir)
    refreshes = os.path.join(state_path(spark, "shoppers_refreshes", table_path(base_dir, "purchases")), "list")
    spark.createDataFrame([], REFRESH_SCHEMA).write.mode("ignore").json(refreshes)
    row_hash = F.xxhash64(*sorted(snapshot.columns)).cast("decimal(38,0)")
    identity = snapshot.agg(F.concat_ws("/", F.count("*"), F.sum(row_hash))).first()[0]
    seen = log.agg(F.max(C.INGESTED_AT)).first()[0]
    stored = spark.read.schema(REFRESH_SCHEMA).json(refreshes).where(F.col("snapshot") == identity)
    last = stored.orderBy(F.desc("written_at")).first()
    if last is None or last["seen"] is None:
        merged = refresh_snapshot(snapshot, order_totals(spark, base_dir))
    else:
        previous = spark.read.parquet(last["path"])
        merged = refresh_customers(snapshot, previous, log.select(*TOTALS_COLUMNS), last["seen"])
    path = new_output_path(spark, "shoppers_refreshed")
    result = write_table(merged, path)
    listed = spark.createDataFrame([(identity, seen, path, datetime.datetime.now(datetime.timezone.utc))], REFRESH_SCHEMA)
    listed.coalesce(1).write.mode("append").json(refreshes)
    return result


def rfm_of_snapshot(snap: DataFrame) -> DataFrame:
    """RFM metrics, scores and segments of a snapshot rolled up from orders."""
    metrics = rfm_metrics(snap)
    return label_segments(rfm_scores(metrics), SEGMENT_RULES)


def rfm_from_purchases(spark: SparkSession, base_dir: str, until=None) -> DataFrame:
    """RFM scores and segments straight from the order log."""
    snap = durable(snapshot_from_orders(order_totals(spark, base_dir), until=until))
    return rfm_of_snapshot(snap).select(
        C.KEY, "recency", "frequency", "monetary",
        "recency_score", "frequency_score", "monetary_score", "segment",
    )


def segment_migration(
    spark: SparkSession, base_dir: str, before=MIGRATION_CUTOFF, after=None
) -> DataFrame:
    """Customers per (segment at an earlier cut-off, segment now); 'absent' if not yet a customer."""
    current = durable(order_totals(spark, base_dir))
    then = rfm_of_snapshot(durable(snapshot_from_orders(current, until=before))).select(
        C.KEY, F.col("segment").alias("segment_before")
    )
    now = rfm_of_snapshot(durable(snapshot_from_orders(current, until=after))).select(
        C.KEY, F.col("segment").alias("segment_after")
    )
    return (
        now.join(then, C.KEY, "left")
        .select(F.coalesce("segment_before", F.lit("absent")).alias("segment_before"), "segment_after")
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy("segment_before", "segment_after")
    )


def rfm_segment_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per RFM segment at every month end of the order log.

    Each month end is scored on its own, as if the snapshot had been rolled
    up from the orders placed up to that day: quantile edges and frequency
    ranks are taken within the month end.  ``segment_share`` is the
    segment's share of the customers at that month end; a month end whose
    edges repeat cannot be scored and counts its customers under a null
    segment.  Shows segments growing and shrinking over time.
    """
    from pyspark.sql import Window

    current = order_totals(spark, base_dir)
    scored = label_segments(rfm_scores_by_group(month_end_rfm_metrics(current), "month_end"), SEGMENT_RULES)
    per_segment = scored.groupBy("month_end", "segment").agg(
        F.count(F.lit(1)).alias("n_customers")
    )
    # One row per (month end, segment): the month total is a window over that table.
    month_total = F.sum("n_customers").over(Window.partitionBy("month_end"))
    return per_segment.withColumn(
        "segment_share", F.col("n_customers") / month_total
    ).orderBy("month_end", "segment")


def cohort_retention_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again in each later month.

    One row per (cohort month, months since the first order) in which at
    least one cohort customer ordered; whether newer customers stay as long
    as older ones.
    """
    current = current_orders(read_purchases(spark, base_dir), [C.KEY, C.ORDER_TS])
    return cohort_activity(current).orderBy("cohort_month", "months_since")


def store_customer_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, store orders and spend per (store, RFM segment) from the order log.

    Segments are those of the snapshot rolled up from all current orders;
    compares stores by the value of the customers they serve.
    """
    current = durable(current_orders(read_purchases(spark, base_dir), [*TOTALS_COLUMNS, C.STORE_CODE]))
    segments = rfm_of_snapshot(durable(snapshot_from_orders(current))).select(C.KEY, "segment")
    return store_segment_mix(current, segments).orderBy(C.STORE_CODE, "segment")


def clv_from_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime value and tiers from the order log, with both models fitted to it."""
    snap = durable(snapshot_from_orders(order_totals(spark, base_dir)))
    features = lifetime_features_from_totals(snap)
    result = fitted_lifetime_value(spark, features, "clv_from_purchases")
    return write_table(
        result.select(
            "customer_id", "frequency", "recency_cltv_weekly", "T_weekly", "monetary_cltv_avg",
            "clv", "segment",
        ),
        new_output_path(spark, "lifetime_value_from_purchases"),
    )


def clv_tier_migration(
    spark: SparkSession, base_dir: str, before=MIGRATION_CUTOFF, after=None
) -> DataFrame:
    """Repeat buyers per (value tier at an earlier cut-off, value tier now).

    Both models are fitted afresh at each cut-off to the snapshot rolled up
    from the orders up to it, and tiers are the quartiles of that cut-off's
    lifetime value.  A customer who was not yet a repeat buyer at the earlier
    cut-off is counted under ``absent``.  Shows which customers rose into the
    top tier and which slipped, for retention budgets.
    """
    current = durable(order_totals(spark, base_dir))

    def tiers_at(until, name: str, column: str) -> DataFrame:
        snap = durable(snapshot_from_orders(current, until=until))
        scored = fitted_lifetime_value(spark, lifetime_features_from_totals(snap), name)
        return scored.select("customer_id", F.col("segment").alias(column))

    then = tiers_at(before, "clv_tier_migration_before", "tier_before")
    now = tiers_at(after, "clv_tier_migration_after", "tier_after")
    return (
        now.join(then, "customer_id", "left")
        .select(F.coalesce("tier_before", F.lit("absent")).alias("tier_before"), "tier_after")
        .groupBy("tier_before", "tier_after")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy("tier_before", "tier_after")
    )


def holdout_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, float]:
    """Purchase-model inputs up to the snapshot day, later orders per customer, and the weeks they span."""
    cutoff = valid_snapshot(spark, base_dir).select(F.max(C.LAST_DATE)).first()[0]
    current = durable(
        current_orders(read_purchases(spark, base_dir), [C.KEY, C.ORDER_TS]).where(F.col(C.KEY).isNotNull())
    )
    day = F.col(C.ORDER_TS).cast("date")
    horizon_end = current.select(F.max(day)).first()[0]
    as_of = cutoff + datetime.timedelta(days=C.AS_OF_LAG_DAYS)
    per_customer = current.groupBy(C.KEY).agg(
        F.count_if(day <= F.lit(cutoff)).alias("x"),
        F.min(F.when(day <= F.lit(cutoff), day)).alias("__first"),
        F.max(F.when(day <= F.lit(cutoff), day)).alias("__last"),
        F.count_if((day > F.lit(cutoff)) & (day <= F.lit(horizon_end))).alias("actual_holdout"),
    ).where(F.col("x") > 0)
    features = durable(
        per_customer.select(
            C.KEY, "x", "actual_holdout",
            F.col("x").cast("double").alias("frequency"),
            elapsed_weeks(F.col("__last"), F.col("__first")).alias("recency_cltv_weekly"),
            elapsed_weeks(F.lit(as_of), F.col("__first")).alias("T_weekly"),
        )
    )
    return features, (horizon_end - cutoff).days / 7.0


def clv_holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit BG/NBD on orders up to the snapshot day and compare predicted with later purchases.

    Writes a one-row summary of total predicted against total actual holdout purchases.
    """
    features, weeks = holdout_features(spark, base_dir)
    # The model is fitted to repeat buyers; every customer with calibration orders is scored.
    fit = write_table(
        fit_bgnbd(features.where(F.col("x") > 1)).withColumn("penalizer", F.lit(BGNBD_PENALIZER)),
        new_output_path(spark, "holdout_bgnbd_params"),
    ).first()
    params = bgnbd.BgNbdParams(fit["r"], fit["alpha"], fit["a"], fit["b"])
    scored = bgnbd.with_expected_purchases(features, {"predicted_holdout": weeks}, params).select(
        C.KEY, F.col("x").cast("long"), F.col("actual_holdout").cast("long"), "predicted_holdout"
    )
    scored = write_table(scored, new_output_path(spark, "holdout_predictions"))
    write_table(
        scored.agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("actual_holdout").alias("actual_total"),
            F.sum("predicted_holdout").alias("predicted_total"),
        ),
        new_output_path(spark, "holdout_summary"),
    )
    return scored


def bgnbd_penalizer_selection(
    spark: SparkSession, base_dir: str, penalizers=(0.0001, 0.001, 0.01, 0.1)
) -> DataFrame:
    """Fit the purchase model with each penalizer and choose the one that predicts later orders best.

    Fits see only the orders up to the snapshot day.  The smallest root mean squared
    error wins, then the smaller penalizer; its parameters are stored.
    """
    features, weeks = holdout_features(spark, base_dir)
    buyers = features.where(F.col("x") > 1)
    error = F.col("predicted") - F.col("actual_holdout")
    tried = []
    for penalizer in penalizers:
        fit = fit_bgnbd(buyers, penalizer=penalizer).first()
        params = bgnbd.BgNbdParams(fit["r"], fit["alpha"], fit["a"], fit["b"])
        totals = bgnbd.with_expected_purchases(buyers, {"predicted": weeks}, params).agg(
            F.sum("actual_holdout"), F.sum("predicted"), F.sqrt(F.avg(error * error))
        )
        tried.append((float(penalizer), fit["n_customers"], *params, fit["objective"], *totals.first()))
    best = min(tried, key=lambda row: (row[-1], row[0]))
    result = spark.createDataFrame(
        [(*row, row is best) for row in tried],
        "penalizer double, n_customers long, r double, alpha double, a double, b double, objective double,"
        " actual_total long, predicted_total double, rmse double, chosen boolean",
    )
    write_table(result.where("chosen"), new_output_path(spark, "selected_bgnbd_params"))
    return result


def holdout_by_clv_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against actual holdout purchases per lifetime-value tier.

    The holdout predictions are those of :func:`clv_holdout_evaluation`
    (BG/NBD fitted to the orders up to the snapshot day, scored over the
    later orders).  Tiers are the value tiers of the same calibration orders,
    with both models fitted to them; customers with calibration orders but
    no repeat purchase have no tier and count under ``untiered``.  Shows
    where the lifetime model over- or under-forecasts.
    """
    scored = clv_holdout_evaluation(spark, base_dir)
    cutoff = valid_snapshot(spark, base_dir).select(F.max(C.LAST_DATE)).first()[0]
    snap = durable(snapshot_from_orders(order_totals(spark, base_dir), until=cutoff))
    tiers = fitted_lifetime_value(
        spark, lifetime_features_from_totals(snap), "holdout_tiers"
    ).select(F.col("customer_id").alias(C.KEY), F.col("segment").alias("tier"))
    return (
        scored.join(tiers, C.KEY, "left")
        .withColumn("tier", F.coalesce("tier", F.lit("untiered")))
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("actual_holdout").alias("actual_total"),
            F.sum("predicted_holdout").alias("predicted_total"),
        )
        .withColumn("predicted_to_actual", F.try_divide(F.col("predicted_total"), F.col("actual_total")))
        .orderBy("tier")
    )


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct ordering customers."""
    return approx_distinct_count(read_purchases(spark, base_dir), C.KEY, rsd=0.01)
