"""Lifetime-value jobs: features, model reports, fits, lifetime value and tiers."""

from __future__ import annotations

import datetime
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronage import config as C
from patronage.operators import bgnbd, gamma_gamma
from patronage.operators.clv import TIER_LABELS, add_lifetime_value, value_tiers
from patronage.operators.lifetime import FEATURE_COLUMNS
from patronage.operators.lifetime import lifetime_features as features_of
from patronage.operators.model_fits import BGNBD_PENALIZER, GAMMA_GAMMA_PENALIZER, bgnbd_fit_by_group
from patronage.operators.model_fits import bgnbd_fit as fit_bgnbd
from patronage.operators.model_fits import gamma_gamma_fit as fit_gamma_gamma
from patronage.operators.reports import counts_over_labels, top_k
from patronage.plans.common import segmented_snapshot, valid_snapshot
from patronage.session import durable, new_output_path, output_root
from patronage.sources.snapshot import load_shoppers as split_load
from patronage.sources.tables import write_table

# Gamma-Gamma parameters used by the fixed-parameter reports.
TEST_SPEND_PARAMS = gamma_gamma.GammaGammaParams(6.0, 4.0, 15.0)



def _x():
    return F.col("frequency")


def _tx():
    return F.col("recency_cltv_weekly")


def _age():
    return F.col("T_weekly")


def _m():
    return F.col("monetary_cltv_avg")


def lifetime_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly lifetime model inputs of repeat buyers, from capped totals."""
    return features_of(valid_snapshot(spark, base_dir)).select(*FEATURE_COLUMNS)


def _features(spark, base_dir, keep=()) -> DataFrame:
    return features_of(valid_snapshot(spark, base_dir), keep=keep)


def bgnbd_log_likelihood_of(features: DataFrame, params=bgnbd.DEFAULT_PARAMS) -> DataFrame:
    rows = features.where(_x().isNotNull() & _tx().isNotNull() & _age().isNotNull())
    ll = bgnbd.log_likelihood("frequency", "recency_cltv_weekly", "T_weekly", *params)
    return rows.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum(ll).alias("log_likelihood"),
        F.avg(ll).alias("mean_log_likelihood"),
    )


def bgnbd_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean BG/NBD log-likelihood at the default parameters."""
    return bgnbd_log_likelihood_of(_features(spark, base_dir))


def gamma_gamma_log_likelihood_of(features: DataFrame, params=TEST_SPEND_PARAMS) -> DataFrame:
    rows = features.where(_x().isNotNull() & _m().isNotNull() & (_m() > 0))
    ll = gamma_gamma.log_likelihood("frequency", "monetary_cltv_avg", *params)
    return rows.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum(ll).alias("log_likelihood"),
        F.avg(ll).alias("mean_log_likelihood"),
    )


def gamma_gamma_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean Gamma-Gamma log-likelihood at the test parameters."""
    return gamma_gamma_log_likelihood_of(_features(spark, base_dir))


def expected_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected purchases in the next one and four weeks per customer."""
    return bgnbd.with_expected_purchases(
        _features(spark, base_dir), {"exp_1_week": 1.0, "exp_4_week": 4.0}, bgnbd.DEFAULT_PARAMS
    ).select("customer_id", "exp_1_week", "exp_4_week")


def probability_alive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each repeat buyer is still active, at the default BG/NBD parameters.

    Low values among customers with many past orders mark win-back candidates.
    """
    return bgnbd.with_probability_alive(_features(spark, base_dir), bgnbd.DEFAULT_PARAMS).select(
        "customer_id", "frequency", "recency_cltv_weekly", "T_weekly", "p_alive"
    )


def sales_forecast_of(features: DataFrame, params) -> DataFrame:
    """Adds expected purchases over three and six months of four weeks."""
    return bgnbd.with_expected_purchases(
        features, {"exp_sales_3_month": 4.0 * 3, "exp_sales_6_month": 4.0 * 6}, params
    )


def sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected purchases over the next three and six months per customer."""
    return sales_forecast_of(_features(spark, base_dir), bgnbd.DEFAULT_PARAMS).select(
        "customer_id", "exp_sales_3_month", "exp_sales_6_month"
    )


def frequency_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against expected customers per purchase count at the default parameters."""
    return bgnbd.frequency_calibration(_features(spark, base_dir), bgnbd.DEFAULT_PARAMS)


def expected_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected average order value per customer at the test spend parameters."""
    return _features(spark, base_dir).select(
        "customer_id",
        gamma_gamma.expected_order_value("frequency", "monetary_cltv_avg", *TEST_SPEND_PARAMS).alias("exp_average_value"),
    )


def _clv_fixed(spark, base_dir, keep=()) -> DataFrame:
    return add_lifetime_value(
        _features(spark, base_dir, keep=keep), bgnbd.DEFAULT_PARAMS, TEST_SPEND_PARAMS
    )


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-month discounted lifetime value per customer at fixed model parameters."""
    return _clv_fixed(spark, base_dir).select("customer_id", "clv")


def _tiers(spark, base_dir) -> DataFrame:
    clv = durable(_clv_fixed(spark, base_dir).select("customer_id", "clv"))
    return value_tiers(clv, "clv", "segment")


def clv_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartile value tiers D, C, B, A of the fixed-parameter lifetime value."""
    return _tiers(spark, base_dir)


def tier_summary_of(tiers: DataFrame) -> DataFrame:
    stats = (
        tiers.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("clv").alias("clv_mean"),
            F.min("clv").alias("clv_min"),
            F.max("clv").alias("clv_max"),
        )
    )
    counts = counts_over_labels(tiers, "segment", TIER_LABELS)
    return counts.join(stats.drop("n"), "segment", "left").select(
        "segment", "n", "clv_mean", "clv_min", "clv_max"
    )


def clv_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum lifetime value per tier, all four tiers listed."""
    return tier_summary_of(_tiers(spark, base_dir))


def top_by_clv_of(tiers: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k(
        tiers.where(F.col("clv").isNotNull()), [F.col("clv").desc(), F.col("customer_id").asc()], k
    )
    return ranked.select(F.col("rank").cast("int"), "customer_id", "clv", "segment")


def top_by_clv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty customers with the highest lifetime value, with their tier."""
    return top_by_clv_of(_tiers(spark, base_dir))


def clv_by_rfm_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, mean and total lifetime value and value share per RFM segment."""
    clv = _clv_fixed(spark, base_dir).select("customer_id", "clv")
    segments = segmented_snapshot(spark, base_dir).select(
        F.col(C.KEY).alias("customer_id"), "segment"
    )
    joined = clv.join(segments, "customer_id").where(
        F.col("clv").isNotNull() & F.col("segment").isNotNull()
    )
    per_segment = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("clv").alias("clv_mean"),
        F.sum("clv").alias("clv_sum"),
    )
    from pyspark.sql import Window

    # The per-segment table has one row per segment; the share is taken over it.
    return per_segment.withColumn(
        "clv_share", F.col("clv_sum") / F.sum("clv_sum").over(Window.partitionBy())
    ).orderBy("segment")


def clv_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, mean and total lifetime value and value share per main channel.

    Channel text is trimmed and lower-cased, so case and blank variants are one
    channel; compares the value of app, web and store customers.
    """
    from pyspark.sql import Window

    clv = _clv_fixed(spark, base_dir).select("customer_id", "clv")
    channels = valid_snapshot(spark, base_dir).select(
        F.col(C.KEY).alias("customer_id"), F.lower(F.trim(F.col(C.CHANNEL))).alias("channel")
    )
    joined = clv.join(channels, "customer_id").where(
        F.col("clv").isNotNull() & F.col("channel").isNotNull()
    )
    per_channel = joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("clv").alias("clv_mean"),
        F.sum("clv").alias("clv_sum"),
    )
    # The per-channel table has one row per channel; the share is taken over it.
    return per_channel.withColumn(
        "clv_share", F.col("clv_sum") / F.sum("clv_sum").over(Window.partitionBy())
    ).orderBy("channel")


def bgnbd_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised BG/NBD fit over all repeat buyers; stores the parameters."""
    fit = fit_bgnbd(_features(spark, base_dir))
    return write_table(fit.withColumn("penalizer", F.lit(BGNBD_PENALIZER)), new_output_path(spark, "bgnbd_params")).select(
        "r", "alpha", "a", "b", "n_customers", "objective"
    )


def gamma_gamma_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised Gamma-Gamma fit over repeat buyers; stores the parameters and the q <= 1 flag."""
    fit = fit_gamma_gamma(_features(spark, base_dir))
    return write_table(fit.withColumn("penalizer", F.lit(GAMMA_GAMMA_PENALIZER)), new_output_path(spark, "gamma_gamma_params")).select(
        "p", "q", "v", "n_customers", "objective", "q_le_1"
    )


def bgnbd_fit_per_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One BG/NBD fit per normalised shopping channel, all channels in the same jobs."""
    feats = _features(spark, base_dir, keep=[F.lower(F.trim(F.col(C.CHANNEL))).alias("channel")])
    return bgnbd_fit_by_group(feats, "channel")


CLV_COLUMNS = [
    "customer_id", "recency_cltv_weekly", "T_weekly", "frequency", "monetary_cltv_avg",
    "exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "clv", "segment",
]


# One row per fit of both models; ``input_hash`` tells which customers' features it was fitted to.
MODEL_SCHEMA = (
    "r double, alpha double, a double, b double, bgnbd_penalizer double, bgnbd_objective double,"
    " p double, q double, v double, gamma_gamma_penalizer double, gamma_gamma_objective double,"
    " input_hash string, fitted_at timestamp"
)
PARAMETERS = ["r", "alpha", "a", "b", "p", "q", "v"]


def input_hash(features: DataFrame) -> str | None:
    """An order-free hash of the model inputs."""
    return features.agg(
        F.sum(F.xxhash64(*FEATURE_COLUMNS).cast("decimal(38,0)")).cast("string")
    ).first()[0]


def fit_models(spark: SparkSession, features: DataFrame, name: str) -> Row:
    """Fit both models to ``features`` and store their parameters among the fits called ``name``."""
    bg = fit_bgnbd(features, penalizer=BGNBD_PENALIZER).first()
    gg = fit_gamma_gamma(features, penalizer=GAMMA_GAMMA_PENALIZER).first()
    fit = (
        bg["r"], bg["alpha"], bg["a"], bg["b"], BGNBD_PENALIZER, bg["objective"],
        gg["p"], gg["q"], gg["v"], GAMMA_GAMMA_PENALIZER, gg["objective"],
        input_hash(features), datetime.datetime.now(datetime.timezone.utc),
    )
    return write_table(spark.createDataFrame([fit], MODEL_SCHEMA), new_output_path(spark, f"{name}_models")).first()


def stored_models(spark: SparkSession, name: str, fitted_to: str | None = None) -> Row | None:
    """The latest stored fit called ``name``, or None.

    ``fitted_to`` keeps only fits to the features with this hash.
    """
    runs = os.path.join(output_root(spark), f"{name}_models", "run-*")
    try:
        fits = spark.read.schema(MODEL_SCHEMA).parquet(runs)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if fitted_to is not None:
        fits = fits.where(F.col("input_hash") == fitted_to)
    return fits.orderBy(F.desc("fitted_at")).first()


def score_lifetime_value(features: DataFrame, models: Row) -> DataFrame:
    """Add forecasts, expected order value, lifetime value and tier at the stored parameters."""
    bg = bgnbd.BgNbdParams(*[models[n] for n in PARAMETERS[:4]])
    gg = gamma_gamma.GammaGammaParams(*[models[n] for n in PARAMETERS[4:]])
    scored = sales_forecast_of(features, bg).withColumn(
        "exp_average_value", gamma_gamma.expected_order_value("frequency", "monetary_cltv_avg", *gg)
    )
    return value_tiers(durable(add_lifetime_value(scored, bg, gg)), "clv", "segment")


def fitted_lifetime_value(spark: SparkSession, features: DataFrame, name: str) -> DataFrame:
    """Fit both models to ``features``, store the parameters, add forecasts, value and tier."""
    features = durable(features)
    return score_lifetime_value(features, fit_models(spark, features, name))


def clv_score_stored_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every repeat buyer with the models that :func:`clv_tier_job` stored last.

    Nothing is fitted unless no fit is stored yet.
    """
    features = durable(_features(spark, base_dir).select(*FEATURE_COLUMNS))
    models = stored_models(spark, "clv_tier_job") or fit_models(spark, features, "clv_tier_job")
    used = [F.lit(models[n]).cast("double").alias(n) for n in PARAMETERS]
    return score_lifetime_value(features, models).select(*CLV_COLUMNS, *used)


def clv_tier_mix_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per main channel and value tier, all four tiers listed for each channel.

    Tiers are those of all customers; shows which channels bring top-tier ones.
    """
    channel = F.lower(F.trim(F.col(C.CHANNEL))).alias("channel")
    tiers = fitted_lifetime_value(spark, _features(spark, base_dir, keep=[channel]), "clv_tier_mix")
    counts = tiers.where(F.col("channel").isNotNull() & F.col("segment").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("channel_customers"),
        F.array(
            *[F.struct(F.lit(t).alias("segment"), F.count_if(F.col("segment") == t).alias("n_customers")) for t in TIER_LABELS]
        ).alias("tiers"),
    )
    return counts.select("channel", "channel_customers", F.inline("tiers")).select(
        "channel", "segment", "n_customers", "channel_customers",
        (F.col("n_customers") / F.col("channel_customers")).alias("channel_share"),
    )


def clv_tier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the raw snapshot: cap, fit both models, forecast, value and tier every repeat buyer.

    Writes the quarantine, both fitted parameter sets and the lifetime value table.
    """
    loaded = split_load(spark, base_dir)
    write_table(loaded.quarantine, new_output_path(spark, "shoppers_quarantine"))
    features = features_of(loaded.valid).select(*FEATURE_COLUMNS)
    result = fitted_lifetime_value(spark, features, "clv_tier_job")
    return write_table(result.select(*CLV_COLUMNS), new_output_path(spark, "lifetime_value"))
