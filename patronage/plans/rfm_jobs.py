"""RFM jobs: metrics, scores, segments, their reports and campaign audiences."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage import config as C
from patronage.operators import audience as aud
from patronage.operators import reports
from patronage.operators.binning import quantile_bins as edge_bins
from patronage.operators.binning import rank_bins as rank_binned
from patronage.operators.rfm import (
    ALL_RF_CODES,
    SEGMENT_NAMES,
    label_segments,
    rfm_metrics as metrics_of,
    rfm_scores as scores_of,
    rfm_scores_by_group,
)
from patronage.plans.common import segmented_snapshot, stored_segment_rules, valid_snapshot
from patronage.session import new_output_path
from patronage.sources.csv_io import export_csv
from patronage.sources.snapshot import load_shoppers as split_load
from patronage.sources.tables import write_table

SEGMENTED_COLUMNS = [
    C.KEY, "recency", "frequency", "monetary",
    "recency_score", "frequency_score", "monetary_score", "RF_SCORE", "segment",
]


def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency in days, lifetime orders and lifetime spend of every valid customer."""
    return metrics_of(valid_snapshot(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every valid customer."""
    return scores_of(metrics_of(valid_snapshot(spark, base_dir))).select(
        C.KEY, "recency_score", "frequency_score", "monetary_score"
    )


def approx_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency and monetary quintile scores from approximate edges (one bounded-memory pass)."""
    from patronage.operators.rfm import approx_rfm_scores as approx_scores

    return approx_scores(metrics_of(valid_snapshot(spark, base_dir))).select(
        C.KEY, "recency_score", "monetary_score"
    )


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency-frequency code and segment name of every valid customer."""
    return segmented_snapshot(spark, base_dir).select(C.KEY, "RF_SCORE", "segment")


def segment_by_rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments named by the stored rule table instead of the built-in rules."""
    rules = stored_segment_rules(spark, base_dir)
    scored = scores_of(metrics_of(valid_snapshot(spark, base_dir)))
    return label_segments(scored, rules).select(C.KEY, "RF_SCORE", "segment")


def rf_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per recency-frequency code, all 25 codes listed."""
    return reports.counts_over_labels(
        segmented_snapshot(spark, base_dir), "RF_SCORE", ALL_RF_CODES
    )


def score_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per score 1..5 of each of the three RFM scores (15 rows)."""
    scored = scores_of(metrics_of(valid_snapshot(spark, base_dir)))
    names = ["recency_score", "frequency_score", "monetary_score"]
    long = scored.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("score_name"), F.col(n).alias("score")) for n in names])
        )
    )
    labels = spark.createDataFrame(
        [(n, s, i * 5 + s) for i, n in enumerate(names) for s in range(1, 6)],
        "score_name string, score int, __order int",
    )
    observed = long.where(F.col("score").isNotNull()).groupBy("score_name", "score").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        labels.join(observed, ["score_name", "score"], "left")
        .select("score_name", "score", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "__order")
        .orderBy("__order")
        .drop("__order")
    )


def segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers in each of the ten segments, empty ones listed with 0."""
    return reports.counts_over_labels(segmented_snapshot(spark, base_dir), "segment", SEGMENT_NAMES)


def rfm_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each segment."""
    return reports.group_means(
        segmented_snapshot(spark, base_dir), "segment", ["recency", "frequency", "monetary"]
    )


def _with_categories(spark, base_dir, rules=None) -> DataFrame:
    return segmented_snapshot(spark, base_dir, rules=rules, keep=[C.CATEGORIES, C.CHANNEL])


def audience_loyal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champions and loyal customers interested in the women's category."""
    return aud.audience(_with_categories(spark, base_dir), aud.LOYAL_SEGMENTS, aud.LOYAL_CATEGORIES)


def audience_winback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hibernating, must-not-lose and new customers interested in children's or men's."""
    return aud.audience(
        _with_categories(spark, base_dir), aud.WINBACK_SEGMENTS, aud.WINBACK_CATEGORIES
    )


def audience_by_rules(
    spark: SparkSession,
    base_dir: str,
    segments=aud.LOYAL_SEGMENTS,
    patterns=aud.LOYAL_CATEGORIES,
) -> DataFrame:
    """Audience of any segment set and any literal category substrings."""
    return aud.audience(_with_categories(spark, base_dir), segments, patterns)


def quantile_bins(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Spend deciles by quantile edges; equal spend shares a bin."""
    metrics = metrics_of(valid_snapshot(spark, base_dir)).select(C.KEY, "monetary")
    return edge_bins(metrics, "monetary", k, "bin")


def rank_bins(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Order-count deciles of near-equal size, ties split by customer key."""
    df = valid_snapshot(spark, base_dir).select(
        C.KEY, (F.col(C.ORDERS_ONLINE) + F.col(C.ORDERS_OFFLINE)).alias("frequency")
    )
    return rank_binned(df, "frequency", C.KEY, k, "bin").select(C.KEY, "frequency", "bin")


def rfm_campaign_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segmented customers with segments named by the stored rule table."""
    rules = stored_segment_rules(spark, base_dir)
    return segmented_snapshot(spark, base_dir, rules=rules, keep=[C.CATEGORIES])


def rfm_campaign_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and segment every valid customer, export and build the campaign audiences.

    Writes the quarantine, the segmented customer table, the loyal audience's
    ids as a headed CSV folder and the win-back audience; returns the
    segmented table.
    """
    loaded = split_load(spark, base_dir)
    write_table(loaded.quarantine, new_output_path(spark, "shoppers_quarantine"))
    rules = stored_segment_rules(spark, base_dir)
    from patronage.operators.rfm import rfm_segmented

    segmented = write_table(
        rfm_segmented(loaded.valid, rules=rules, keep=[C.CATEGORIES]),
        new_output_path(spark, "rfm_segmented"),
    )
    loyal = aud.audience(segmented, aud.LOYAL_SEGMENTS, aud.LOYAL_CATEGORIES)
    export_csv(loyal, new_output_path(spark, "audience_loyal_csv"), [C.KEY])
    write_table(
        aud.audience(segmented, aud.WINBACK_SEGMENTS, aud.WINBACK_CATEGORIES),
        new_output_path(spark, "audience_winback"),
    )
    return segmented.select(*SEGMENTED_COLUMNS)


def export_audience_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the loyal women's-category audience ids as a headed CSV folder; return them."""
    segmented = rfm_campaign_table(spark, base_dir)
    path = new_output_path(spark, "audience_loyal_ids")
    export_csv(aud.audience(segmented, aud.LOYAL_SEGMENTS, aud.LOYAL_CATEGORIES), path, [C.KEY])
    return spark.read.option("header", True).schema(T.StructType([T.StructField(C.KEY, T.StringType())])).csv(path)


def best_and_worst_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with code 55 (best) or 11 (worst) and their RFM metrics."""
    segmented = rfm_campaign_table(spark, base_dir)
    return segmented.where(F.col("RF_SCORE").isin("55", "11")).select(
        C.KEY, "RF_SCORE", "segment", "recency", "frequency", "monetary"
    )


def segment_channel_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per (shopping channel as stored, segment)."""
    segmented = segmented_snapshot(spark, base_dir, keep=[C.CHANNEL])
    return (
        segmented.where(F.col(C.CHANNEL).isNotNull() & F.col("segment").isNotNull())
        .groupBy(C.CHANNEL, "segment")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy(C.CHANNEL, "segment")
    )


def channel_switchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose latest order used another channel than their main one, per segment.

    One row per (segment, main channel, latest channel) with the two channels
    different after case and blank normalisation, with the customers in it
    and their share of all customers of the segment.  Sizes cross-channel
    campaigns: who in each segment is drifting from store to app, or back.
    """
    segmented = segmented_snapshot(spark, base_dir, keep=[C.CHANNEL, C.LAST_CHANNEL])
    return reports.channel_switches(segmented, C.CHANNEL, C.LAST_CHANNEL)


def category_tokens(column: str):
    """Distinct category tokens of a ``[A, B]`` string: brackets removed, split, trimmed."""
    inner = F.regexp_replace(F.regexp_replace(F.col(column), r"^\[", ""), r"\]$", "")
    tokens = F.transform(F.split(inner, ",", -1), lambda t: F.trim(t))
    return F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))


def category_token_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers interested in each category token, per segment."""
    segmented = segmented_snapshot(spark, base_dir, keep=[C.CATEGORIES])
    return (
        segmented.where(F.col("segment").isNotNull() & F.col(C.CATEGORIES).isNotNull())
        .select("segment", F.explode(category_tokens(C.CATEGORIES)).alias("token"))
        .groupBy("segment", "token")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy("segment", "token")
    )


def rfm_scores_per_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM scores computed within each normalised shopping channel."""
    metrics = metrics_of(valid_snapshot(spark, base_dir), keep=[C.CHANNEL]).withColumn(
        "channel", F.lower(F.trim(F.col(C.CHANNEL)))
    ).where(F.col("channel").isNotNull())
    scored = rfm_scores_by_group(metrics.persist(StorageLevel.MEMORY_AND_DISK), "channel")
    return scored.select(C.KEY, "channel", "recency_score", "frequency_score", "monetary_score")
