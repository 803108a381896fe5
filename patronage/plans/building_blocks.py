"""Single-operator jobs: each applies one building block of the pipelines to the stored tables.

They make every step of the segmentation and lifetime-value pipelines
runnable and checkable on its own: projections, totals, date parsing, elapsed
time, order value, codes and labels, filters, joins, counts, sorts and
head/tail samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import config as C
from patronage.functions.dates import elapsed_days, elapsed_weeks
from patronage.operators import audience as aud
from patronage.operators import bgnbd
from patronage.operators.clv import add_lifetime_value
from patronage.operators.prepare import channel_totals as add_totals
from patronage.operators.prepare import parse_date_columns as parse_dates
from patronage.operators.profile import column_summary, describe_percentiles, sample_values
from patronage.operators.reports import value_counts as counts_of
from patronage.plans.common import prepared_snapshot, segmented_snapshot, valid_snapshot
from patronage.plans.snapshot_jobs import PREPARED_NUMERIC
from patronage.sources.snapshot import read_shoppers

SAMPLE_ROWS = 10


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export an audience's ids as a headed CSV folder and return what was written."""
    from patronage.plans.rfm_jobs import export_audience_ids

    return export_audience_ids(spark, base_dir)


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape, types, nulls, statistics and first and last values of every column of the stored snapshot."""
    raw = read_shoppers(spark, base_dir)
    return column_summary(raw).join(sample_values(raw, C.KEY), "column_name")


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the key, dates and totals of the prepared snapshot, renamed for the lifetime model."""
    return prepared_snapshot(spark, base_dir).select(
        F.col(C.KEY).alias("customer_id"), C.FIRST_DATE, C.LAST_DATE, C.TOTAL_ORDER, C.TOTAL_VALUE
    )


def channel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total orders and spend across both channels for every valid customer."""
    return add_totals(valid_snapshot(spark, base_dir)).select(C.KEY, C.TOTAL_ORDER, C.TOTAL_VALUE)


def parse_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored snapshot row with each ``*date*`` column parsed strictly (invalid text becomes null)."""
    return parse_dates(read_shoppers(spark, base_dir))


def elapsed_days_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days and weeks from first to latest order, and days to the analysis date, per valid customer."""
    valid = valid_snapshot(spark, base_dir)
    as_of = valid.select(F.date_add(F.max(C.LAST_DATE), C.AS_OF_LAG_DAYS)).scalar()
    return valid.select(
        C.KEY,
        elapsed_days(F.col(C.LAST_DATE), F.col(C.FIRST_DATE)).alias("active_days"),
        elapsed_weeks(F.col(C.LAST_DATE), F.col(C.FIRST_DATE)).alias("active_weeks"),
        elapsed_days(as_of, F.col(C.LAST_DATE)).alias("days_since_last_order"),
    )


def average_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per order of every valid customer; null without orders."""
    return prepared_snapshot(spark, base_dir).select(
        C.KEY, F.try_divide(F.col(C.TOTAL_VALUE), F.col(C.TOTAL_ORDER)).alias("average_order_value")
    )


def rf_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recency-frequency code of every valid customer."""
    return segmented_snapshot(spark, base_dir).select(C.KEY, "RF_SCORE")


def regex_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes labelled by the stored ordered regular-expression rules."""
    from patronage.plans.rfm_jobs import segment_by_rule_table

    return segment_by_rule_table(spark, base_dir)


def filter_rf_code(spark: SparkSession, base_dir: str, code: str = "55") -> DataFrame:
    """Customers with one recency-frequency code (default the best, 55)."""
    return segmented_snapshot(spark, base_dir).where(F.col("RF_SCORE") == F.lit(code)).select(
        C.KEY, "RF_SCORE", "segment", "recency", "frequency", "monetary"
    )


def filter_repeat_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid customers with more than one lifetime order."""
    return prepared_snapshot(spark, base_dir).where(F.col(C.TOTAL_ORDER) > 1).select(
        C.KEY, C.TOTAL_ORDER, C.TOTAL_VALUE
    )


def filter_category(spark: SparkSession, base_dir: str, patterns=aud.WINBACK_CATEGORIES) -> DataFrame:
    """Valid customers whose category string contains any of the patterns (case-sensitive)."""
    return valid_snapshot(spark, base_dir).where(aud.category_match(C.CATEGORIES, patterns)).select(
        C.KEY, C.CATEGORIES
    )


def filter_segments(spark: SparkSession, base_dir: str, segments=aud.WINBACK_SEGMENTS) -> DataFrame:
    """Customers in any of the given segments."""
    return segmented_snapshot(spark, base_dir).where(F.col("segment").isin(list(segments))).select(
        C.KEY, "segment"
    )


def join_customer_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments joined with each customer's category string on the customer key (null keys match)."""
    segments = segmented_snapshot(spark, base_dir).select(C.KEY, "segment")
    attrs = valid_snapshot(spark, base_dir).select(F.col(C.KEY).alias("__k"), C.CATEGORIES)
    return segments.join(attrs, segments[C.KEY].eqNullSafe(attrs["__k"]), "inner").select(
        C.KEY, "segment", C.CATEGORIES
    )


def join_clv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime features left-joined with the lifetime value table on the customer id."""
    from patronage.plans.clv_jobs import TEST_SPEND_PARAMS, _features

    features = _features(spark, base_dir).select(
        "customer_id", "recency_cltv_weekly", "T_weekly", "frequency", "monetary_cltv_avg"
    )
    value = add_lifetime_value(features, bgnbd.DEFAULT_PARAMS, TEST_SPEND_PARAMS).select(
        "customer_id", "clv"
    )
    return features.join(value, "customer_id", "left")


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per segment, most common first."""
    return counts_of(segmented_snapshot(spark, base_dir), "segment")


def exact_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1st and 99th percentiles and the median of the prepared numeric columns."""
    return describe_percentiles(prepared_snapshot(spark, base_dir), PREPARED_NUMERIC, [0.01, 0.99])


def rank_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique ascending rank by total orders, ties by customer key."""
    from patronage.plans.snapshot_jobs import rank_first_frequency

    return rank_first_frequency(spark, base_dir)


def sort_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with a six-month purchase forecast, highest first (nulls last, then key)."""
    from patronage.plans.clv_jobs import _features, sales_forecast_of

    forecast = sales_forecast_of(_features(spark, base_dir), bgnbd.DEFAULT_PARAMS)
    return forecast.select("customer_id", "exp_sales_6_month").orderBy(
        F.col("exp_sales_6_month").desc_nulls_last(), F.col("customer_id").asc()
    )


def head_rows(spark: SparkSession, base_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` stored snapshot rows in key order."""
    return read_shoppers(spark, base_dir).orderBy(F.col(C.KEY).asc_nulls_last()).limit(n)


def tail_rows(spark: SparkSession, base_dir: str, n: int = SAMPLE_ROWS) -> DataFrame:
    """The last ``n`` stored snapshot rows in key order, listed in that order."""
    last = read_shoppers(spark, base_dir).orderBy(F.col(C.KEY).desc_nulls_first()).limit(n)
    return last.orderBy(F.col(C.KEY).asc_nulls_last())
