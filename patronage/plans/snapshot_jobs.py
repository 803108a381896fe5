"""Jobs over the customer snapshot: load, prepare, profile and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import config as C
from patronage.operators import distributions, profile, reports
from patronage.operators.outliers import cap_outliers as cap_columns
from patronage.operators.outliers import outlier_fences as fence_table
from patronage.operators.prepare import prepare_customers as prepare
from patronage.operators.ranking import global_row_number, rank_first
from patronage.plans.common import prepared_snapshot, valid_snapshot
from patronage.session import new_output_path
from patronage.sources.snapshot import load_shoppers as split_load
from patronage.sources.snapshot import read_shoppers
from patronage.sources.tables import write_table

PREPARED_NUMERIC = [*C.CHANNEL_COLUMNS, C.TOTAL_ORDER, C.TOTAL_VALUE]


def load_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid snapshot; invalid rows go to a quarantine table with their reason.

    Writes both tables and returns the stored typed snapshot.
    """
    loaded = split_load(spark, base_dir)
    write_table(loaded.quarantine, new_output_path(spark, "shoppers_quarantine"))
    return write_table(loaded.valid, new_output_path(spark, "shoppers_typed"))


def prepare_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid snapshot with typed dates and total orders and spend per customer."""
    return prepare(valid_snapshot(spark, base_dir))


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape of the typed snapshot: position, type, row and non-null counts per column."""
    return profile.table_info(valid_snapshot(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the snapshot as stored."""
    return profile.null_profile(read_shoppers(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles, max of the prepared snapshot's numeric columns."""
    return profile.describe_numeric(prepared_snapshot(spark, base_dir), PREPARED_NUMERIC)


def describe_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tail percentiles of the prepared snapshot's numeric columns."""
    return profile.describe_percentiles(prepared_snapshot(spark, base_dir), PREPARED_NUMERIC)


def approx_describe_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate tail percentiles in one bounded-memory pass."""
    return profile.approx_describe_percentiles(
        prepared_snapshot(spark, base_dir), PREPARED_NUMERIC
    )


def distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and exact number of distinct customer keys of the stored snapshot."""
    return profile.distinct_count(read_shoppers(spark, base_dir), C.KEY)


def channel_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per shopping channel (exact text), most common first."""
    return reports.value_counts(read_shoppers(spark, base_dir), C.CHANNEL)


def category_string_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per category-interest string (whole text), most common first."""
    return reports.value_counts(read_shoppers(spark, base_dir), C.CATEGORIES)


def channel_summary_of(prepared: DataFrame) -> DataFrame:
    return (
        prepared.where(F.col(C.CHANNEL).isNotNull())
        .groupBy(C.CHANNEL)
        .agg(
            F.count(C.TOTAL_ORDER).alias("total_order_count"),
            F.coalesce(F.sum(C.TOTAL_ORDER), F.lit(0.0)).alias("total_order_sum"),
            F.count(F.lit(1)).alias("master_id_count"),
            F.coalesce(F.sum(C.TOTAL_VALUE), F.lit(0.0)).alias("total_value_sum"),
            F.avg(C.TOTAL_VALUE).alias("total_value_mean"),
        )
        .orderBy(C.CHANNEL)
    )


def channel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: customers, order count and total, and total and mean spend."""
    return channel_summary_of(prepared_snapshot(spark, base_dir))


def analysis_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest order day of the valid snapshot and the analysis date two days later."""
    return valid_snapshot(spark, base_dir).agg(
        F.max(C.LAST_DATE).alias("latest_order_date"),
        F.date_add(F.max(C.LAST_DATE), C.AS_OF_LAG_DAYS).alias("as_of_date"),
    )


def histogram_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of lifetime online spend."""
    return distributions.histogram_fixed(read_shoppers(spark, base_dir), C.VALUE_ONLINE, 10)


def histogram_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of lifetime online spend with a data-driven bin count."""
    return distributions.histogram_auto(read_shoppers(spark, base_dir), C.VALUE_ONLINE)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of lifetime online spend."""
    return distributions.box_summary(read_shoppers(spark, base_dir), C.VALUE_ONLINE)


def _top(spark, base_dir, metric, other, k=10):
    prepared = prepared_snapshot(spark, base_dir).where(F.col(metric).isNotNull())
    top = reports.top_k(prepared, [F.col(metric).desc(), F.col(C.KEY).asc()], k)
    return top.select(F.col("rank").cast("int"), C.KEY, metric, other, C.CHANNEL)


def top_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime spend."""
    return _top(spark, base_dir, C.TOTAL_VALUE, C.TOTAL_ORDER)


def top_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the most lifetime orders."""
    return _top(spark, base_dir, C.TOTAL_ORDER, C.TOTAL_VALUE)


def rank_customers_by_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's position by lifetime spend, highest first, nulls last."""
    prepared = prepared_snapshot(spark, base_dir).select(C.KEY, C.TOTAL_VALUE)
    ranked, _ = global_row_number(
        prepared, [F.col(C.TOTAL_VALUE).desc_nulls_last(), F.col(C.KEY).asc()], "position"
    )
    return ranked.select(C.KEY, C.TOTAL_VALUE, "position")


def rank_first_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique ascending rank by total orders, ties by customer key; null orders unranked."""
    df = valid_snapshot(spark, base_dir).select(
        C.KEY, (F.col(C.ORDERS_ONLINE) + F.col(C.ORDERS_OFFLINE)).alias("frequency")
    )
    return rank_first(df, "frequency", C.KEY, "freq_rank").select(C.KEY, "frequency", "freq_rank")


def outlier_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fences from the 1st and 99th percentiles of the four channel columns."""
    return fence_table(valid_snapshot(spark, base_dir))


def cap_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four channel columns with values beyond their fences capped."""
    return cap_columns(valid_snapshot(spark, base_dir)).select(C.KEY, *C.CHANNEL_COLUMNS)


def profile_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of the stored snapshot, with channel, category and spend side tables.

    Writes the per-column profile, the channel and category value counts, and the
    ten-bin histogram and box summary of online spend; returns the profile.
    """
    raw = read_shoppers(spark, base_dir)
    write_table(reports.value_counts(raw, C.CHANNEL), new_output_path(spark, "profile_channel_counts"))
    write_table(
        reports.value_counts(raw, C.CATEGORIES), new_output_path(spark, "profile_category_counts")
    )
    summary = write_table(profile.column_summary(raw), new_output_path(spark, "profile_columns"))
    spend = summary.where(F.col("column_name") == C.VALUE_ONLINE).first()
    write_table(
        distributions.histogram_fixed(raw, C.VALUE_ONLINE, 10, span=(spend["min"], spend["max"])),
        new_output_path(spark, "profile_online_value_histogram"),
    )
    write_table(
        distributions.box_summary(raw, C.VALUE_ONLINE, quartiles=[spend[q] for q in ("p25", "p50", "p75")]),
        new_output_path(spark, "profile_online_value_box"),
    )
    return summary.orderBy("position")


def describe_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, extremes and percentiles of the prepared snapshot's date columns."""
    return profile.describe_dates(prepared_snapshot(spark, base_dir))
