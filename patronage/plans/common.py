"""Shared inputs of the jobs: the typed snapshot, its preparation, RFM scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.prepare import prepare_customers
from patronage.operators.rfm import rfm_segmented, rules_from_table
from patronage.sources.snapshot import load_shoppers
from patronage.sources.tables import read_table


def valid_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed valid rows of the stored snapshot."""
    return load_shoppers(spark, base_dir).valid


def prepared_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows with dates typed and channel totals added."""
    return prepare_customers(valid_snapshot(spark, base_dir))


def stored_segment_rules(spark: SparkSession, base_dir: str) -> list[tuple[str, str]]:
    return rules_from_table(read_table(spark, base_dir, "segment_rules"))


def segmented_snapshot(
    spark: SparkSession, base_dir: str, rules=None, keep=(), as_of=None
) -> DataFrame:
    """RFM metrics, scores, code and segment of every valid customer."""
    kwargs = {"keep": keep, "as_of": as_of}
    if rules is not None:
        kwargs["rules"] = rules
    return rfm_segmented(valid_snapshot(spark, base_dir), **kwargs)
