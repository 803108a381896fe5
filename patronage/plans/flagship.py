"""Segment profile over a generic order table.

Rolls an order table (one row per order: customer key, order timestamp, order
total) up per customer into recency, frequency and monetary value, scores and
segments every customer exactly as the snapshot pipeline does, and reports
each segment's size and mean metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import config as C
from patronage.operators.reports import group_means
from patronage.operators.rfm import label_segments, rfm_scores, rules_from_table
from patronage.sources.tables import read_table


def orders_rollup(
    orders: DataFrame,
    customer: str = "o_custkey",
    order_ts: str = "o_orderdate",
    amount: str = "o_totalprice",
) -> DataFrame:
    """Per non-null customer: ``last_order_date``, ``frequency`` (rows) and ``monetary``.

    Money is summed as a decimal so the sum does not depend on row order.
    """
    return (
        orders.where(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.max(F.col(order_ts).cast("date")).alias(C.LAST_DATE),
            F.count(F.lit(1)).cast("double").alias("frequency"),
            F.coalesce(F.sum(F.col(amount).cast("decimal(38,6)")), F.lit(0))
            .cast("double")
            .alias("monetary"),
        )
    )


def segment_profile_from_orders(orders: DataFrame, rules) -> DataFrame:
    """Segment sizes and mean recency, frequency and monetary value."""
    rolled = orders_rollup(orders)
    as_of = rolled.select(F.date_add(F.max(C.LAST_DATE), C.AS_OF_LAG_DAYS)).scalar()
    metrics = rolled.select(
        F.col("o_custkey"),
        F.datediff(as_of, F.col(C.LAST_DATE)).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )
    segmented = label_segments(rfm_scores(metrics, key="o_custkey"), rules)
    return group_means(segmented, "segment", ["recency", "frequency", "monetary"])


def entry_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment profile of the shared ``orders`` table, named by ``segment_rules``."""
    rules = rules_from_table(read_table(spark, base_dir, "segment_rules"))
    return segment_profile_from_orders(read_table(spark, base_dir, "orders"), rules)
