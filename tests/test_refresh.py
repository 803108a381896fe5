"""Refreshing the customer snapshot step by step while the order log grows."""

import os

import pytest
from pyspark.sql import functions as F

from patronage.plans.common import valid_snapshot
from patronage.plans.order_jobs import order_totals, refresh_snapshot_upsert
from patronage.sources.order_log import read_purchases, refresh_snapshot

from .helpers import assert_frames_match


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshes_of_a_growing_log_equal_one_refresh(spark, data_root, tmp_path, scale):
    source, base = os.path.join(data_root, scale), str(tmp_path)
    spark.read.parquet(f"{source}/shoppers.parquet").write.parquet(f"{base}/shoppers.parquet")
    log = read_purchases(spark, source)
    middle, latest = log.select(F.expr("percentile_approx(ingested_at, 0.8)"), F.max("ingested_at")).first()
    log.where(F.col("ingested_at") <= F.lit(middle)).write.parquet(f"{base}/purchases.parquet")

    def check() -> set:
        whole = refresh_snapshot(valid_snapshot(spark, base), order_totals(spark, base)).toPandas()
        refreshed = refresh_snapshot_upsert(spark, base)
        assert_frames_match(refreshed.toPandas(), whole)
        return set(refreshed.inputFiles())

    first = check()
    # Made up for the test: an order known before moves to another customer and gets a new amount.
    moved = log.where((F.col("ingested_at") <= F.lit(middle)) & F.col("master_id").isNotNull()).orderBy(F.desc("order_ts")).limit(1)
    moved = moved.withColumns({"master_id": F.lit("another"), "amount": F.lit(1.0), "ingested_at": F.lit(latest)})
    log.where(F.col("ingested_at") > F.lit(middle)).unionByName(moved).write.mode("append").parquet(f"{base}/purchases.parquet")
    assert check() != first
    # Nothing has arrived since.
    check()
