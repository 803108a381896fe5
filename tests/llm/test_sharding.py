"""Shards are balanced, numbered without gaps, and grow by moving rows into the new shard only."""

import pytest
from pyspark.sql import functions as F

from patronage.llm.sharding import shard_rows, write_shards


@pytest.mark.parametrize("shards", [1, 2, 40, 300])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    now = {r["doc_id"]: r for r in shard_rows(rows, shards, task_rows=50).collect()}
    then = {r["doc_id"]: r["shard"] for r in shard_rows(rows, shards + 1).collect()}
    assert len(now) == 5000
    assert all(then[k] == r["grown_shard"] and r["grown_shard"] in (r["shard"], shards) for k, r in now.items())
    moved = sum(r["grown_shard"] == shards for r in now.values())
    assert abs(moved - 5000 / (shards + 1)) < 5 * (5000 / (shards + 1)) ** 0.5
    slots = {}
    for r in now.values():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards)) and max(map(len, slots.values())) < 5000 / shards + 6 * (5000 / shards) ** 0.5


def test_odd_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame(
        [(1, "a", 9, "x"), (1, "a", 9, "x"), (1, "b", 8, "y"), (None, None, 7, None)], "doc_id long, text string, slot int, part string"
    )
    found = shard_rows(rows, 4)
    assert found.columns == ["doc_id", "text", "part", "shard", "slot", "grown_shard"]
    kept = found.collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "", r["part"] or "") for r in kept) == [(0, "", ""), (1, "a", "x"), (1, "a", "x"), (1, "b", "y")]
    assert len({r["shard"] for r in kept if r["doc_id"]}) == 1 and len({(r["shard"], r["slot"]) for r in kept}) == 4
    assert shard_rows(rows.limit(0), 4).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    write_shards(rows, str(tmp_path / "s"), 7)
    back = spark.read.parquet(str(tmp_path / "s"))
    assert back.select("doc_id", "text").exceptAll(rows).count() == 0 and back.count() == 500
    assert len(list((tmp_path / "s").glob("shard=*"))) == 7
