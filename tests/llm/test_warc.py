"""Archive files are read back, and every made-up damage to a replica is located."""

import glob
import gzip

import pytest
from pyspark.sql import functions as F

from patronage.llm import warc
from patronage.llm.warc import audit, key_ranges, read_archive, records_of, write_archive


@pytest.fixture
def pages(spark):
    rows = [(i, f"https://example.org/{i}", f"<p>{i} é\r\n\r\nWARC {'x' * (i * 37 % 900)}</p>", 0) for i in range(300)]
    rows += [(None, None, None, 0), (7, "https://example.org/7", "", 0), (7, "https://example.org/7", "", 0)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, file int")


def test_records_are_read_back(spark, pages, tmp_path):
    write_archive(pages, str(tmp_path / "a"), records=100)
    found = read_archive(spark, str(tmp_path / "a")).collect()
    assert len(found) == 303 and {r["uri"] for r in found} == {r["url"] or "" for r in pages.collect()}
    for name in glob.glob(str(tmp_path / "a" / "part-*")):
        with gzip.open(name, "rb") as f:
            data = f.read()
        assert all(data[a : a + 5] == b"WARC/" and data[: a + n].endswith(b"\r\n\r\n") for a, n, _ in records_of(data))
        assert sum(n for _, n, _ in records_of(data)) == len(data)


def test_damage_is_located(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "LEAF_BYTES", 1000)
    monkeypatch.setattr(warc, "FANOUT", 3)
    write_archive(pages, str(tmp_path / "a"), records=100)
    first = read_archive(spark, str(tmp_path / "a"))
    assert audit(first, first).count() == 0
    changed = pages.replace({"https://example.org/42": "https://example.org/4Z"}).where("page_id is null or page_id != 299")
    write_archive(changed, str(tmp_path / "b"), records=100)
    found = {(r["uri"], r["problem"]) for r in audit(first, read_archive(spark, str(tmp_path / "b"))).collect()}
    assert ("https://example.org/42", "altered") in found and ("https://example.org/299", "missing") in found
    assert len(found) == 2
    write_archive(pages.limit(0), str(tmp_path / "c"))
    assert read_archive(spark, str(tmp_path / "c")).count() == 0


def test_large_replicas_differ_only_in_damaged_records(spark, tmp_path, monkeypatch):
    # Made-up pages, more per partition than Spark samples to deal them out by range.
    pages = spark.range(0, 60_000, 1, 2).selectExpr("id page_id", "concat('https://example.org/', id) url", "'<p>a' html")
    changed = pages.selectExpr("page_id", "url", "if(page_id % 10000 = 7, '<p>b', html) html")
    monkeypatch.setattr(warc, "RANGE_BYTES", 2_000_000)
    ranges = key_ranges(pages)
    assert ranges.count() == 9
    for table, name in ((pages, "a"), (changed, "b")):
        write_archive(table, str(tmp_path / name), ranges=ranges)
    found = audit(*(read_archive(spark, str(tmp_path / name)) for name in "ab")).collect()
    assert sorted((r["uri"], r["problem"]) for r in found) == [(f"https://example.org/{i}0007", "altered") for i in range(1, 6)] + [
        ("https://example.org/7", "altered")]


def test_unreadable_header_ends_at_the_next_record():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [x[:2] for x in records_of(record + b"?" + record[1:] + record)] == [(0, 38), (38, 38), (76, 38)]


def test_versions_share_their_files_and_large_pages_make_small_ones(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 9000)
    monkeypatch.setattr(warc, "RANGE_BYTES", 50_000)
    changed = F.when(F.col("page_id") == 42, "made-up damage").otherwise(F.col("html"))
    write_archive(pages, str(tmp_path / "a"), versions={"one": F.col("html"), "two": changed})
    one, two = (read_archive(spark, str(tmp_path / "a" / f"version={v}")) for v in ("one", "two"))
    assert one.count() == two.count() == 303
    assert one.groupBy("file").count().agg({"count": "max"}).first()[0] <= 9
    assert {r["uri"] for r in audit(one, two).collect()} >= {"https://example.org/42"}
