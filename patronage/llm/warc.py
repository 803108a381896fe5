"""Web archives: writing WARC files, and auditing replicas with hash trees.

An audit hashes every record of an archive file and builds a tree over ordered offset
ranges: a node covers a range of bytes and hashes its children's hashes.  Two replicas
are compared from the roots down; only ranges whose hashes differ are opened, so
locating a few damaged records touches a few branches.
"""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import stored

# Every record ends with two line ends.
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 5000
# A task writes the files of one key range, of about so many bytes before compression.
RANGE_BYTES = 32 << 20
# Readers take a file as one value, so a file of the largest records stays below this.
FILE_BYTES = 1 << 30
# A leaf range of the tree covers so many bytes, and a node so many ranges of the level below.
LEAF_BYTES = 1 << 16
FANOUT = 16
RECORDS = "file string, offset long, length long, uri string, sha256 string"


def warc_record(uri: Column, body: Column, record_id: Column) -> Column:
    """A WARC 1.1 resource record as text, without its final line ends.

    Null addresses and bodies count as empty; line ends in an address become blanks.
    """
    body = F.coalesce(body, F.lit(""))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\n"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce(uri, F.lit("")), r"[\r\n]+", " ")),
        F.lit("Content-Type: text/html\r\n"),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body,
    )


def key_ranges(pages: DataFrame, key: str = "page_id", uri: str = "url", body: str = "html") -> DataFrame:
    """Cut a table's keys into ranges of similar size, stored as the first key (``start``) of each but the lowest.

    Spark samples the keys anew each time it deals rows out by range, so replicas only
    get the same files if the ranges are found once and used for all of them.
    """
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in (uri, body)), F.lit(300)).cast("long")
    count = -(-(pages.agg(F.sum(size)).first()[0] or 0) // RANGE_BYTES)
    keys = pages.select(F.col(key).alias("start")).where("start is not null")
    dealt = keys.repartitionByRange(max(count, 1), "start")
    starts = dealt.groupBy(F.spark_partition_id().alias("range")).agg(F.min("start").alias("start"))
    return stored(starts.orderBy("start").offset(1).select("start"), "key-ranges")


def write_archive(
    pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", body: str = "html",
    records: int = RECORDS_PER_FILE, ranges: DataFrame | None = None, versions: dict[str, Column] | None = None,
) -> None:
    """Write pages as compressed WARC files to a new folder, ordered by ``key``, at most ``records`` per file.

    No file reaches over the end of a key range.  Replicas that are to be audited need the
    same ``ranges``, from :func:`key_ranges`; the same pages then give the same files up to
    their names' random part.  Without ``ranges`` they are found for this table alone.  With
    ``versions``, the pages are dealt out once and written several times, each time with
    another body, to folders named ``version=<name>``.

    Null values are written as empty ones, repeated rows are all written, and an empty table
    gives files without records.  Very large pages make files of fewer records.  Other
    columns are not read.
    """
    ranges = key_ranges(pages, key, uri, body) if ranges is None else ranges
    # One key per RANGE_BYTES of pages: 3 million for 100 TB.
    starts = np.array(sorted(r["start"] for r in ranges.collect()))

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        found = pd.Series(0, keys.index)
        known = keys.notna()
        found[known] = np.searchsorted(starts, keys[known].to_numpy(starts.dtype), "right")
        return found

    largest = pages.agg(F.max(F.octet_length(body))).first()[0] or 0
    bodies = versions or {"": F.col(body)}
    each = F.array(*(F.struct(F.lit(name).alias("version"), text.alias("body")) for name, text in bodies.items()))
    dealt = pages.select(key, uri, body).repartitionById(len(starts) + 1, number(F.col(key)) if len(starts) else F.lit(0))
    ordered = dealt.select(F.col(key).alias("key"), F.col(uri).alias("uri"), F.inline(each)).sortWithinPartitions("version", "key", "uri", "body")
    text = ordered.select("version", warc_record(F.col("uri"), F.col("body"), F.col("key")).alias("value"))
    writer = (text if versions else text.select("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer = writer.option("maxRecordsPerFile", max(1, min(records, FILE_BYTES // (largest + 1))))
    (writer.partitionBy("version") if versions else writer).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder's files: file, offset, length, address, and the SHA-256 of the record's bytes.

    Files are told apart by name, without the random part that Spark gives them.  A record
    whose header can't be read reaches up to the next one that can.
    """
    files = spark.read.format("binaryFile").load(path)
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    return files.select(name.alias("file"), "content").mapInArrow(_records, RECORDS)


def records_of(content: memoryview) -> list[tuple[int, int, str]]:
    """Offset, length and address of each record of a WARC file."""
    data, out, at = bytes(content), [], 0
    while at < len(data):
        body = data.find(b"\r\n\r\n", at) + 4
        fields = {}
        if data.startswith(b"WARC/", at) and body > 3:
            for line in data[at:body].split(b"\r\n")[1:]:
                name, _, value = line.partition(b":")
                fields[name.lower()] = value.strip()
        length = fields.get(b"content-length", b"")
        end = body + int(length) + 4 if length.isdigit() else -1
        if end < 0 or data[end - 4 : end] != b"\r\n\r\n":
            following = data.find(b"\r\n\r\nWARC/", at + 1)
            end = len(data) if following < 0 else following + 4
        end = min(end, len(data))
        out.append((at, end - at, fields.get(b"warc-target-uri", b"").decode("utf-8", "replace")))
        at = end
    return out


def _records(batches):
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            data = content.as_buffer().to_pybytes()
            data = memoryview(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data)
            rows = [(name.as_py(), a, n, uri, hashlib.sha256(data[a : a + n]).hexdigest()) for a, n, uri in records_of(data)]
            if rows:
                types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                names = ["file", "offset", "length", "uri", "sha256"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of a tree over each file's records, leaves first, each stored.

    A level holds ``file``, ``node`` (the number of its offset range) and ``hash``.  The
    last level has one node per file.
    """
    joined = lambda order: F.sha2(
        F.array_join(F.transform(F.array_sort(F.collect_list(order)), lambda x: x["hash"]), ","), 256
    )
    leaf = F.floor(F.col("offset") / LEAF_BYTES).alias("node")
    levels = [
        stored(
            records.groupBy("file", leaf).agg(joined(F.struct("offset", F.col("sha256").alias("hash"))).alias("hash")),
            "hash-tree",
        )
    ]
    while levels[-1].where("node > 0").limit(1).count():
        above = levels[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("up"))
        levels.append(
            stored(above.agg(joined(F.struct("node", "hash")).alias("hash")).withColumnRenamed("up", "node"), "hash-tree")
        )
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ, both as :func:`read_archive` gives them.

    Returns ``file``, ``offset``, ``uri`` and ``problem``: "altered", "missing" from the
    replica, or "added" to it.  A record whose length changed shifts those after it in its
    file, which then count as missing and added.  Equal replicas give no rows.
    """
    ours, theirs = hash_tree(original), hash_tree(replica)
    height = max(len(ours), len(theirs))
    open_nodes = None
    for level in range(height - 1, -1, -1):
        a, b = (tree[min(level, len(tree) - 1)] for tree in (ours, theirs))
        if open_nodes is not None:
            a, b = (t.join(open_nodes, [t["file"] == open_nodes["f"], F.floor(t["node"] / FANOUT) == open_nodes["n"]], "left_semi")
                    for t in (a, b))
        both = a.select("file", "node", F.col("hash").alias("x")).join(b, ["file", "node"], "full")
        open_nodes = stored(
            both.where(~F.col("x").eqNullSafe(F.col("hash"))).select(F.col("file").alias("f"), F.col("node").alias("n")),
            "differing-ranges",
        )
    within = lambda t: t.join(
        open_nodes, [t["file"] == open_nodes["f"], F.floor(t["offset"] / LEAF_BYTES) == open_nodes["n"]], "left_semi"
    )
    a, b = within(original), within(replica).select("file", "offset", F.col("uri").alias("their_uri"), F.col("sha256").alias("theirs"))
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("sha256").isNull(), "added").otherwise("altered")
    return (
        a.join(b, ["file", "offset"], "full")
        .where(~F.col("sha256").eqNullSafe(F.col("theirs")))
        .select("file", "offset", F.coalesce("uri", "their_uri").alias("uri"), problem.alias("problem"))
    )
