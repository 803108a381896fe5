"""A hash tree over a dataset, and versions of it that share all unchanged nodes.

Rows are leaves, in order of their key within their group; every 16 neighbours become the
hash of their hashes, up to one node per group, and the groups' nodes likewise up to one
root.  A changed leaf makes a new version of the tree, which copies the leaf's ancestors
and shares every other node with the first version.

Each task holds one aligned block of 4,096 leaves and copies ancestors there.  The levels
above the blocks are built by Spark jobs, each with a sixteenth of the nodes of the one
below; what a block needs of them is the siblings on its way to the root, and with these
its versions continue upwards.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from patronage.llm.common import side, stored

FANOUT = 16
# Levels within a block, and its leaves.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and itself, or as a minus sign if null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def node_hash(children: str) -> str:
    """A node's hash from the joined hashes of its children."""
    return sha256(children.encode()).hexdigest()


def block_tree(leaves: list[str], height: int) -> list[list[str]]:
    """The lowest levels of a tree, leaves first: at each level the joined hashes of every 16 neighbours.

    The last list holds what is left after ``height`` levels, at most 16 hashes in one string.
    """
    levels = []
    for level in range(height + 1):
        runs = ["".join(leaves[i : i + FANOUT]) for i in range(0, len(leaves), FANOUT)]
        levels.append(runs)
        if level < height:
            leaves = [node_hash(run) for run in runs]
    return levels


def copy_path(tree: list[list[str]], place: int, leaf: str) -> tuple[list[str], list[str]]:
    """A new version of a block's tree in which the leaf at ``place`` has another hash.

    Returns the copied ancestors, lowest first, and the siblings that stay shared, level by level.
    """
    copied, shared = [], []
    for runs in tree[:-1]:
        run, at = runs[place // FANOUT], place % FANOUT * HEX
        before, after = run[:at], run[at + HEX :]
        leaf = node_hash(before + leaf + after)
        copied.append(leaf)
        shared.append(before + after)
        place //= FANOUT
    return copied, shared


def tree_height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FANOUT), height + 1
    return height


def _block_root(block: pd.DataFrame) -> pd.DataFrame:
    """The top node of each aligned block."""
    block = block.sort_values("place")
    size = int(block["size"].iloc[0])
    tree = block_tree(block["leaf"].to_list(), min(BLOCK_LEVELS, tree_height(size)))
    row = (block["tree"].iloc[0], block["place"].iloc[0] // BLOCK, -(-size // BLOCK), tree[-1][0])
    return pd.DataFrame([row], columns=["tree", "node", "nodes", "hash"])


def root_paths(nodes: DataFrame, most: int) -> DataFrame:
    """Each node's way up to its tree's root: ``tree``, ``node``, ``root`` and ``path``.

    ``nodes`` is one level of any number of trees: ``tree``, ``node`` (its place from 0),
    ``nodes`` (how many the tree has at this level; at most ``most``) and ``hash``.  A path
    has the siblings before and after the node, level by level.
    """
    step = "array<struct<before:string,after:string>>"
    top = nodes.where("nodes = 1").select("tree", "node", F.col("hash").alias("root"), F.array().cast(step).alias("path"))
    if most <= 1:
        return top
    runs = nodes.where("nodes > 1").groupBy("tree", "nodes", F.floor(F.col("node") / FANOUT).alias("up"))
    runs = runs.agg(F.sort_array(F.collect_list(F.struct("node", "hash"))).alias("children"))
    runs = stored(runs.withColumn("hash", F.sha2(F.array_join("children.hash", ""), 256)), "manifest-nodes")
    level = runs.select("tree", F.col("up").alias("node"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"), "hash")
    above = root_paths(level, -(-most // FANOUT)).withColumnRenamed("node", "up")
    part = lambda first, count: F.array_join(F.slice("children.hash", first, count), "")
    below = (
        runs.join(above, ["tree", "up"])
        .select("tree", "root", "path", "children", F.posexplode("children").alias("at", "child"))
        .select(
            "tree", "child.node", "root",
            F.concat(
                F.array(F.struct(part(F.lit(1), F.col("at")).alias("before"), part(F.col("at") + 2, F.lit(FANOUT)).alias("after"))),
                "path",
            ).alias("path"),
        )
    )
    return top.union(below)


def _versions(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Make a version for each received leaf of a block and follow it up to the root."""
    leaves = leaves.sort_values("place")
    tree = block_tree(leaves["leaf"].to_list(), min(BLOCK_LEVELS, tree_height(int(leaves["size"].iloc[0]))))
    way = [(step["before"], step["after"]) for step in above["path"].iloc[0]]
    shared_above = "".join(before + after for before, after in way)
    rows = []
    for place, (leaf, received) in enumerate(zip(leaves["leaf"], leaves["received"])):
        copied, shared = copy_path(tree, place, received)
        node = copied[-1] if copied else received
        for before, after in way:
            node = node_hash(before + node + after)
            copied.append(node)
        rows.append((node_hash("".join(shared) + shared_above), node, copied if received != leaf else []))
    found = pd.DataFrame(rows, columns=["proof_sha256", "folded_root", "copied"], index=leaves.index)
    return leaves[["key", "leaf"]].join(found).assign(subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add ``tree`` (the group's place among all groups), ``place`` (the leaf's place in it) and ``size`` (the group's leaves).

    Leaves are dealt out in order of group and key, so a large group is spread over many
    tasks.  Only a count per task and group is ordered as a whole.
    """
    order = ["group", "key", "leaf"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), "leaves")
    within = W.partitionBy("group")
    parts = ordered.groupBy("group", "task").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        F.dense_rank().over(W.orderBy("group")).cast("long").alias("tree"), "group", "task",
        (F.sum("n").over(within.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(within).alias("size"),
    )
    return ordered.join(side(stored(parts, "leaf-counts"), 60), ["group", "task"]).select(
        (F.col("tree") - 1).alias("tree"), (F.col("row") + F.col("shift")).alias("place"), "size", "key", "leaf", "received"
    )


def dataset_manifest(
    docs: DataFrame, received: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", group: str = "source"
) -> DataFrame:
    """Hash a dataset into one root, and check received rows against it.

    A leaf is the hash of a row's ``fields``.  ``received`` names, for fields of which another
    copy was received, the column that holds the copy's value; the copy's leaf then takes the
    place of the row's own in a new version of the tree.

    Returns a row per input row: the key; ``leaf``; ``subroot`` and ``root`` (of its group and
    of all); ``proof_sha256`` (hash of all siblings on the way to the root, which together with
    the leaf prove that the row belongs to the dataset); ``folded_root`` (the root that the
    received row leads to); ``verified`` (whether it is the dataset's root); and ``copied``
    (the new version's own nodes from the leaf's parent up to the root, empty if nothing changed).

    Groups and keys are ordered with null first, texts bytewise.  Rows that repeat a key are
    leaves of their own, ordered by hash.  An empty table gives an empty result.
    """
    own = [F.col(f) for f in fields]
    copy = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = docs.select(
        # A null group needs a value to be joined by; it stays before all others.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
        F.col(key).alias("key"), leaf_hash(*own).alias("leaf"), (leaf_hash(*copy) if received else leaf_hash(*own)).alias("received"),
    )
    leaves = number_leaves(leaves)
    block = F.floor(F.col("place") / BLOCK).alias("node")
    tops = leaves.select("tree", "place", "size", "leaf").groupBy("tree", block)
    tops = stored(tops.applyInPandas(_block_root, "tree long, node long, nodes long, hash string"), "manifest-blocks")
    most, groups = tops.agg(F.max("nodes"), F.count_distinct("tree")).first()
    blocks = root_paths(tops, most or 0).withColumnRenamed("root", "subroot")
    subroots = blocks.where("node = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("node"), F.lit(groups).alias("nodes"), F.col("subroot").alias("hash")
    )
    upper = root_paths(subroots, groups).select(F.col("node").alias("tree"), "root", F.col("path").alias("upper"))
    paths = blocks.join(upper, "tree").select("tree", "node", "subroot", "root", F.concat("path", "upper").alias("path"))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, leaf string, proof_sha256 string, folded_root string, copied array<string>, subroot string, root string"
    checked = leaves.groupBy("tree", block).cogroup(paths.groupBy("tree", "node")).applyInPandas(_versions, schema)
    return checked.select(
        F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"), "copied",
    )
