"""The manifest equals a tree built plainly from the same rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from patronage.llm.manifest import dataset_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def row_hash(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(leaves):
    """The root over ``leaves`` and each leaf's siblings, lowest level first."""
    siblings, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, at in enumerate(places):
            siblings[leaf] += [h for i, h in enumerate(runs[at // 16]) if i != at % 16]
            places[leaf] = at // 16
        nodes = ["".join(run) for run in runs]
        nodes = [digest(run) for run in nodes]
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        groups.setdefault(source, []).append((doc_id, row_hash(doc_id, source, lang, n_chars, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf for _, leaf in sorted(groups[s])]) for s in order]
    root, upper = climb([t[0] for t in trees])
    return {
        doc_id: (leaf, subroot, root, digest("".join(own + above)))
        for s, (subroot, siblings), above in zip(order, trees, upper)
        for (doc_id, leaf), own in zip(sorted(groups[s]), siblings)
    }


@pytest.fixture(scope="module")
def rows():
    # One group needs two blocks and a last node of its own; twenty groups need two upper levels.
    made = [(i, f"Text {i} é", "en", "big", i % 7) for i in range(0, 4096 * 2 + 2, 2)]
    made += [(100_001 + i, None if i % 3 else "", None, f"s{i % 19}" if i % 20 else None, None) for i in range(400)]
    return made


def test_equals_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    copies = docs.withColumn("other", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {r["doc_id"]: r for r in dataset_manifest(copies.repartition(7), {"text": "other"}).collect()}
    want = expected(rows)
    assert {k: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for k, r in found.items()} == want
    changed = {i for i, text, *_ in rows if i % 5 == 0 and text}
    assert {k for k, r in found.items() if not r["verified"]} == changed == {k for k, r in found.items() if r["copied"]}
    # A version's root is the root of the whole table with this one row changed.
    for i in (0, 4100, 8190):
        other = [(d, t.lower() if d == i else t, *rest) if t else (d, t, *rest) for d, t, *rest in rows]
        assert found[i]["folded_root"] == expected(other)[i][2] == found[i]["copied"][-1]


def test_one_leaf_repeated_rows_and_no_rows(spark):
    kind = "doc_id long, text string, lang string, source string, n_chars long, root string"
    one = dataset_manifest(spark.createDataFrame([(1, "a", None, "s", 1, "own")], kind)).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["verified"]
    assert one["proof_sha256"] == digest("")
    odd = spark.createDataFrame([(1, "a", None, None, 1, "")] * 3 + [(None, "word " * 300_000, "x", "s", None, "")], kind)
    assert [r["verified"] for r in dataset_manifest(odd).collect()] == [True] * 4
    assert dataset_manifest(odd.limit(0)).count() == 0
