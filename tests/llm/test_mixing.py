"""Mixing against targets found by filling up sources one after another."""

import random

import pytest

from patronage.llm.mixing import mix_documents, mix_plan

KIND = "doc_id long, text string, source string, size int"


def plain_targets(sizes, repeats=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, budget = {}, sum(sizes.values())
    while True:
        left = [s for s in order if s not in targets]
        share = {s: (budget - sum(targets.values())) * weights[s] / sum(weights[x] for x in left) for s in left}
        over = [s for s in left if share[s] > repeats * sizes[s]]
        if not over:
            return targets | share
        targets |= {s: repeats * sizes[s] for s in over}


def test_sources_reach_their_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(1, 40), s, 0) for i, s in enumerate(draw.choices(["a", "b", "c", "ä", None], [1, 2, 30, 2, 5], k=3000))]
    plan = mix_plan(spark.createDataFrame(rows, KIND)).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets, source_of = plain_targets(sizes), {i: s for i, _, s, _ in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in plan:
        source = source_of[r["doc_id"]]
        assert (r["source_size"], r["target"]) == (sizes[source], pytest.approx(targets[source]))
        assert r["taken"] == r["size"] * r["copies"] and r["copies"] <= 3
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)


def test_mixed_rows_and_odd_input(spark):
    rows = [(1, "one two", "a", 7), (1, "one two", "a", 7), (None, None, None, None), (2, "", "b", 1), (3, "x " * 50_000, "b", 2)]
    docs = spark.createDataFrame(rows, KIND)
    copies = {}
    for r in mix_plan(docs).collect():
        copies[r["doc_id"]] = copies.get(r["doc_id"], 0) + r["copies"]
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert {k: sum(r["doc_id"] == k for r in found) for k in copies} == copies
    assert mix_documents(docs.limit(0)).count() == 0
