"""The similarity join against all pairs compared one by one."""

import random
import re

import pytest

from patronage.llm import jaccard_join
from patronage.llm.jaccard_join import jaccard_components, keep_one_of_each


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    sets = {k: shingles(t, width) for k, t in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a1, b1 = sorted((find(a), find(b)))
                root[b1] = a1
    return {k: (len(sets[k]), find(k)) for k in keys}


def varied_rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(60)]
    rows, k = [], 0
    for size in (5, 8, 12, 20, 24, 27, 28, 33, 45, 60, 90, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            if size > 80:
                base[10:10] = passage
            for edits in (0, 0, 1, 1, 2, 3, 5, 9):
                copy = list(base)
                for _ in range(edits * size // 60 + min(edits, 1)):
                    at = rng.randrange(len(copy))
                    copy[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
                rows.append((k, " ".join(copy)))
                k += 1
    odd = [None, "", " \t\n", "one", "ONE ", "a b", "a\x0bb", "a b c", "x" * 200_000, "ä é", "Ä É"]
    return rows + [(k + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize(("width", "percent", "task"), [(4, 85, 1_000_000), (5, 80, 300)])
def test_equals_comparing_all_pairs(spark, monkeypatch, width, percent, task):
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task)
    monkeypatch.setattr(jaccard_join, "FIRST_PIVOTS", 2)
    rows = varied_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r[0]: (r[1], r[2]) for r in jaccard_components(docs, width, percent).collect()}
    assert found == brute_force(rows, width, percent)


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    assert sorted(jaccard_components(docs).collect(), key=str) == sorted(
        [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None), (3, 0, 3)], key=str
    )
    assert sorted(r[0] or 0 for r in keep_one_of_each(docs).collect()) == [0, 1, 1, 3]
    assert jaccard_components(docs.limit(0)).count() == 0


def test_each_text_of_a_repeated_key_keeps_its_links(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    base, x = words("a", 60), " ".join(words("x", 60))
    late = base[:-5] + words("b", 5)
    texts = [(1, x), (2, x), (2, " ".join(words("y", 60))), (3, " ".join(words("y", 59)))]
    # Both texts of key 10 are alike, and each has a near copy that the other one has not.
    texts += [(10, " ".join(base)), (10, " ".join(late))]
    texts += [(11, " ".join(words("c", 5) + base[5:])), (12, " ".join(words("d", 5) + late[5:]))]
    found = jaccard_components(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 10}


def test_one_large_cell_takes_few_rounds(spark, monkeypatch):
    # Thousands of near copies of one text, a few that only resemble each other, and a passage in all of them.
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 50_000)
    rounds = []
    monkeypatch.setattr(jaccard_join, "stored", lambda df, name, keep=jaccard_join.stored: rounds.append(name) or keep(df, name))
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base[:i % 90] + [f"x{i}"] + base[i % 90 + 1 :]) for i in range(6000)]
    texts += [" ".join(base[:70] + [f"y{i // 2}-{j}" for j in range(30)]) for i in range(40)]
    found = jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    want = {i: 0 if i < 6000 else i // 2 * 2 for i in range(6040)}
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert 1 <= rounds.count("measured") <= 3
