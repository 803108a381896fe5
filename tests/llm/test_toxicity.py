"""Toxicity: the trie search against plain edit distances, and accuracy on unseen texts."""

import gc
import random
import weakref

import pandas as pd
import pytest

from patronage.llm import toxicity
from patronage.llm.toxicity import Reader, ToxicityModel, Trie, drop_toxic, score, train

# Made-up terms and texts.
TERMS = ("blargh", "snork", "grumfel", "zad")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return row[-1]


def test_near_terms_equal_edit_distances():
    rng, trie = random.Random(1), Trie(TERMS)
    words = set(TERMS)
    for _ in range(4000):
        w = list(rng.choice(TERMS))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(w) + 1)
            w[at : at + rng.randrange(2)] = rng.choice(["", "a", "g", "ñ"])
        words.add("".join(w))
    for w in words:
        close = [t for t in TERMS if distance(w, t) <= (1 if len(w) >= 5 and len(t) >= 5 else 0)]
        found = trie.near(w)
        assert (found is not None) == bool(close), w
        assert found is None or distance(w, found[0]) == found[1]


def test_stems_match_all_their_words():
    trie = Trie(("grum*", "snork"))
    assert trie.near("grumbold") == ("grum*", 0) and trie.near("snorks") == ("snork", 1)
    assert trie.near("gruntled") is None


def test_quoted_terms_are_told_apart():
    reader = Reader(TERMS)
    assert reader.features("You snork")[0] > 0 and reader.features("You sno7k")[1] > 0
    assert reader.features('He shouted "you snork" then')[2] > 0
    assert reader.features("somebody called him a snork")[2] > 0
    assert reader.features(None) == reader.features("") == reader.features("fine words") == (0, 0, 0, 0)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    plain = ["".join(rng.choice("aeiounrst") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    rows = []
    for i in range(1200):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 80))]
        toxic = i % 6 == 0
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(TERMS)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_texts_are_classified(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, toxic int")
    seen = docs.where("doc_id % 5 != 0")
    model = train(docs, seen.select("doc_id", "toxic"))
    trie = Trie(model.terms)
    assert all(trie.near(t) for t in TERMS)
    found = score(docs.where("doc_id % 5 = 0"), model).join(docs, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in found) >= 0.97 * len(found)
    assert drop_toxic(docs, model).where("toxic = 1").count() <= 0.05 * 200


def test_misspelled_terms_are_found_after_training(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, toxic int")
    model = train(docs, docs.select("doc_id", "toxic"))
    trie = Trie(model.terms)
    for term in (t for t in TERMS if len(t) >= 5):
        for i in range(len(term)):
            for edited in (term[:i] + "q" + term[i:], term[:i] + "q" + term[i + 1 :], term[:i] + term[i + 1 :]):
                assert len(edited) < 5 or trie.near(edited), edited
    texts = [(1, "you blqrgh and snqork, grmfel"), (2, "you and rain, sun")]
    found = score(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["predicted"] for r in found} == {1: 1, 2: 0}


def test_ordinary_words_that_resemble_terms_are_no_terms(spark, corpus):
    # Made-up words: toxic ones of one stem, and an ordinary one that differs from a term in a letter.
    more = [(i, f"{t} {('zorbs', 'zorbed', 'zorby', 'zorbing')[i // 6 % 4] if y else 'snark'}", y) for i, t, y in corpus]
    docs = spark.createDataFrame(more, "doc_id long, text string, toxic int")
    model = train(docs, docs.select("doc_id", "toxic"))
    reader = Reader(model.terms, model.ordinary)
    assert reader.features("blar blart grum grumpy snark") == (0, 0, 0, 0)
    assert reader.features("zorb")[0] > 0 and reader.features("zorblings")[0] > 0 and reader.features("snurk")[1] > 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (1, "snork " * 50_000, 3)], "doc_id long, text string, score int")
    model = ToxicityModel(TERMS)
    assert sorted(r["predicted"] for r in score(docs, model).collect()) == [0, 0, 1]
    assert drop_toxic(docs, model).columns == docs.columns and drop_toxic(docs, model).count() == 2
    assert score(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert train(docs, labels).terms == ()


def test_known_words_are_freed_with_their_task(monkeypatch):
    readers = []

    class Watched(Reader):
        def __init__(self, *args):
            super().__init__(*args)
            readers.append(weakref.ref(self))

    monkeypatch.setattr(toxicity, "Reader", Watched)
    # Made up: a lexicon of one word.
    model = ToxicityModel(("badword",))
    batches = iter([pd.Series(["a badword", None]), pd.Series(["fine"])])
    found = [p.tolist() for p in toxicity._task_probabilities(batches, model)]
    assert found[0][0] > found[0][1] == found[1][0]
    gc.collect()
    assert [r() for r in readers] == [None]
