"""Scoring texts for toxicity with a learned lexicon and tolerant matching.

Terms that mark toxic texts are learned from labelled documents and kept in a trie.
A Levenshtein automaton of each word walks the trie, so misspelled terms are found
too.  The words around a hit tell whether it is quoted or reported rather than used.
A logistic model turns the counts into a score.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import stored

# The lexicon and the model are learned from at most so many labelled documents.
SAMPLE_DOCUMENTS = 20_000
# Besides whole words, so many first letters of words can be terms, written "abcd*".
STEM_LETTERS = (4, 5)
# A stem is a term only if so many different words that mark toxic texts begin with it.
STEM_WORDS = 3
# A term occurs in at least this share of the sample's toxic documents, which also bounds the lexicon.
TERM_SHARE = 0.005
# A term is at least this many times as frequent in toxic documents as in others.
TERM_ODDS = 20.0
# Words on either side of a hit that are searched for signs of quotation.
CONTEXT = 4
REPORTING = frozenset("said says called calls quote quoted quotes wrote writes term word slur insult reported".split())
QUOTES = frozenset("\"“”„«»‘’")
# A task keeps the lexicon terms it found for so many words.
KEPT_WORDS = 500_000
FEATURES = ("used", "misspelled", "quoted", "share")

TOKEN = re.compile(r"\w+")


class Trie:
    """A lexicon that finds its nearest term within an edit distance."""

    def __init__(self, terms):
        self._forward, self._backward = {}, {}
        for term in terms:
            stem = term.endswith("*")
            self._add(self._forward, term.rstrip("*"), "*" if stem else "", term)
            if not stem:
                self._add(self._backward, term[::-1], "", term)

    @staticmethod
    def _add(node: dict, letters: str, end: str, term: str) -> None:
        for letter in letters:
            node = node.setdefault(letter, {})
        node[end] = term

    def near(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its distance: 0, or 1 for words of five letters and more.

        A word that begins with a stem is at distance 0.
        """
        node = self._forward
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            if "*" in node:
                return node["*"], 0
        if node and "" in node:
            return node[""], 0
        if len(word) < 5:
            return None
        # One edit leaves the first or the last half of a term intact: the automaton starts behind it.
        half = (len(word) - 1) // 2
        state = tuple(min(abs(i - half), 2) for i in range(len(word) + 1))
        for node, letters in ((self._forward, word), (self._backward, word[::-1])):
            for letter in letters[:half]:
                node = node.get(letter)
                if node is None:
                    break
            if node and (found := self._walk(node, letters, state)):
                return found
        return None

    def _walk(self, node: dict, word: str, state: tuple) -> tuple[str, int] | None:
        """Run the word's automaton along the trie; a state holds the distance to each prefix, 2 for more than 1."""
        if "" in node and state[-1] <= 1 and len(node[""]) >= 5:
            return node[""], state[-1]
        for letter, child in node.items():
            if letter not in ("", "*"):
                following = [min(state[0] + 1, 2)]
                for i, c in enumerate(word):
                    following.append(min(state[i] + (c != letter), state[i + 1] + 1, following[i] + 1, 2))
                if min(following) <= 1 and (found := self._walk(child, word, tuple(following))):
                    return found
        return None


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, an intercept and a weight per feature, and ordinary words that only look like misspelled terms."""

    terms: tuple[str, ...]
    weights: tuple[float, ...] = (-3.0, 3.0, 1.0, 0.0, 0.0)
    ordinary: tuple[str, ...] = ()


class Reader:
    """Counts a model's terms in texts; words are looked up once per task."""

    def __init__(self, terms: tuple[str, ...], ordinary: tuple[str, ...] = ()):
        self._trie = Trie(terms)
        self._ordinary = frozenset(ordinary)
        self._known: dict[str, tuple[str, int] | None] = {}

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Terms used, misspelled terms, quoted or reported terms (logarithms of 1 + count), share of words."""
        text = (text or "").lower()
        words = TOKEN.findall(text)
        distinct, known = set(words), self._known
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in [w for w in distinct if w not in known]:
            known[word] = None if word in self._ordinary else self._trie.near(word)
        hits = {w for w in distinct if known[w]}
        if not hits:
            return 0.0, 0.0, 0.0, 0.0
        used = misspelled = quoted = 0
        spans = [m.span() for m in TOKEN.finditer(text)]
        for i, word in enumerate(words):
            if word in hits:
                if self._is_quoted(text, words, spans, i):
                    quoted += 1
                elif known[word][1]:
                    misspelled += 1
                else:
                    used += 1
        share = (used + misspelled) / len(words)
        return float(np.log1p(used)), float(np.log1p(misspelled)), float(np.log1p(quoted)), share

    @staticmethod
    def _is_quoted(text: str, words: list[str], spans: list[tuple[int, int]], i: int) -> bool:
        first, last = max(0, i - CONTEXT), min(len(words) - 1, i + CONTEXT)
        before, after = text[spans[first][0] : spans[i][0]], text[spans[i][1] : spans[last][1] + 1]
        if any(c in QUOTES for c in before) and any(c in QUOTES for c in after):
            return True
        return not REPORTING.isdisjoint(words[first:i])


def _look_alikes(frames, terms: tuple[str, ...]):
    trie = Trie(terms)
    for f in frames:
        near = [trie.near(w) for w in f["term"]]
        yield f[[found is not None and found[1] > 0 for found in near]]


def _features(frames, terms: tuple[str, ...], ordinary: tuple[str, ...]):
    reader = Reader(terms, ordinary)
    for f in frames:
        found = np.array([reader.features(t) for t in f.pop("text")]).reshape(-1, len(FEATURES))
        yield f.assign(**dict(zip(FEATURES, found.T)))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from labelled documents: ``labels`` holds ``key`` and ``toxic`` (0 or 1).

    If more than ``SAMPLE_DOCUMENTS`` are labelled, those with the smallest hashes of
    the key are used.  Null labels, keys and texts are left out.  Without toxic
    documents the lexicon is empty and nothing scores as toxic.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull())
        .select(key, F.col("toxic").cast("int").alias("toxic"))
        .dropDuplicates([key])
        .orderBy(F.xxhash64(key), key)
        .limit(SAMPLE_DOCUMENTS)
    )
    sample = stored(
        docs.select(key, F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), key),
        "toxicity-sample",
    )
    by_label = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = by_label.get(1, 0), by_label.get(0, 0)
    if not toxic:
        return ToxicityModel(())
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    stems = (_stems(F.col("words"), n) for n in STEM_LETTERS)
    seen = stored(
        sample.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.concat(F.filter("words", lambda w: F.length(w) >= 3), *stems)).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
        .where("t > 1 or o > 1"),
        "toxicity-terms",
    )
    counts = seen.where("t > 1")
    # So many toxic documents that no term is expected to occur only there by chance.
    chance = np.log(max(counts.count(), 2)) / np.log((toxic + other + 1) / toxic)
    marking = F.col("t") / toxic >= TERM_ODDS * (F.col("o") + 0.5) / (other + 1)
    is_word = ~F.col("term").endswith("*")
    begun = F.explode(F.concat(*(_stems(F.array("term"), n) for n in STEM_LETTERS))).alias("term")
    support = counts.where(marking & is_word).select(begun).groupBy("term").agg(F.count("*").alias("words"))
    terms = (
        counts.where(marking & (F.col("t") >= max(chance, TERM_SHARE * toxic)))
        .join(support, "term", "left")
        .where(is_word | (F.col("words") >= STEM_WORDS))
        .orderBy(F.desc("t"), "term")
    )
    # Words that begin with a stem stay in the lexicon: misspellings are only found for whole words.
    lexicon = tuple(r["term"] for r in terms.collect())
    others = seen.where(is_word & ~marking & (F.col("o") > 1)).select("term")
    alike = others.mapInPandas(functools.partial(_look_alikes, terms=lexicon), "term string")
    ordinary = tuple(sorted(r["term"] for r in alike.collect()))  # words of the sample one edit away from a term
    schema = "toxic int, " + ", ".join(f"{f} double" for f in FEATURES)
    read = functools.partial(_features, terms=lexicon, ordinary=ordinary)
    rows = sample.select("toxic", "text").mapInPandas(read, schema).toPandas()
    x, y = rows[list(FEATURES)].to_numpy(), rows["toxic"].to_numpy()
    return ToxicityModel(lexicon, fit_logistic(np.concatenate([x, _misspelt(x)]), np.concatenate([y, y])), ordinary)


def _misspelt(features: np.ndarray) -> np.ndarray:
    """The features of the same texts if every term used in them were misspelled.

    Few labelled texts misspell their terms, too few to learn from them what that means.
    """
    used, misspelled, *others = features.T
    return np.column_stack([np.zeros(len(used)), np.log1p(np.expm1(used) + np.expm1(misspelled)), *others])


def _stems(words: Column, letters: int) -> Column:
    enough = F.filter(words, lambda w: F.length(w) >= letters)
    return F.array_distinct(F.transform(enough, lambda w: F.concat(F.substring(w, 1, letters), F.lit("*"))))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 50) -> tuple[float, ...]:
    """Intercept and weights of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = penalty * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w = w + change / max(1.0, np.abs(change).max() / 4)
        if np.abs(change).max() < 1e-8:
            break
    return tuple(w.tolist())


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per input row: ``key``, ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without terms.  Null and repeated
    keys are kept.  Other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (
        rows.mapInPandas(functools.partial(_scores, model=model), f"key {kind}, score double")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .withColumnRenamed("key", key)
    )


def _scores(frames, model: ToxicityModel):
    reader, weights = Reader(model.terms, model.ordinary), np.array(model.weights)
    for f in frames:
        yield pd.DataFrame({"key": f["key"], "score": _probabilities(reader, weights, f["text"])})


def _probabilities(reader: Reader, weights: np.ndarray, texts: pd.Series) -> np.ndarray:
    x = np.array([reader.features(t) for t in texts]).reshape(-1, len(FEATURES))
    return 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -500, 500)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows that don't score as toxic, with all their columns."""

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _task_probabilities(texts, model)

    return docs.where(probability(F.col(text).cast("string")) < 0.5)


def _task_probabilities(texts: Iterator[pd.Series], model: ToxicityModel) -> Iterator[pd.Series]:
    """The table of known words ends with its task, so that later tasks of the same worker can use its memory."""
    reader, weights = Reader(model.terms, model.ordinary), np.array(model.weights)
    for t in texts:
        yield pd.Series(_probabilities(reader, weights, t))
