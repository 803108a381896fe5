"""Vector operators against all products computed one by one."""

import numpy as np
import pytest

from patronage.llm import vector_dedup, vector_search
from patronage.llm.vector_dedup import close_pairs, near_vectors
from patronage.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key int"


def odd_rows(width):
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [0.0] * width, [nan] * width, [1.0] * (width - 1) + [inf], [1.0] * (width - 1) + [None], [1.0, 2.0]]
    return [(100_000 + i, v, 1, 0) for i, v in enumerate(bad)]


def sample(n, width, seed):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, width)) * rng.uniform(0.5, 2, (n, 1))
    for i in range(0, n, 3):
        x[i] = x[rng.integers(n)] + rng.standard_normal(width) * rng.choice([0, 0.1, 0.3, 0.4])
    return x.astype(np.float32)


@pytest.mark.parametrize("tile", [40, 1536])
def test_links_equal_all_cosines(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    x = sample(400, 16, 1)
    x[5] = x[6] = x[7]
    labels = [None if i % 50 == 49 else i % 3 for i in range(400)]
    labels[5] = labels[6] = labels[7] = 2
    rows = [(i, x[i].tolist(), labels[i], 0) for i in range(400)] + odd_rows(16)
    found = {r[0]: tuple(r[1:]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    y = x.astype(np.float64)
    y /= np.linalg.norm(y, axis=1)[:, None]
    link = (y @ y.T >= 0.93) & np.array([[a == b and a is not None for b in labels] for a in labels])
    np.fill_diagonal(link, False)
    top = np.arange(400)
    for _ in range(400):
        top = np.minimum(top, np.where(link, top, 400).min(1))
    expected = {i: (int(link[i].sum()), int(top[i]), bool(top[i] == i)) for i in range(400)}
    expected |= {r[0]: (0, r[0], True) for r in odd_rows(16)}
    assert found == expected and link.sum() > 50


def test_bounds_lose_no_pair():
    x = sample(600, 8, 2).astype(np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    a, b = close_pairs(x, x, 0.97)
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(zip(*(v.tolist() for v in np.nonzero(x @ x.T >= 0.97))))


def test_most_nearest_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 700)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 50)
    x = sample(2000, 24, 3)
    x[100:160] = x[100]
    rows = [(i, x[i].tolist(), 0, 0) for i in range(2000)] + odd_rows(24)
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).toPandas()
    scores = x.astype(np.float64) @ x.astype(np.float64).T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for q, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 11)) and q not in set(group["vec_id"])
        assert np.allclose(group["score"], scores[q][group["vec_id"]], rtol=1e-12)
        order = list(zip(-group["score"], group["vec_id"]))
        assert order == sorted(order)
        hits += len(set(group["vec_id"]) & set(np.lexsort((np.arange(2000), -scores[q]))[:10].tolist()))
    assert found["query_id"].nunique() == 100 and hits >= 0.9 * 1000


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0, 0), (2, [0.5, 0.5], 0, 0), (2, [0.5, 0.5], 0, 0)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(table, table.limit(1)).collect()] == [(1, 1, 2, 0.5)]
    for empty in (table.limit(0), spark.createDataFrame(odd_rows(2)[:3], SCHEMA)):
        assert nearest_vectors(empty, empty).count() == 0
    assert near_vectors(table.limit(0)).count() == 0


def test_a_repeated_query_has_each_neighbour_once(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)], 0, 0) for i in range(1, 6)], SCHEMA)
    asked = table.where("vec_id = 1")
    found = nearest_vectors(table, asked.union(asked), 3).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 5), (2, 4), (3, 3)]
