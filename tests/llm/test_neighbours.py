"""Nearest neighbours: recall against an exact search, ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.llm import neighbours
from skyledger.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<double>, score int"


@pytest.mark.parametrize("task_vectors", [25_000, 500, 20])
def test_recall_against_exact_search(spark, monkeypatch, task_vectors):
    # Small tasks cut leaves into parts and queries into blocks.
    monkeypatch.setattr(neighbours, "TASK_VECTORS", task_vectors)
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(3000, 16)) * chance.uniform(0.5, 2, size=(3000, 1))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got: dict[int, list] = {}
    for r in nearest(frame, F.col("vec_id") % 50 == 0, k=10, leaf_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    found = 0
    for query, rows in got.items():
        products = vectors @ vectors[query]
        products[query] = -np.inf
        found += len(set(np.argsort(-products)[:10]) & {r.vec_id for r in rows})
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert np.allclose([r.score for r in rows], [products[r.vec_id] for r in rows], rtol=1e-12)
    assert len(got) == 60 and found / 600 >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    one, other = [1.0, 0.0], [0.5, 0.5]
    rows = [(i, one, 0) for i in range(40)] + [(50, other, 0), (51, None, 0), (52, [0.0, 0.0], 0), (53, [1.0, None], 0),
                                               (54, [float("nan"), 1.0], 0), (55, [float("inf"), 1.0], 0), (56, [1.0], 0), (None, one, 0)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True), k=5)
    got: dict[int, list[int]] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[0] == [1, 2, 3, 4, 5] and got[3] == [0, 1, 2, 4, 5] and got[39] == [0, 1, 2, 3, 4] == got[50]
    assert set(got) == {*range(40), 50}


def test_few_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [2.0, 1.0], 0)], SCHEMA)
    assert [tuple(r) for r in nearest(frame, F.lit(True)).orderBy("query_id").collect()] == [(1, 1, 2, 4.0), (2, 1, 1, 4.0)]
    assert nearest(frame.limit(0), F.lit(True)).count() == 0
    assert nearest(frame.filter("vec_id = 1"), F.lit(True)).count() == 0


@pytest.mark.parametrize("products", [2_000_000, 50])
def test_leaf_search_keeps_the_smallest_ids_of_equal_scores(monkeypatch, products):
    monkeypatch.setattr(neighbours, "PRODUCTS", products)
    chance = np.random.default_rng(5)
    vectors, queries = (chance.integers(-1, 2, size=(n, 3)).astype(float) for n in (200, 30))
    ids, leaf = chance.permutation(200), chance.integers(0, 6, 200)
    wanted = [np.sort(chance.choice(6, 3, replace=False)) for _ in queries]
    got = neighbours._search(pd.DataFrame({"id": range(30), "v": list(queries), "leaves": wanted}),
                             pd.DataFrame({"id": ids, "v": list(vectors), "leaf": leaf}), 7)
    for i, q in enumerate(queries):
        inside = np.flatnonzero(np.isin(leaf, wanted[i]))
        score = vectors[inside] @ q
        order = np.lexsort((ids[inside], -score))[:7]
        mine = got[got["first"] == i]
        assert mine["id"].tolist() == ids[inside][order].tolist() and mine["score"].tolist() == score[order].tolist()
