"""Top-k search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from tillbook.llm import vector_search
from tillbook.llm.vector_search import BitSlicedIndex, best, quantised, top_k


def expected(rows, queries, k):
    out = []
    for q, own in queries:
        scores = sorted((-int(np.dot(v, own)), i) for i, v in rows if i != q)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("high", [2, 40, 3000, 10**7])
def test_blocks_find_the_best_rows(high):
    rng = np.random.default_rng(high)
    vectors = rng.integers(-high, high, (1000, 12))
    vectors[300:600] = vectors[5]
    queries = np.concatenate((vectors[:30], np.zeros((1, 12), np.int64), np.eye(12, dtype=np.int64)[:1]))
    ids, asked = np.arange(1000), np.arange(len(queries))
    got = best(ids, BitSlicedIndex(vectors), asked, queries, 10)
    want = expected(list(enumerate(vectors)), list(zip(asked.tolist(), queries)), 10)
    assert sorted((q, i, s) for q, i, s in got) == sorted((q, i, s) for q, _, i, s in want)
    assert len(BitSlicedIndex(vectors).candidates(vectors[700], 10)) < 700


def test_whole_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 90)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype("f4").tolist(), "x") for i in range(400)]
    odd = [(1000, None, ""), (1001, [None] * 8, ""), (1002, [float("nan")] * 8, ""), (None, [1.0] * 8, ""), (1003, [float("inf")], ""), (1100, [2.0], ""), (1104, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string").repartition(3)
    vectors = quantised(table)
    whole = [(i, np.floor(np.pad(np.array(v, "f8"), (0, 8 - len(v))) * 1024).astype(int)) for i, v, _ in rows + odd[5:]]
    got = top_k(vectors, vectors.where("vec_id % 20 = 0"), 5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(whole, [x for x in whole if x[0] % 20 == 0], 5)
    assert top_k(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).count() == 2
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0
