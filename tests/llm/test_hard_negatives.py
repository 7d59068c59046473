"""Hard negatives against all inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import hard_negatives as module
from tillbook.llm.hard_negatives import Tiles, angles, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, angles string"


def expected(rows, step):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows], "f4").astype("f8") * 256).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % step == 0):
        score = x @ x[a]
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            near = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            out += [tuple(map(int, (ids[a], ids[p], rank, ids[j], score[p], score[j]))) for rank, j in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_all_anchors_against_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    kind = rng.integers(0, 6, 700)
    vectors = centres[kind] + spread * rng.normal(size=(700, 12))
    vectors[100:160] = vectors[100]  # ties
    vectors[400:404] = 0
    labels = np.where(rng.random(700) < 0.3, rng.integers(0, 6, 700), kind)
    rows = [(i, v, int(label), "", "") for i, (v, label) in enumerate(zip(vectors.astype("f4").tolist(), labels))]
    odd = [(1000, None, 1, "", ""), (1020, [1.0] * 12, None, "", ""), (1040, [float("nan")] * 12, 1, "", ""), (None, [1.0] * 12, 1, "", ""), (1060, [None] * 12, 2, "", "")]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), "vec_id % 20 = 0")
    assert sorted(map(tuple, got.collect())) == expected(rows, 20)


def test_bounds_hold_and_rule_out_tiles():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 10)) * 1000
    vectors = np.round(centres[rng.integers(0, 8, 3000)] + 60 * rng.normal(size=(3000, 10))).astype(np.int64)
    own = angles(vectors, vectors[:16])
    tiles = Tiles(pa.table({"vec_id": np.arange(3000), "label": np.zeros(3000, np.int64), "vector": list(vectors), "angles": list(own)}))
    least, most = tiles.bounds(np.linalg.norm(vectors[:50], axis=1), own[:50])
    exact = vectors[:50] @ tiles.vectors.T
    assert (np.minimum.reduceat(exact, tiles.starts, axis=1) >= least).all()
    assert (np.maximum.reduceat(exact, tiles.starts, axis=1) <= most).all()
    assert (most < exact.max(1)[:, None] * 0.9).mean() > 0.5


def test_one_label_only_zeros_and_no_rows(spark):
    alike = spark.createDataFrame([(i, [1.0, 0.0], 1, "", "") for i in range(5)], SCHEMA)
    zeros = spark.createDataFrame([(i, [0.0], i % 2, "", "") for i in range(4)], SCHEMA)
    assert hard_negatives(alike, "vec_id = 0").count() == 0
    assert sorted(map(tuple, hard_negatives(zeros, "vec_id = 0").collect())) == [(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)]
    assert hard_negatives(alike.limit(0), "vec_id = 0").count() == 0
