"""Held-out accuracy of language identification on made-up languages."""

from __future__ import annotations

import random

import pytest

from tillbook.llm.language import predict, train

LETTERS = {"aa": "abcdeghi", "bb": "éèaimnou", "cc": "ßüöbdrst"}


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(LETTERS))
        yield i, " ".join("".join(rng.choices(LETTERS[lang] + "xyz", k=rng.randint(1, 7))) for _ in range(rng.randint(4, 60))), lang


def test_held_out_texts_get_their_language(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(1, None, "aa"), (2, "abc", None), (None, "", "aa")]
    model = train(spark.createDataFrame([*texts(900, 1), *odd], schema), sample=200)
    assert model.languages == sorted(LETTERS)
    rows = list(texts(400, 2))
    got = predict(spark.createDataFrame([(i, t, i, lang) for i, t, lang in rows], "score int, text string, owner int, lang string"), model)
    assert got.columns == ["text", "owner", "lang", "lang_pred", "score"]
    got = got.collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.98 * len(rows)
    assert all(1 / 3 <= r.score <= 1 for r in got)


def test_odd_texts(spark):
    model = train(spark.createDataFrame(list(texts(300, 3)), "doc_id long, text string, lang string"))
    odd = [None, "", "12 !?\n", "a", "İİİ 東京", "a" * 3_000_000, "a"]
    got = predict(spark.createDataFrame([(t,) for t in odd], "text string"), model).collect()
    assert [r.lang_pred == "und" and r.score == 0 for r in got] == [True] * 3 + [False] * 4
    assert predict(spark.createDataFrame([], "text string"), model).count() == 0
    with pytest.raises(ValueError):
        train(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
