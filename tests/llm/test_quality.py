"""Held-out accuracy of the quality classifier on made-up good, broken and rude texts."""

from __future__ import annotations

import random

from tillbook.llm.quality import good_or_not, score_quality, surest, train


def corpus(prose, n, seed):
    rng = random.Random(seed)
    for i in range(n):
        kind, text = rng.choice(["good"] * 7 + ["broken", "broken", "rude"]), prose(rng.randint(30, 200), seed * n + i)
        if kind == "broken":
            text = " ".join(w for w in text.split()[:12] for _ in range(9)) if rng.random() < 0.5 else text.upper().replace(" ", "!! ")
        if kind == "rude":  # made-up rude words
            own = text.split()
            for _ in range(3):
                own.insert(rng.randint(0, len(own)), rng.choice(["grobflip", "snarkwad", "mugblat"]))
            text = " ".join(own)
        yield i, text, rng.choice(["en", "de", None]), "s", int(kind != "broken"), int(kind == "rude")


def test_held_out_documents(spark, prose):
    rows = list(corpus(prose, 1500, 1))
    schema = "doc_id long, text string, lang string, source string"
    documents = spark.createDataFrame([r[:4] for r in rows], schema).repartition(3)
    labels = spark.createDataFrame([(r[0], *r[4:]) for r in rows if r[0] % 3] + [(5000, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    model = train(documents, labels)
    fresh = list(corpus(prose, 600, 9))
    odd = [(9000, None, None, None), (9001, "", "xx", "new"), (None, "!?", None, None)]
    got = score_quality(spark.createDataFrame([r[:4] for r in fresh] + odd, schema), model)
    assert got.columns == ["doc_id", "quality", "keep"]
    keep = [(r.doc_id, r.keep) for r in got.collect()]
    assert not any(k for i, k in keep if i is None or i >= 9000)
    found = dict(keep)
    right = sum(found[r[0]] == (r[4] == 1 and r[5] == 0) for r in fresh)
    assert right >= 0.96 * len(fresh)
    assert score_quality(documents.limit(0), model).count() == 0
    # The classifiers hand over unlabelled documents only, from all of them, no more than agreed, and nearly all rightly.
    taken = surest(documents, good_or_not(labels), model, 60).collect()
    truth = {r[0]: float(r[4] == 1 and r[5] == 0) for r in rows}
    assert 60 <= len(taken) <= 120 and {r.taught for r in taken} == {0, 1} and all(r.doc_id % 3 == 0 for r in taken)
    assert sum(truth[r.doc_id] == r.good for r in taken) >= 0.95 * len(taken)


def test_nothing_to_learn_from(spark, prose):
    documents = spark.createDataFrame([(i, prose(9, i), "en", "s") for i in range(20)], "doc_id long, text string, lang string, source string")
    alike = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for labels in (alike, alike.limit(0)):
        assert (model := train(documents, labels)) is None
        assert {(r.quality, r.keep) for r in score_quality(documents, model).collect()} == {(None, None)}
