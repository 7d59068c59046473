"""Near-duplicate classes and link counts against all exact similarities."""

from __future__ import annotations

import random
import re

import pytest

from pyspark.sql import functions as F

from tillbook.llm import near_duplicates
from tillbook.llm.components import connected_components
from tillbook.llm.near_duplicates import forest_links, prefix_length, signatures, similar_documents, without_near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    own = WORD.findall((text or "").lower())
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(rows):
    sets = {i: runs(t) for i, t in rows}
    near = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        if i not in classes:
            todo = [i]
            while todo:
                if (j := todo.pop()) not in classes:
                    classes[j] = i
                    todo += near[j]
    return {i: (classes[i], len(near[i])) for i in sets}


@pytest.mark.parametrize("block", [1_000_000, 3000])
def test_classes_and_links(spark, prose, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = random.Random(2)
    texts = [None, "", "!!", "one", "One.", "a b c d", "a b c d e", "a b c d e", prose(20000, 1), prose(20000, 1) + " end"]
    for seed in range(60):
        text = prose(rng.choice([8, 40, 150]), seed).split()
        for _ in range(rng.choice([1, 1, 2, 5])):
            texts.append(" ".join(w if rng.random() > 0.008 else "other" for w in text))
    base = prose(120, 99).split()
    texts += [" ".join([*base[:i], f"x{i}", *base[i + 1 :]]) for i in range(0, 120, 2)]  # many texts that are all alike
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    documents = spark.createDataFrame([(i, t, 0, "") for i, t in rows], "doc_id long, text string, node int, cluster string").repartition(3)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(documents).collect()}
    want = expected(rows)
    assert len(got) == len(rows)
    assert sum(got[i] == want[i] for i in got) >= 0.98 * len(got)  # banding finds a pair with a set probability
    clean = without_near_duplicates(documents)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (c, _) in got.items() if i == c}


def test_repeated_rows_null_ids_and_no_rows(spark, no_documents):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b"), (3, None)]
    got = similar_documents(spark.createDataFrame(rows, no_documents.schema)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 3)]
    assert similar_documents(no_documents).count() == 0


@pytest.mark.parametrize(("changes", "lengths"), [(1, [8]), (8, [8, 6])])
def test_prefixes_are_shortened_for_less_similar_pairs(spark, prose, changes, lengths):
    rows = []
    for seed in range(120):
        words = prose(400, seed).split()
        other = ["odd" if i % 50 == 20 and i < 50 * changes else w for i, w in enumerate(words)]
        rows += [(2 * seed, " ".join(words)), (2 * seed + 1, " ".join(other))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    texts = signatures(documents).withColumnRenamed("doc_id", "node").withColumn("copies", F.lit(1).cast("long"))
    links, used = forest_links(documents, texts, 0.8, 0.998)
    assert used == lengths
    want = sum(len(runs(a) & runs(b)) >= 0.8 * len(runs(a) | runs(b)) for (_, a), (_, b) in zip(rows[::2], rows[1::2]))
    assert want == 120 and links.agg(F.sum("n_texts")).first()[0] >= 2 * 0.99 * want


def test_prefix_shortens_until_recall_is_met():
    assert prefix_length(1.0, 0.999) == near_duplicates.LABEL_BYTES
    lengths = [prefix_length(0.8, r) for r in (0.5, 0.9, 0.99, 0.9999)]
    assert lengths == sorted(lengths, reverse=True)
    assert 1 - (1 - 0.8 ** prefix_length(0.8, 0.998)) ** near_duplicates.TREES >= 0.997


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (500, 501)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 500: 500, 501: 500}
    assert connected_components(links.limit(0)).count() == 0
