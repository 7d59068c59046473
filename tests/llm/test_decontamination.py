"""Benchmark matches against a plain search for every window."""

from __future__ import annotations

import random
import re

from tillbook.llm.decontamination import benchmark_blocks, benchmark_matches, clean_documents, hit_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    own, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(10, len(item))
        wanted = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                found.add(name)
    return len(own), len(hit), sorted(found)


def test_all_windows_are_found(spark):
    rng = random.Random(5)
    some = lambda n: [rng.choice(["a", "b", "é", "The", "the", "x1"]) for _ in range(n)]
    items = [(i, rng.choice([" ", "-", ", "]).join(some(rng.choice([3, 9, 10, 11, 25])))) for i in range(12)] + [(50, ""), (51, "!?"), (52, "zz"), (53, None), (None, "a a")]
    texts = [None, "", "...", "zz", "ZZ zzz", *(" ".join(some(n)) for n in (1, 2, 9, 10, 11, 200, 3000))]
    for i in range(60):
        part = split(rng.choice(items[:12])[1])
        part = part[rng.randint(0, 3) : rng.randint(8, 30)]
        texts.append("; ".join(some(rng.randint(0, 9)) + part + ["other"] * rng.randint(0, 2) + part))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(2)
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    for block_bytes in (1_000_000, 60):
        got = {r.doc_id: r for r in benchmark_matches(documents, benchmark, block_bytes=block_bytes).withColumn("hit", hit_words()).collect()}
        for i, text in enumerate(texts):
            want = expected(text, [x for x in items if x[0] is not None])
            assert (got[i].n_words, got[i].hit, sorted({int(m.item_id) for m in got[i].matches})) == want, (i, text)
    clean = clean_documents(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {i for i in got if not got[i].matches}


def test_longest_match_and_its_place(spark):
    item = " ".join(f"w{i}" for i in range(40))
    documents = spark.createDataFrame([(1, "so it goes: " + " ".join(f"W{i}" for i in range(5, 33)) + " end")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    assert [tuple(m) for m in benchmark_matches(documents, benchmark).first().matches] == [("q", 3, 28)]
    assert benchmark_matches(documents, benchmark.limit(0)).first().matches == []
    assert benchmark_matches(documents.limit(0), benchmark).count() == 0


def test_a_larger_benchmark_has_more_blocks_of_the_same_size(spark, prose):
    items = spark.createDataFrame([(i, prose(100, i)) for i in range(300)], "item_id long, text string")
    counts = [len(benchmark_blocks(items.where(f"item_id < {n}"), 10, 20_000)) for n in (30, 300)]
    assert counts[0] <= 2 + 30 * 600 // 20_000 and 7 <= counts[1] <= 12
