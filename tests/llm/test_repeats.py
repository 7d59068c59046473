"""Removed bytes against a plain count of all windows."""

from __future__ import annotations

import random
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillbook.llm.hashing import RangeHashes
from tillbook.llm.repeats import ANCHOR, SharedAnchors, repeat_groups, segments, without_repeats


def expected(texts, length):
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), runs))
    return out


@pytest.mark.parametrize("group", [20_000, 0])
def test_every_repeated_window_goes(spark, prose, group):
    rng = random.Random(7)
    passages = [prose(n, 1000 + n) for n in (6, 12, 20, 40, 90)]
    texts = [None, "", "short", "short", "é" * 150, "ab" * 400, "ab" * 300 + "c", "The " * 300 + prose(30, 3), "x\0" * 90 + "\0" * 200]
    for seed in range(90):
        parts = [prose(rng.randint(0, 40), seed) for _ in range(3)]
        for at in (1, 2):
            part = rng.choice(passages)
            parts.insert(at, part[rng.randint(0, 20) : len(part) - rng.randint(0, 20)])
        texts.append("".join(parts))
    whole = prose(120, 5000)
    texts += [whole, whole] + [f"{whole[:i]}#{whole[i:]}" for i in range(50, 600, 40)]
    rows = [(i, t, b"") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept binary").repartition(4)
    for length in (100, 60):
        got = sorted(without_repeats(documents, length, group).collect())
        want = expected([(t or "").encode() for t in texts], length)
        for r, w, t in zip(got, want, texts, strict=True):
            assert (bytes(r.kept), r.n_removed, r.n_spans) == w, t
            assert r.n_bytes == len((t or "").encode())


def test_repeated_rows_null_ids_and_no_rows(spark, prose, no_documents):
    text = prose(200, 1)
    rows = [(1, text), (1, text), (None, text[:300]), (None, None), (2, prose(200, 2))]
    got = without_repeats(spark.createDataFrame(rows, no_documents.schema), 100).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, len(rows[-1][1]))]
    assert without_repeats(no_documents).count() == 0


def maximal(texts, length):
    """Places of each string that occurs again and has different neighbours on both sides."""
    found = {}
    for size in range(length, max(map(len, texts)) + 1):
        places = defaultdict(list)
        for i, t in enumerate(texts):
            for at in range(len(t) - size + 1):
                places[t[at : at + size]].append((i, at))
        again = {w: p for w, p in places.items() if len(p) > 1}
        if not again:
            break
        for w, where in again.items():
            before = {texts[i][at - 1] if at else (i, at) for i, at in where}
            after = {texts[i][at + size] if at + size < len(texts[i]) else (i, at) for i, at in where}
            if len(before) > 1 and len(after) > 1:
                found[w] = set(where)
    return found


@pytest.mark.parametrize("group", [20_000, 0])
def test_groups_hold_all_occurrences_of_maximal_repeats(spark, prose, group):
    passage, length = prose(30, 1), 60
    texts = [prose(12, 10 + i) + passage[a:b] + prose(9, 50 + i) for i, (a, b) in enumerate([(0, 90), (0, 90), (10, 100), (20, 130), (0, 140), (0, 140), (15, 85)])]
    texts += [prose(20, 90) + prose(20, 91) + prose(20, 90), "ab" * 100]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    groups = defaultdict(set)
    for r in repeat_groups(documents, length, group).collect():
        groups[r.repeat, r.n_bytes].add((r.doc_id, r.start))
    listed = {}
    for (_, size), places in groups.items():
        (string,) = {texts[i][at : at + size] for i, at in places}
        listed[string] = places
        assert size >= length and places == {(i, at) for i, t in enumerate(texts) for at in range(len(t)) if t.startswith(string, at)}
    if group:
        want = maximal(texts[:-1], length)
        whole = {w for w in want if len(segments(np.frombuffer(w.encode(), np.uint8), length)[0]) == 1}
        assert whole and all(listed.get(w) == want[w] for w in whole)
    covered = [{b for (_, size), places in groups.items() for j, at in places if i == j for b in range(at, at + size)} for i in range(len(texts))]
    assert [len(c) for c in covered] == [gone for _, gone, _ in expected([t.encode() for t in texts], length)]


def test_millions_of_one_letter(spark, prose):
    rows = [(0, "a" * 20_000_000), (1, prose(100, 1) + "b" * 500), (2, prose(400_000, 2)), (3, "abc" * 1_000_000)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: len(r.kept) for r in got} == {0: 0, 1: len(prose(100, 1)), 2: len(rows[2][1]), 3: 0}


def test_removal_takes_no_step_for_each_maximal_repeat(prose):
    core, before, n = prose(40, 1)[:100].encode(), prose(200, 2).encode(), 120
    texts = [bytes([128 + i]) + before[len(before) - i // 2 :] + core + bytes([128 + i]) for i in range(n)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    anchor = RangeHashes(np.frombuffer(core, np.uint8)).of(slice(0, 1), slice(ANCHOR, ANCHOR + 1)).view(np.int64)
    shared = SharedAnchors(np.repeat(anchor, n), np.zeros(n, bool), data, offsets, 100)
    steps = []
    sys.setprofile(lambda frame, event, _: steps.append(event) if event == "c_call" else None)
    try:
        which, start, end = shared.spans()
    finally:
        sys.setprofile(None)
    assert (end - start).tolist() == [100 + i // 2 for i in range(n)] and which.tolist() == list(range(n))
    assert len(list(shared.repeats())) == n // 2
    assert len(steps) < 3 * n
