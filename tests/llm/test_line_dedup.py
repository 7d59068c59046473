"""Line removal against a plain count over all documents."""

from __future__ import annotations

import random
from collections import Counter

from tillbook.llm.line_dedup import drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts, least, shortest=1):
    count = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    gone = {k for k, n in count.items() if n >= least and len(k) >= shortest}
    kept = [[x for x in (t or "").split("\n") if key(x) not in gone] for t in texts]
    return ["\n".join(k) for k in kept], [(t or "").count("\n") + 1 for t in texts], list(map(len, kept))


def test_lines_in_many_documents_go(spark):
    rng = random.Random(1)
    pool = ["Share this", " share THIS\t", " share this", "É", "é", "", "  ", "\r", "a", "A", "All rights reserved.", *map(str, range(60))]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(300)] + [None, None, "", "\n", "share this\n" * 500]
    rows = [(i, t, i, "n") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, kept string").repartition(3)
    for least, batches in ((10, 4), (40, 1), (25, 7)):
        got = drop_shared_lines(documents, least, batches=batches).orderBy("doc_id").collect()
        kept, lines, left = expected(texts, least)
        assert [r.text for r in got] == kept
        assert [(r.n_lines, r.n_dropped) for r in got] == [(n, n - k) for n, k in zip(lines, left)]
        assert got[0].kept == "n" and len(got[0]) == 5


def test_repeated_rows_and_null_ids_count_as_documents(spark, no_documents):
    rows = [(1, "x\nown one")] * 2 + [(None, "X"), (None, None), (2, "y")]
    got = drop_shared_lines(spark.createDataFrame(rows, no_documents.schema), 3).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got) == [(0, "", 0), (0, "", 1), (1, "own one", 1), (1, "own one", 1), (2, "y", 0)]
    assert drop_shared_lines(no_documents).count() == 0
