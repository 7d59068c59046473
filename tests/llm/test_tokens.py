"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tillbook.llm.encoding import PieceEncoder, tokenizer_json
from tillbook.llm.packing import Capacity, pack, packed_documents, plan_packing
from tillbook.llm.storage import shared_folder, stored
from tillbook.llm.token_counts import token_counts
from tillbook.llm.token_files import checksums, token_index, write_token_files


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys_on_random_characters(tokenizer_dir, name):
    path = os.path.join(tokenizer_dir, name)
    own, plain = PieceEncoder(tokenizer_json(path)), Tokenizer.from_file(path)
    spaces = "    \n\t\r\x0b\x1c\x1f\x85\xa0 ᠎   　﻿"
    rng = random.Random(4)
    alphabet = spaces + "aabcdeIÉßé́̇ͅΣσİDž12²½'s!?._東ก‍🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(4000)] + ODD_TEXTS[1:]
    texts += [f"a {chr(c)} {chr(c)}b{chr(c)} " for c in range(1, 0x3200) if not 0xD800 <= c < 0xE000]
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in own.ids(texts)] == expected
    assert own.counts(texts, {}) == list(map(len, expected))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_reach_the_tokenizer_together(tokenizer_dir, monkeypatch, name):
    path = os.path.join(tokenizer_dir, name)
    own, plain = PieceEncoder(tokenizer_json(path)), Tokenizer.from_file(path)
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("aeinorstéßÜ", k=rng.randint(1, 12))) + rng.choice(["", "", ".", ",", "!!", "-"])
    texts = ["".join(word() + rng.choice("   \n") for _ in range(200)) + "end" for _ in range(20)]
    encode, given = own.encode, []
    monkeypatch.setattr(own, "encode", lambda some: given.extend(some) or encode(some))
    assert [x.tolist() for x in own.ids(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(given) < 50  # of some 4,000 different words


def test_counts(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    twice = odd_documents.unionByName(odd_documents)
    got = sorted(map(tuple, token_counts(twice, path).collect()))
    sizes = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS)]
    assert got == sorted([(*x, x[2] > 512) for x in sizes] * 2)
    assert token_counts(no_documents, path).count() == 0


def test_token_files_hold_every_id_in_order(spark, odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in ODD_TEXTS]
    folder = shared_folder(spark)
    write_token_files(odd_documents, path, folder)
    files = spark.read.parquet(folder)
    assert [r.tokens for r in files.orderBy("doc_id").collect()] == ids
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_index(checksums(files), files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))).collect()}
    starts = np.cumsum([0, *map(len, ids)])
    assert got == {i: (starts[i], len(x), zlib.crc32(np.array(x, "<u4"))) for i, x in enumerate(ids)}
    write_token_files(no_documents, path, folder := shared_folder(spark))
    assert spark.read.schema(files.schema).parquet(folder).count() == 0


def check_places(rows, capacity: Capacity) -> int:
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity.tokens and len(places) <= (capacity.pieces or end)
        assert sum(n * n for _, n in places) <= (capacity.attention or end**2)
    return len(bins)


def test_documents_fill_sequences(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packed_documents(odd_documents.unionByName(odd_documents.where("doc_id = 4")), path).collect()
    sequences = check_places(rows, Capacity())
    total = 0
    for i, t in enumerate(ODD_TEXTS):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        want = [(k, at, len(ids[at : at + 4096]), zlib.crc32(np.array(ids[at : at + 4096], "<u4"))) for k, at in enumerate(range(0, len(ids), 4096))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == sorted(want * (1 + (i == 4)))
        total += len(ids)
    assert sequences == -(-total // 4096)
    assert packed_documents(no_documents, path).count() == 0


@pytest.mark.parametrize("capacity", [Capacity(100), Capacity(100, 3), Capacity(100, 5, 10_000, (1, 1, 1)), Capacity(100, 4, 10_000, (1, 0.5, 0.5), "product")])
def test_every_capacity_holds(spark, capacity):
    rng = random.Random(3)
    rows = [(i, 0, rng.choice([100, 50, 33, rng.randint(1, 100)]), i) for i in range(3000)]
    pieces = stored(spark.createDataFrame(rows, "doc_id long, piece int, length long, rank int").repartition(4))
    placed = pack(pieces, capacity)
    assert placed.columns == ["doc_id", "piece", "length", "rank", "sequence_id", "offset"]
    got = placed.collect()
    assert sorted(tuple(r)[:4] for r in got) == rows
    used = check_places(got, capacity)
    assert used >= sum(r[2] for r in rows) / 100
    if capacity == Capacity(100):
        assert used <= 1.01 * sum(r[2] for r in rows) / 100 + 1
    with pytest.raises(ValueError):
        pack(pieces.withColumn("length", F.lit(101)), capacity)


def test_plan_grows_with_distinct_lengths_only():
    capacity = Capacity(64)
    assert len(plan_packing({n: 10**9 + n for n in range(1, 65)}, capacity)) < 64 * 64
