"""Token counts of documents, without a shuffle of their words.

A first pass finds the pieces (runs between spaces) that are frequent over the
whole corpus: each task keeps its own most frequent ones, and their sums give a
table of at most ``TABLE_SIZE`` pieces with their token counts, which is
broadcast. The second pass adds up each text's counts from that table; pieces
that it lacks go to the tokenizer once for each worker, which remembers them.
The table only saves work: counts are the tokenizer's own for any table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.encoding import encoder, in_groups, pieces, tokenizer_file, tokenizer_json

#: Entries of the broadcast table; a piece of over LONGEST characters has no place in it.
TABLE_SIZE, LONGEST = 1 << 15, 32
#: What a task hands over of the pieces that it counted, and how many it counts before it drops the rare ones.
TASK_PIECES, TASK_COUNTED = 1 << 13, 1 << 18


def frequent_pieces(documents: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The pieces that are most frequent over all texts, at most ``size``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(pieces(text)[1:])
                if len(seen) > TASK_COUNTED:
                    seen = Counter(dict(seen.most_common(TASK_COUNTED // 4)))
        top = [(p, n) for p, n in seen.most_common(TASK_PIECES) if n > 1 and len(p) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    counted = documents.select("text").mapInArrow(count, "piece string, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [row.piece for row in top.collect()]


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every whole text.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizers file. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens), one row for each input row,
    repeated rows and null ids included. A null text counts as empty, with no
    tokens. Other columns are ignored.
    """
    definition = tokenizer_json(tokenizer)
    found = frequent_pieces(documents)
    sizes = (len(ids) // 4 for ids in encoder(definition).encode([" " + p for p in found]))
    context = documents.sparkSession.sparkContext
    table = context.broadcast(dict(zip(found, sizes, strict=True)))
    source = context.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = encoder(source.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sums = [n for a, b in in_groups(texts) for n in counter.counts(texts[a:b], table.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sums, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return read.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE token counts of the ``documents`` table."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
