"""Tokenized corpora as Parquet files that can be read selectively.

Each row holds one document: its id, its number of ids, and the ids as a list of
32-bit integers. Files follow each other in ascending ``doc_id`` order. Row
groups are small enough to skip, ids are dictionary encoded (one or two bytes
each), ids of documents and counts are delta encoded, and every page has an
index entry, so that a reader of a few documents, or of counts alone, reads
little else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.encoding import encoder, in_groups, tokenizer_file, tokenizer_json
from tillbook.llm.storage import shared_folder

#: Words that a worker remembers, some 200 bytes each: more than elsewhere, since encoding is most of the work here.
REMEMBERED = 1_000_000
#: Characters that are encoded at once, each different piece of them being looked up once.
GROUP = 1 << 22
#: Version 2 pages delta-encode integers that have no dictionary. The dictionary
#: must hold a whole vocabulary of 4-byte ids.
FILE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "snappy",
}


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids below ``path``, which must be new.

    ``documents`` needs ``doc_id`` and ``text``; ``end_id`` closes each document,
    and a null text counts as empty. Rows are dealt by ranges of ``doc_id``
    (nulls first); column ``shard`` numbers these ranges in ascending order.
    """
    source = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = encoder(source.value, REMEMBERED)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for a, b in in_groups(texts, GROUP):
                ids = [np.append(x, np.uint32(end_id)).astype(np.int32) for x in worker.ids(texts[a:b])]
                sizes = np.array([len(x) for x in ids], np.int32)
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(sizes), tokens], ["shard", "doc_id", "n_tokens", "tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    dealt = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = dealt.select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    rows.mapInArrow(encode, f"shard int, doc_id {kind}, n_tokens int, tokens array<int>").write.options(**FILE_OPTIONS).parquet(path)


def token_index(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``start``, where each document's ids begin in the whole sequence.

    ``totals`` has the ids of each shard. Sums are taken within a shard and carried
    over from shard to shard, so no task sees more than one shard's counts.
    """
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    inside = Window.partitionBy("shard").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(before, "shard").withColumn("start", F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).drop("before")


def checksums(files: DataFrame) -> DataFrame:
    """The unsigned crc32 of each document's ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            lists = batch.column(3)
            ids, offsets = np.asarray(lists.values).astype("<u4", copy=False), np.asarray(lists.offsets)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            rows = pa.array(range(row, row + len(sums)), pa.int64())
            row += len(sums)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64()), rows], ["shard", "doc_id", "n_tokens", "ids_crc32", "row"])

    kind = files.schema["doc_id"].dataType.simpleString()
    return files.select("shard", "doc_id", "n_tokens", "tokens").mapInArrow(check, f"shard int, doc_id {kind}, n_tokens int, ids_crc32 long, row long")


def token_files_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files and describe what they hold.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32``, all read back from the files.
    """
    path = shared_folder(spark)
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), path)
    files = spark.read.parquet(path)
    placed = token_index(checksums(files), files.groupBy("shard").agg(F.sum("n_tokens").alias("total")))
    return placed.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")
