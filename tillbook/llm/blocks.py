"""All rows of one table against all rows of another, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.batches import map_batches

#: Asks that are worth a task of their own, and how often a block may be copied to share them out.
PART_ASKS, COPIES = 16, 8

Search = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column of whole numbers as the rows of a matrix; shorter lists are followed by zeros, longer ones cut."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = np.asarray(lists.value_lengths()).astype(np.int64)
    width = int(lengths.max(initial=0)) if width is None else width
    values, row = np.asarray(lists.flatten()), np.repeat(np.arange(len(lists)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lists), width), np.int64)
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    return out


def against_blocks(rows: DataFrame, asks: DataFrame, prepare: Callable[[pa.Table], Search], schema: str | StructType, block_rows: int) -> DataFrame:
    """What every ask finds in every block of ``rows``.

    ``rows`` is dealt into blocks of about ``block_rows`` by its ``vec_id``. A task gets
    one block, which ``prepare`` makes ready, and then the asks as a stream of
    batches, so that it holds one block however many asks there are. The rows
    are sent once and the asks, the small side, once for each block. Only where
    there are fewer blocks than cores are blocks copied, to share out the asks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = -(-rows.count() // block_rows) or 1
    parts = max(1, min(-(-cores // blocks), asks.count() // PART_ASKS, COPIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    held = rows.select(deal(blocks).alias("block"), each(parts).alias("part"), F.struct("*").alias("row"))
    sent = asks.select(each(blocks).alias("block"), deal(parts).alias("part"), F.struct("*").alias("ask"))
    both = held.unionByName(sent, allowMissingColumns=True).withColumn("task", F.col("block") * parts + F.col("part"))
    dealt = both.repartitionById(blocks * parts, "task").select("task", F.col("ask").isNotNull().alias("asks"), "row", "ask").sortWithinPartitions("task", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, task, search = [], None, None
        for batch in batches:
            tasks, asks = np.asarray(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(tasks) != 0) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(tasks)], strict=True):
                if a == b:
                    continue
                if tasks[a] != task:
                    held, task, search = [], tasks[a], None
                if not asks[a]:
                    held.append(pa.RecordBatch.from_struct_array(batch.column(2).slice(a, b - a)))
                elif held or search:
                    if held:
                        search, held = prepare(pa.Table.from_batches(held)), []
                    yield from search(pa.RecordBatch.from_struct_array(batch.column(3).slice(a, b - a)))

    return map_batches(dealt, run, schema)
