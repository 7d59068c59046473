"""Exact nearest vectors by inner product, from a bit-sliced index.

Vectors are integers. A block of them is indexed by component: one bitmap over
the block's rows for each of the component's leading bits. For a query, the
components' slices are added up, weighted by the query, with bitmap arithmetic
alone. The sum's slices then give the k-th best value from the most significant
bit downward. Left-out low bits can move a score by a known amount at most: the
rows within it of that value get their exact inner products, which decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.blocks import Search, against_blocks, matrix

#: Rows in one index, and bits of a component that are indexed.
BLOCK_ROWS, SLICES = 1 << 16, 7
SCALE = 1024


class BitSlicedIndex:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(0)
        spread = int((vectors - self.low).max())
        self.shift = max(0, spread.bit_length() - SLICES)
        self.slices = max(1, spread.bit_length() - self.shift)
        leading = (vectors - self.low) >> self.shift
        self.words = -(-len(vectors) // 64)
        bits = np.zeros((vectors.shape[1], self.slices, self.words * 8), np.uint8)
        for k in range(self.slices):
            packed = np.packbits((leading >> k & 1).astype(bool), axis=0, bitorder="little")
            bits[:, k, : len(packed)] = packed.T
        self.bits = bits.view(np.uint64)
        self.every = np.zeros(self.words * 8, np.uint8)
        self.every[: -(-len(vectors) // 8)] = np.packbits(np.ones(len(vectors), bool), bitorder="little")
        self.every = self.every.view(np.uint64)

    def _weighted_sum(self, query: np.ndarray) -> np.ndarray:
        """Slices of the sum over all components of weight times leading bits, up to a constant.

        A negative weight counts the bits' complement, so that nothing is ever subtracted.
        """
        weights = np.abs(query)
        size = int((weights.sum() * ((1 << self.slices) - 1))).bit_length() + 1
        total, carry, free = np.zeros((size, self.words), np.uint64), np.empty(self.words, np.uint64), np.empty(self.words, np.uint64)
        top = size - 1  # slices from ``first`` to ``top`` hold the sum
        first = int(weights.max()).bit_length()
        for k in range(first - 1, -1, -1):
            for d in np.flatnonzero(weights >> k & 1):
                carry[:] = 0
                for i in range(k, top + 1):
                    line = total[i]
                    if i - k < self.slices:
                        own = self.bits[d, i - k]
                        if query[d] < 0:
                            own = ~own
                        np.bitwise_xor(line, own, out=free)
                        own = own & line
                        np.bitwise_xor(free, carry, out=line)
                        carry &= free
                        carry |= own
                    else:
                        np.bitwise_and(line, carry, out=free)
                        line ^= carry
                        carry, free = free, carry
                        if (i - k) % 4 == 0 and not carry.any():
                            break
        return total

    def _at_least(self, total: np.ndarray, value: int) -> np.ndarray:
        above, equal = np.zeros_like(self.every), self.every.copy()
        for i in range(len(total) - 1, -1, -1):
            if value >> i & 1:
                equal &= total[i]
            else:
                above |= equal & total[i]
                equal &= ~total[i]
        return above | equal

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` with the highest inner products: all that are, and few others."""
        if len(self.vectors) <= k or not query.any():
            return np.arange(len(self.vectors))
        total = self._weighted_sum(query)
        sure, tied, bound = np.zeros_like(self.every), self.every.copy(), 0
        for i in range(len(total) - 1, -1, -1):
            with_bit = sure | (tied & total[i])
            if int(np.bitwise_count(with_bit).sum()) >= k:
                tied &= total[i]
                bound |= 1 << i
            else:
                sure = with_bit
                tied &= ~total[i]
        error = int(np.abs(query).sum()) * ((1 << self.shift) - 1)
        found = self._at_least(total, max(0, bound - (error >> self.shift) - 1))
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), count=len(self.vectors), bitorder="little"))


def best(ids: np.ndarray, index: BitSlicedIndex, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Rows (query, row, score) of the ``k`` best rows of one block for each query."""
    out = []
    for own, query in zip(query_ids.tolist(), queries, strict=True):
        rows = index.candidates(query, k + int((ids == own).sum()))
        rows = rows[ids[rows] != own]
        scores = index.vectors[rows] @ query
        order = np.lexsort((ids[rows], -scores))[:k]
        out += zip([own] * len(order), ids[rows][order].tolist(), scores[order].tolist(), strict=True)
    return out


def quantised(embeddings: DataFrame, scale: int = SCALE, *others: str) -> DataFrame:
    """``vec_id``, any ``others`` and the vector as integers; rows with a null id, or a null or non-finite component, are left out."""
    whole = F.expr("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    return embeddings.where(whole).select("vec_id", *others, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` (long) and ``vector`` (longs); a shorter vector counts as
    followed by zeros. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``. Ties go to the smaller ``vec_id``, and rows with the query's own id
    are no candidates. All rows are compared with all queries, block by block.
    Queries with the same id and vector are one.
    """

    def prepare(block: pa.Table) -> Search:
        ids, index = block["vec_id"].to_numpy(), BitSlicedIndex(matrix(block["vector"]))

        def search(asks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found = best(ids, index, asks["vec_id"].to_numpy(), matrix(asks["vector"], index.vectors.shape[1]), k)
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        return search

    found = against_blocks(vectors, queries.distinct(), prepare, "query_id long, vec_id long, score long", BLOCK_ROWS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth one."""
    vectors = quantised(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
