"""Vector best-fit packing of token pieces into training sequences.

A sequence has three capacities: tokens, pieces, and attention cost (the sum of
squared piece lengths). What a piece needs of each follows from its length
alone, so a corpus is packed by its histogram of lengths, which has at most
``tokens`` entries however large the corpus is. The plan places lengths from the
longest down. Each goes to the sequences whose remaining capacities fit it best,
all sequences in the same state at once. Spark then numbers the pieces of each
length and looks up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches
from tillbook.llm.encoding import CACHED_PIECES, encoder, in_groups, tokenizer_file, tokenizer_json
from tillbook.llm.storage import stored

#: Groups in which the pieces of one length are numbered.
SALTS = 1024


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most; None: no limit besides the tokens.

    ``weights`` are those of tokens, pieces and attention cost in a fit.
    ``by`` is ``residual`` (the least weighted norm of what stays free) or
    ``product`` (the largest weighted product of need and free capacity).
    """

    tokens: int = 4096
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    by: str = "residual"

    def limits(self) -> np.ndarray:
        if self.attention is not None and self.attention < self.tokens**2:
            raise ValueError("attention must allow for one full piece: tokens squared")
        if self.pieces is not None and self.pieces < 1:
            raise ValueError("a sequence must hold a piece at least")
        return np.array([self.tokens, self.pieces or self.tokens, self.attention or self.tokens**2], np.int64)


def plan_packing(lengths: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Places for ``lengths[n]`` pieces of each length n.

    Returns rows (length, first, count, sequence, offset): the pieces of that length
    numbered from ``first`` on, ``count`` of them, go to sequences numbered from
    ``sequence`` on, one in each, at ``offset``.
    """
    full = capacity.limits()
    weights = np.array(capacity.weights) / full
    free = np.zeros((64, 3), np.int64)  # a row for each state; sequences in one state have consecutive numbers
    first, count = np.zeros(64, np.int64), np.zeros(64, np.int64)
    states = opened = 0
    out = []
    for length in sorted(lengths, reverse=True):
        need, left, done = np.array([length, 1, length * length]), lengths[length], 0
        while left:
            fits = np.flatnonzero((free[:states] >= need).all(1) & (count[:states] > 0))
            if len(fits):
                if capacity.by == "product":
                    best = fits[np.argmax((free[fits] * weights) @ (need / full))]
                else:
                    best = fits[np.argmin((((free[fits] - need) * weights) ** 2).sum(1))]
                start, many, room = int(first[best]), min(left, int(count[best])), free[best].copy()
                first[best] += many
                count[best] -= many
            else:  # no open sequence takes it: new ones, as many as these pieces alone would fill
                each = int(min(full // need))
                start, many, room = opened, -(-left // each), full.copy()
                opened += many
            out.append((length, done, many, start, int(full[0] - room[0])))
            left, done = left - many, done + many
            if states == len(free):
                used = np.flatnonzero(count[:states] > 0)
                states = len(used)
                size = max(64, 2 * states)
                free, first, count = (np.concatenate((x[used], np.zeros((size - states, *x.shape[1:]), np.int64))) for x in (free, first, count))
            free[states], first[states], count[states] = room - need, start, many
            states += 1
    return out


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity.tokens``.

    Pieces of a sequence follow each other without gaps from offset 0. ``pieces``
    is read twice and must give the same rows both times, as a stored table does.
    All columns are kept, though not earlier ones of the two new names. Repeated
    rows are pieces of their own. A null or impossible length raises an error.
    """
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)))
    sizes = rows.groupBy("length", "salt").agg(F.count("*").alias("n"))
    sizes = stored(sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")))
    lengths = {row.length: row.n for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).limit(capacity.tokens + 2).collect()}
    if any(n is None or not 0 < n <= capacity.tokens for n in lengths):
        raise ValueError(f"lengths must be 1 to {capacity.tokens}")
    places: dict[int, list[tuple[int, int, int]]] = {}
    for length, done, _, sequence, offset in plan_packing(lengths, capacity):
        places.setdefault(length, []).append((done, sequence - done, offset))
    plan = pieces.sparkSession.createDataFrame([(n, x) for n, x in places.items()], "length long, places array<struct<first: long, shift: long, offset: long>>")
    # A frequent length is numbered in many groups at once, each from where the ones before it end.
    numbered = rows.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1)
    numbered = numbered.join(sizes.drop("n"), ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = numbered.join(plan, "length").withColumn("place", F.expr("element_at(filter(places, x -> x.first <= rank), -1)"))
    same = [F.col("row").getField(c).alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*same, (F.col("rank") + F.col("place.shift")).alias("sequence_id"), F.col("place.offset").alias("offset"))


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 4096, remembered: int = CACHED_PIECES) -> DataFrame:
    """The ids of every whole text and the end id, cut into pieces of ``longest`` where there are more.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids`` and ``ids_crc32``, the unsigned crc32 of the ids as little-endian
    32-bit integers. A null text counts as empty: one piece with the end id. Each worker
    remembers the ids of ``remembered`` words: fewer take less memory and more time.
    """
    source = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = encoder(source.value, remembered)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in in_groups(texts):
                rows, starts, ids, ends = [], [], [], [0]
                for i, found in enumerate(worker.ids(texts[a:b]), a):
                    for at in range(0, len(found) + 1, longest):
                        rows.append(i)
                        starts.append(at)
                        ends.append(ends[-1] + min(longest, len(found) + 1 - at))
                    ids += [found, np.array([end_id], np.uint32)]
                flat = np.concatenate(ids).astype("<u4", copy=False)
                sums = [zlib.crc32(flat[x:y]) for x, y in zip(ends[:-1], ends[1:], strict=True)]
                starts = np.array(starts, np.int64)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array((starts // longest).astype(np.int32)), pa.array(starts), pa.array(np.diff(ends)), pa.array(sums, pa.int64()), lists],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>")


def packed_documents(documents: DataFrame, tokenizer: str, remembered: int = CACHED_PIECES) -> DataFrame:
    """Where each piece of ``documents`` goes in sequences of 4096 tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Texts are encoded once; only their pieces'
    lengths and checksums are stored and shuffled.
    """
    return pack(stored(token_pieces(documents, tokenizer, remembered=remembered).drop("ids")))


def packed_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` table into as few sequences of 4096 tokens as best-fit finds."""
    return packed_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
