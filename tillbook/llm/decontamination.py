"""Benchmark passages in training documents, found with suffix arrays.

Each batch of documents is a shard. Its suffix array sorts the places where a run
of words begins that all occur in the benchmark: no other place can match. Every
suffix of every benchmark item is then looked up by binary search, and matches
that follow each other are joined to the longest verbatim match.

The benchmark's suffixes are made in tasks and stored in blocks of bounded size.
Spark copies these files to every executor, whose workers search for one block
at a time, so that memory doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import WORDS_BYTES, map_batches, text_parts, whole_groups
from tillbook.llm.hashing import words
from tillbook.llm.storage import stored

#: Words in which a match must agree at least; a shorter item must occur whole.
WINDOW = 10
#: Bytes of benchmark text that are searched for at once; a longer item goes alone.
BLOCK_BYTES = 4_000_000
MATCHES = "array<struct<item_id: string, start: int, words: int>>"


@dataclass(frozen=True)
class Suffixes:
    """The suffixes of some benchmark items, each cut to one window."""

    vocabulary: np.ndarray  # sorted hashes of all words; a word's number is its place here plus 1
    keys: np.ndarray  # windows as big-endian word numbers, so that they sort as bytes
    sizes: np.ndarray  # words of each window
    items: np.ndarray
    places: np.ndarray
    names: list[str]

    def row(self) -> pa.RecordBatch:
        """The block as one row, to be stored."""
        arrays = [pa.array([getattr(self, f.name).tobytes()], pa.binary()) for f in fields(self)[:-1]]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([self.names], pa.list_(pa.string()))], [f.name for f in fields(self)])

    @classmethod
    def read(cls, path: str, size: int) -> Suffixes:
        row = pq.read_table(path)
        kinds = {"vocabulary": np.uint64, "keys": f"S{4 * size}"}
        return cls(*(np.frombuffer(row[f.name][0].as_buffer(), kinds.get(f.name, np.int64)) for f in fields(cls)[:-1]), row["names"][0].as_py())


def as_bytes(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as fixed-width strings that sort in the same order."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def windows(numbers: np.ndarray, at: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """The next ``size`` word numbers from each place on, with 0 after the text's end."""
    steps = at[:, None] + np.arange(size)
    return np.where(steps < end[:, None], numbers[np.minimum(steps, len(numbers) - 1)], 0)


def benchmark_suffixes(texts: pa.Array, names: list[str], size: int) -> Suffixes | None:
    hashes, bounds = [], [0]
    for _, data, offsets in text_parts(texts):
        found, at = words(data, offsets)
        hashes.append(found)
        bounds += (bounds[-1] + at[1:]).tolist()
    found = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    if not len(found):
        return None
    vocabulary, numbers = np.unique(found, return_inverse=True)
    bounds = np.array(bounds)
    item = np.repeat(np.arange(len(names)), np.diff(bounds))
    at, begin, end = np.arange(len(found)), bounds[item], bounds[item + 1]
    keep = (at + size <= end) | ((at == begin) & (end - begin < size))
    at, item, begin, end = at[keep], item[keep], begin[keep], end[keep]
    return Suffixes(vocabulary, as_bytes(windows(numbers + 1, at, end, size)), np.minimum(size, end - at), item, at - begin, names)


def search(data: np.ndarray, offsets: np.ndarray, wanted: Suffixes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest matches in one shard: the number of words of each text, and rows of text, item, start and words."""
    hashes, bounds = words(data, offsets)
    none = np.zeros((0, 4), np.int64)
    if not len(hashes):
        return np.diff(bounds), none
    number = np.minimum(np.searchsorted(wanted.vocabulary, hashes), len(wanted.vocabulary) - 1)
    known = wanted.vocabulary[number] == hashes
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    # A place can match if known words go on from there for as long as the shortest window.
    unknown = np.append(np.flatnonzero(~known), len(hashes))
    at = np.flatnonzero(known)
    end = np.minimum(unknown[np.searchsorted(unknown, at)], bounds[text[at] + 1])
    at, end = (x[end - at >= wanted.sizes.min()] for x in (at, end))
    if not len(at):
        return np.diff(bounds), none
    keys = as_bytes(windows(number + 1, at, end, size))
    order = np.argsort(keys, kind="stable")
    suffixes, at = keys[order], at[order]
    upper = wanted.keys.view(np.uint8).reshape(-1, size, 4).copy()
    upper[np.arange(size) >= wanted.sizes[:, None]] = 255  # whatever may follow a short item
    low, high = np.searchsorted(suffixes, wanted.keys, "left"), np.searchsorted(suffixes, upper.reshape(len(upper), -1).view(wanted.keys.dtype).ravel(), "right")
    many = high - low
    if not many.any():
        return np.diff(bounds), none
    found = np.repeat(np.arange(len(many)), many)
    place = at[np.arange(len(found)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)]
    # Windows of one item that start one word after another in both texts are one match.
    rows = np.stack([text[place], wanted.items[found], place - bounds[text[place]], wanted.sizes[found], wanted.places[found]], 1)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 2] - rows[:, 4], rows[:, 1], rows[:, 0]))]
    line = np.stack([rows[:, 0], rows[:, 1], rows[:, 2] - rows[:, 4]], 1)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(line, axis=0) != 0).any(1) | (np.diff(rows[:, 2]) != 1))))
    last = np.append(new[1:], len(rows)) - 1
    return np.diff(bounds), np.stack([rows[new, 0], rows[new, 1], rows[new, 2], rows[last, 2] + rows[last, 3] - rows[new, 2]], 1)


def benchmark_blocks(benchmark: DataFrame, size: int, block_bytes: int) -> list[str]:
    """Names of files on every executor that each hold the suffixes of some benchmark items."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    blocks = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            edges = [0, *(np.flatnonzero(np.diff(table["block"].to_numpy())) + 1).tolist(), len(table)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = table.slice(a, b - a)
                if found := benchmark_suffixes(part["text"].combine_chunks(), part["item_id"].to_pylist(), size):
                    yield found.row()

    schema = "vocabulary binary, keys binary, sizes binary, items binary, places binary, names array<string>"
    files = stored(map_batches(dealt.repartitionById(blocks, "block").sortWithinPartitions("block"), build, schema)).where("names is not null")
    paths = sorted({row.path for row in files.select(F.input_file_name().alias("path")).collect()})
    for path in paths:
        benchmark.sparkSession.sparkContext.addFile(path)
    return [path.rsplit("/", 1)[-1] for path in paths]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words`` and ``matches`` to documents: item, first word and number of words of each longest match.

    Words are runs of ASCII letters and digits and of non-ASCII characters; A to Z
    count as lower case. A match has ``size`` words or more, or is a whole shorter
    item. ``documents`` needs ``text`` (null: no words), and ``benchmark`` needs
    ``item_id`` and ``text``; rows of it with a null are left out, and rows with
    the same ``item_id`` are one item. All columns of ``documents`` are kept, except
    earlier ones of the two new names.
    """
    kept = [c for c in documents.columns if c not in ("n_words", "matches")]
    blocks = benchmark_blocks(benchmark, size, block_bytes)
    at = kept.index("text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, block = "", None
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            matches: list[list[dict]] = [[] for _ in range(len(batch))]
            for own in blocks or [""]:
                if own != name:
                    block = None  # gone before the next one comes
                    name, block = own, Suffixes.read(SparkFiles.get(own), size)
                for rows, data, offsets in text_parts(batch.column(at), WORDS_BYTES):
                    if block is None:
                        counts[rows] = np.diff(words(data, offsets)[1])
                        continue
                    counts[rows], found = search(data, offsets, block, size)
                    for text, item, start, length in found.tolist():
                        matches[rows.start + text].append({"item_id": block.names[item], "start": start, "words": length})
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts), pa.array(matches, kind)], [*batch.schema.names, "n_words", "matches"])

    read = documents.select(*kept)
    schema = read.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.lit(None).cast(MATCHES)}).schema
    return map_batches(read, find, schema)


def hit_words(matches: str = "matches") -> Column:
    """How many words of a document lie inside any match."""
    spans = f"array_sort(transform({matches}, m -> struct(m.start as a, m.start + m.words as b)))"
    step = "(s, m) -> struct(s.n + greatest(0, m.b - greatest(m.a, s.last)) as n, greatest(s.last, m.b) as last)"
    return F.expr(f"aggregate({spans}, struct(0 as n, 0 as last), {step}, s -> cast(s.n as long))")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    found = benchmark_matches(documents.select(F.struct("*").alias("document"), "text"), benchmark)
    return found.where(F.size("matches") == 0).select("document.*")


def benchmark_overlap_at(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text of ``documents`` repeats items of ``benchmark``, and which items."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = benchmark_matches(documents.select("doc_id", "text"), benchmark).withColumn("items", F.expr("array_sort(array_distinct(matches.item_id))"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"),
    )
