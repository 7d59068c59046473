"""Removal of lines that many documents share, with levelled runs of line hashes.

``LineRuns`` keeps how many documents hold each line as sorted runs. Each batch
of documents adds one run to level 0. As soon as a level has ``FANOUT`` runs,
they are merged into one run of the next level, so that a store of n batches has
about ``FANOUT`` runs on each of log(n) levels and every count is rewritten that
often at most. Lines that a merge shows to be frequent leave the counting runs
for runs of their own. From then on a new batch is anti-joined with those before
it becomes a run, so such a line is never stored again.

Only DataFrame functions are used. Line keys are two independent 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.storage import stored

#: Runs of one level that are merged into the next, and batches that the documents table is dealt into.
FANOUT, BATCHES = 3, 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space, A to Z in lower case."""
    return F.translate(F.trim(line, F.lit(" \t\n\x0b\f\r")), UPPER, LOWER)


def hashed(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b"))


def lines(text: Column) -> Column:
    """The text cut at line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(documents: DataFrame, shortest: int, batches: int) -> DataFrame:
    """Each document's ``row``, ``whole``, a hash of all its line keys in their order, ``hashes`` of the distinct ones, and ``batch``."""
    row = F.xxhash64("doc_id", "text")
    texts = documents.select(row.alias("row"), F.transform(lines(F.col("text")), line_key).alias("keys"))
    own = F.transform(F.filter(F.array_distinct("keys"), lambda x: F.char_length(x) >= shortest), hashed)
    return texts.select("row", hashed(F.col("keys")).alias("whole"), own.alias("hashes"), F.pmod(F.xxhash64("keys"), F.lit(batches)).cast("int").alias("batch"))


class LineRuns:
    """Document counts of lines over all batches added so far."""

    def __init__(self, min_documents: int):
        self.min_documents = min_documents
        self.levels: list[list[DataFrame]] = [[]]
        self.frequent: list[DataFrame] = []

    def add(self, keys: DataFrame) -> None:
        """Count a batch of keys, one for each line of a document: those already known to be frequent are left out, the rest makes a new run."""
        counts = keys.groupBy(*KEY).agg(F.count("*").alias("n"))  # first of all, so that a very common line is one row of each task
        for known in self.frequent:
            counts = counts.join(known, KEY, "left_anti")
        self._put(0, counts)

    def _put(self, level: int, counts: DataFrame) -> None:
        run = stored(counts.repartition(*KEY).sortWithinPartitions(*KEY))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            merged = stored(self._merged(self.levels[level]))
            self.levels[level] = []
            self.frequent.append(merged.where(F.col("n") >= self.min_documents).select(*KEY))
            self._put(level + 1, merged.where(F.col("n") < self.min_documents))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n").alias("n"))

    def result(self) -> DataFrame:
        """Keys of all lines that at least ``min_documents`` documents hold."""
        runs = [run for level in self.levels for run in level]
        rest = [self._merged(runs).where(F.col("n") >= self.min_documents).select(*KEY)] if runs else []
        return reduce(DataFrame.unionByName, [*self.frequent, *rest]).distinct()


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, shortest: int = 1, batches: int = BATCHES, copies_once: bool = False) -> DataFrame:
    """Remove every line whose key at least ``min_documents`` documents hold.

    A line's key is the line without surrounding ASCII white space, with A to Z in
    lower case; keys of fewer than ``shortest`` characters are never removed.
    ``documents`` needs ``doc_id`` and ``text``, with unique ids. All columns are
    kept; ``text`` has the lines that stay, joined by line feeds, and ``n_lines``
    and ``n_dropped`` are added. A null text counts as one empty line and becomes
    an empty text. Each row counts as a document; rows with a null id are counted
    and cleaned too. With ``copies_once``, documents with the same line keys in the
    same order count as one, so that a text isn't emptied for having many copies.
    """
    runs = LineRuns(min_documents)
    # The texts are read twice: here to hash their lines, and at the end to drop some.
    found = stored(hashed_lines(documents, shortest, batches), "batch")
    for i in range(batches):
        batch = found.where(F.col("batch") == i)
        batch = batch.dropDuplicates(["whole"]) if copies_once else batch
        runs.add(batch.select(F.explode("hashes").alias("hash")).select("hash.*"))
    frequent = stored(runs.result())
    # Which of its lines a document loses is found on the hashes alone; the texts are shuffled once.
    lost = found.select("row", F.explode("hashes").alias("hash")).select("row", "hash.*").join(frequent, KEY).groupBy("row").agg(F.collect_set("key_a").alias("lost"))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"), lines(F.col("text")).alias("lines"))
    joined = rows.join(lost, "row", "left")
    stays = F.filter("lines", lambda x: ~F.array_contains("lost", F.xxhash64(line_key(x))))
    joined = joined.withColumn("kept", F.when(F.col("lost").isNull(), F.col("lines")).otherwise(stays))
    same = [F.array_join("kept", "\n").alias("text") if c == "text" else F.col("document").getField(c).alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*same, F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def drop_shared_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what stays of each text of the ``documents`` table."""
    cleaned = drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
