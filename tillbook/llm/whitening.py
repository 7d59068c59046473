"""Whitening of embeddings with a covariance from variances alone.

The variance of a sum is Var(x + y) = Var(x) + Var(y) + 2 Cov(x, y), so the variances
of all dimensions and of the sums of all pairs of dimensions give every covariance
(polarisation). Entries are whole numbers and are centred at the whole number next
to their mean before they are squared. Squares are added up exactly, in any order, and
the remaining fraction of the mean is taken off exactly at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches
from tillbook.llm.blocks import matrix
from tillbook.llm.storage import stored
from tillbook.llm.vector_search import quantised

SCALE, SHIFT = 1024, 100_000
#: Rows whose squares are added up at once, and the largest centred entry that allows it in 64 bits.
PART_ROWS, LARGEST = 4096, 1 << 24


@dataclass(frozen=True)
class Whitening:
    """Axes along which centred vectors have variance one, from the largest share of all variance down."""

    count: int
    sums: list[int]  # of each dimension over all vectors
    values: np.ndarray  # eigenvalues of the covariance, falling
    axes: np.ndarray  # unit eigenvectors as columns
    total: float  # variance of all dimensions together

    @property
    def centre(self) -> np.ndarray:
        """The whole number next to each dimension's mean."""
        return np.array([round(Fraction(s, self.count)) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the mean lacks to that number, times the number of vectors."""
        return np.array([self.count * int(c) - s for s, c in zip(self.sums, self.centre, strict=True)], np.int64)


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for a in range(0, len(batch), PART_ROWS):
            part = batch.slice(a, PART_ROWS)
            yield part, matrix(part["vector"], width) + SHIFT


def _totals(vectors: DataFrame, width: int, measure) -> list[int]:
    """Exact sums over all vectors of the whole numbers that ``measure`` gives for each part of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for _, x in _parts(batches, width):
            sums = sums + measure(x).astype(object)
        if isinstance(sums, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array([str(s) for s in sums])], ["place", "total"])

    found = map_batches(vectors.select("vector"), add, "place int, total string")
    rows = found.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")).orderBy("place").collect()
    return [int(row.total) for row in rows]


def pair_squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions."""
    if np.abs(x).max(initial=0) > LARGEST:
        x = x.astype(object)
    pairs = [((x[:, i : i + 1] + x[:, i + 1 :]) ** 2).sum(0) for i in range(x.shape[1] - 1)]
    return np.concatenate([(x**2).sum(0), *pairs])


def covariance(count: int, rest: np.ndarray, squares: list[int]) -> np.ndarray:
    """The covariance of all dimensions from ``pair_squares`` of entries centred but for ``rest``."""
    size = len(rest)
    # count squared times the variance, in whole numbers: nothing is lost when variances are subtracted
    exact = lambda total, own: count * total - own * own
    own = [exact(squares[i], int(rest[i])) for i in range(size)]
    out, k = np.diag([v / count**2 for v in own]).astype(float), size
    for i in range(size):
        for j in range(i + 1, size):
            both = exact(squares[k], int(rest[i]) + int(rest[j]))
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * count**2)
            k += 1
    return out


def fit(vectors: DataFrame) -> Whitening | None:
    """Learn from all ``vectors`` (lists of whole numbers); None if there are none, or only empty ones."""
    shape = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not shape.width:
        return None
    sums = _totals(vectors, shape.width, lambda x: x.sum(0))
    start = Whitening(shape.n, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    centre = start.centre
    found = covariance(shape.n, start.rest, _totals(vectors, shape.width, lambda x: pair_squares(x - centre)))
    values, axes = np.linalg.eigh(found)
    return Whitening(shape.n, sums, values[::-1], axes[:, ::-1], float(np.trace(found)))


def whitened(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project embeddings on the directions of largest variance, scaled to variance one.

    ``embeddings`` needs ``vec_id`` and ``embedding``. Components become floor(1024 * x) + 100000.
    Rows with a null id or vector, or a null or non-finite component, are left out; a
    shorter vector counts as followed by zeros. Repeated rows all count. Returns for
    each row and each of at most ``components`` directions:

    * ``vec_id``, ``component`` (from 1) and ``n``, the number of vectors learnt from
    * ``deviation``: squared distance from the mean, times ``n`` squared, exact (decimal)
    * ``whitened``: null for a direction in which all vectors are alike
    * ``explained``: the direction's share of all variance, null if there is none
    * ``identity_error``: how far the covariance of ``whitened`` is from the identity at most
    """
    vectors = stored(quantised(embeddings, SCALE))
    model = fit(vectors)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation decimal(38, 0), whitened double, explained double"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema).selectExpr("vec_id", "component", "0L as n", "deviation", "whitened", "explained", "0d as identity_error")
    centre, rest, width = model.centre, model.rest, len(model.sums)
    count = min(components, width)
    some = model.values[:count] > model.total * width * np.finfo(float).eps
    scaled = model.axes[:, :count] / np.where(some, np.sqrt(np.where(some, model.values[:count], 1)), np.inf)
    explained = model.values[:count] / model.total if model.total else np.full(count, np.nan)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre + rest / model.count) @ scaled

    def deviations(x: np.ndarray) -> list[int]:
        """(n * x - sum) ** 2 over all dimensions, from the parts of n * (x - centre) + rest."""
        x = x - centre
        if int(np.abs(x).max(initial=0)) * max(model.count, LARGEST) * width >= 1 << 62:
            x = x.astype(object)
        own, both, last = (x**2).sum(1).tolist(), (x * rest).sum(1).tolist(), sum(int(r) ** 2 for r in rest)
        return [model.count**2 * a + 2 * model.count * b + last for a, b in zip(own, both, strict=True)]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((w.T @ w for w in (project(x) for _, x in _parts(batches, width))), np.zeros((count, count)))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _parts(batches, width):
            every = np.repeat(np.arange(len(x)), count)
            columns = [part["vec_id"].take(pa.array(every)), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32())]
            exact = pa.array([str(d) for d in deviations(x)]).cast(pa.decimal128(38, 0)).take(pa.array(every))
            values = pa.array(project(x).ravel(), mask=np.tile(~some, len(x)))
            shares = pa.array(np.tile(explained, len(x)), from_pandas=True)
            yield pa.RecordBatch.from_arrays([*columns, exact, values, shares], ["vec_id", "component", "deviation", "whitened", "explained"])

    rows = map_batches(vectors.select("vector"), products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    measured = np.zeros((count, count))
    for row in rows:
        measured[divmod(row.place, count)] = row.total / model.count
    error = float(np.abs(measured - np.eye(count))[np.ix_(some, some)].max(initial=0))
    found = map_batches(vectors, answer, schema)
    return found.select("vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_vectors_at(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of the ``embeddings`` table.

    ``deviation`` is null where it exceeds 64 bits, as it may with some millions of
    vectors; ``exact_deviation`` always has it.
    """
    found = whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("exact_deviation", F.col("deviation")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
