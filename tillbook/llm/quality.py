"""Document quality from two classifiers that teach each other.

One classifier sees a text's words, the other what a page shows without reading
it: language, source, length and layout. Both start from the labelled documents.
In each round, both score all unlabelled documents, and each passes those that it is
surest of on to the other as examples. At the end both are calibrated and combined
on labelled documents that neither was trained on, and all documents are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, text_parts
from tillbook.llm.hashing import words
from tillbook.llm.storage import stored

#: At most about so many labelled documents are learnt from, chosen by a hash of their ids, and about so many bytes of their texts.
LABELLED, LABELLED_BYTES = 30_000, 150_000_000
#: Unlabelled documents that a classifier hands over in a round at most, the surest of all, half of them good.
TAKEN = 2_000
ROUNDS, CONFIDENT = 3, 0.98
#: A word must be in so many of these documents to count.
LEAST_DOCUMENTS = 4
#: A feature must part the classes by so many standard deviations of chance.
LEAST_DEVIATION = 3.5
BINS = 12


@dataclass
class View:
    """A linear model over the features that a document has; features are numbers from 0."""

    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.weights[features])))
        return self.bias + sums[bounds[1:]] - sums[bounds[:-1]]


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, width: int, steps: int = 120) -> View:
    """Logistic regression on the features that part the classes beyond chance, scaled by their log-ratio between them."""
    row = np.repeat(np.arange(len(labels)), np.diff(bounds))
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    good, all_ = np.bincount(features, labels[row], width), np.bincount(features, minlength=width)
    scale = np.log((good + share) / share) - np.log((all_ - good + 1 - share) / (1 - share))
    deviation = np.abs(good - share * all_) / np.sqrt(np.maximum(all_, 1) * share * (1 - share))
    scale[deviation < LEAST_DEVIATION] = 0
    used = scale[features] != 0
    features, row, bounds = features[used], row[used], np.concatenate(([0], np.cumsum(used)))[bounds]
    weights, bias, speed, bias_speed = np.zeros(width), float(np.log(share / (1 - share))), np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        error = labels - 1 / (1 + np.exp(-np.clip(View(weights * scale, bias).logits(features, bounds), -30, 30)))
        slope = np.bincount(features, error[row], width) * scale / len(labels) - 1e-4 * weights
        speed += slope**2
        weights += 0.3 * slope / np.sqrt(speed)
        bias_speed += error.mean() ** 2
        bias += 0.3 * error.mean() / np.sqrt(bias_speed)
    return View(weights * scale, bias)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of one or more columns of logits, and a constant, that give probabilities."""
    x = np.column_stack([logits, np.ones(len(labels))])
    beta = np.append(np.full(x.shape[1] - 1, 1 / (x.shape[1] - 1)), 0.0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * (beta - 0.5)
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    return beta


def probability(logits: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack([logits, np.ones(len(logits))]) @ beta, -30, 30)))


def layout(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Measures of each text's look: size, lines, word length, repeated words, and shares of kinds of characters."""
    kinds = [data == 10, (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), (data > 32) & (data < 48) | (data > 57) & (data < 65) | (data > 90) & (data < 97) | (data > 122) & (data < 127), data == 32]
    size = np.diff(offsets)
    sums = [np.diff(np.concatenate(([0], np.cumsum(k)))[offsets]) for k in kinds]
    count = np.diff(bounds)
    same = np.concatenate(([0], np.cumsum(np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)])))
    same = same[bounds[1:]] - same[bounds[:-1]]
    each = np.maximum(size, 1)
    return np.column_stack([size, sums[0], size / np.maximum(count, 1), same / np.maximum(count, 1), *(s / each for s in sums[1:]), size / (1 + sums[0])]).astype(np.float32)


@dataclass
class QualityModel:
    words: np.ndarray  # sorted hashes of the words that count
    edges: np.ndarray  # of the bins of each measure
    names: list[dict[str, int]]  # feature numbers of languages and of sources
    width: int
    content: View
    page: View
    combined: np.ndarray
    single: list[np.ndarray] = field(default_factory=list)  # calibration of each classifier by itself

    def page_features(self, measures: np.ndarray, langs: list[str | None], sources: list[str | None]) -> np.ndarray:
        columns = [np.searchsorted(e, m) + i * BINS for i, (e, m) in enumerate(zip(self.edges, measures.T, strict=True))]
        columns += [np.array([known.get(x, self.width - 1) for x in own], np.int64) for known, own in zip(self.names, (langs, sources), strict=True)]
        return np.column_stack(columns)

    def word_features(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's different words among those that count, and the bounds of each text."""
        if not len(self.words) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros_like(bounds)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        found = np.unique(row[known] * len(self.words) + at[known])
        return found % len(self.words), np.searchsorted(found, np.arange(len(bounds)) * len(self.words))

    def logits(self, hashes: np.ndarray, bounds: np.ndarray, measures: np.ndarray, langs: list, sources: list) -> np.ndarray:
        """A column for each classifier."""
        page = self.page_features(measures, langs, sources)
        return np.column_stack([self.content.logits(*self.word_features(hashes, bounds)), self.page.weights[page].sum(1) + self.page.bias])


def short(hashes: np.ndarray) -> np.ndarray:
    """The upper half of each hash, which tells words well enough apart and takes half the memory."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def good_or_not(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``good`` (1 or 0): of quality 1 and not toxic."""
    return labels.where("doc_id is not null and quality is not null").select("doc_id", F.expr("double(quality = 1 and coalesce(toxic, 0) = 0)").alias("good"))


def examples(documents: DataFrame, chosen: DataFrame) -> pa.Table:
    """Words (as ``short`` hashes), measures, language and source of the documents in ``chosen`` (``doc_id``, ``good``, ``taught``), which is bounded."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_parts(batch.column(0)):
                hashes, bounds = words(data, offsets)
                own = pa.array([np.unique(short(hashes[a:b])).view(np.int32) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.list_(pa.int32()))
                measures = pa.array(list(layout(data, offsets, hashes, bounds)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([own, measures, *(batch.column(i)[rows] for i in (1, 2, 3, 4))], ["words", "measures", "lang", "source", "good", "taught"])

    schema = "words array<int>, measures array<float>, lang string, source string, good double, taught int"
    rows = documents.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id")
    return rows.select("text", F.col("lang").cast("string"), F.col("source").cast("string"), "good", "taught").mapInArrow(read, schema).toArrow()


def labelled_examples(documents: DataFrame, labels: DataFrame, most: int, most_bytes: int) -> pa.Table:
    size = documents.select("doc_id", F.octet_length("text").alias("size")).join(labels, "doc_id", "left_semi").agg(F.count("*"), F.sum("size")).first()
    share = min(1.0, most / max(size[0], 1), most_bytes / max(size[1] or 0, 1))
    known = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates(["doc_id"])
    return examples(documents, known.withColumn("taught", F.lit(None).cast("int")))


def learn(table: pa.Table, held: np.ndarray) -> QualityModel:
    """Fit both classifiers; rows with ``taught`` are for that one only, and rows in ``held`` only calibrate."""
    good, taught = table["good"].to_numpy(), np.nan_to_num(table["taught"].to_numpy().astype(float), nan=-1)
    lists = table["words"].combine_chunks()
    hashes, bounds = np.asarray(lists.flatten()).view(np.uint32), np.concatenate(([0], np.cumsum(np.diff(np.asarray(lists.offsets)))))
    table, lists = table.drop_columns(["words"]), None
    # Each document has a word once, so a word of n documents is n times in a row when sorted.
    found = np.sort(hashes)
    found = np.unique(found[LEAST_DOCUMENTS - 1 :][found[LEAST_DOCUMENTS - 1 :] == found[: len(found) - LEAST_DOCUMENTS + 1]])
    measures = np.asarray(table["measures"].combine_chunks().flatten()).reshape(len(good), -1)
    edges = np.quantile(measures, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    names, width = [], measures.shape[1] * BINS
    langs, sources = table["lang"].to_pylist(), table["source"].to_pylist()
    for values in (langs, sources):
        names.append({v: width + i for i, v in enumerate(sorted({v for v in values if v is not None}))})
        width += len(names[-1])
    model = QualityModel(found, edges, names, width + 1, View(np.zeros(0), 0), View(np.zeros(0), 0), np.zeros(3))
    page = model.page_features(measures, langs, sources)
    parts = [model.word_features(hashes[bounds[a] : bounds[min(a + 1000, len(good))]], bounds[a : a + 1001] - bounds[a]) for a in range(0, len(good), 1000)]
    ends = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))))
    del hashes
    views = [(np.concatenate([f for f, _ in parts]), ends, len(model.words)), (page.ravel(), np.arange(len(page) + 1) * page.shape[1], model.width)]
    fitted, logits = [], []
    for i, (features, ends, size) in enumerate(views):
        rows = np.setdiff1d(np.flatnonzero((taught < 0) | (taught == i)), held)
        sizes = np.diff(ends)[rows]
        stops = np.cumsum(sizes)
        at = np.arange(stops[-1]) + np.repeat(ends[rows] - stops + sizes, sizes)
        fitted.append(fit(features[at], np.concatenate(([0], stops)), good[rows], size))
        logits.append(fitted[-1].logits(features, ends)[held])
    model.content, model.page = fitted
    model.single = [calibrate(own, good[held]) for own in logits]
    model.combined = calibrate(np.column_stack(logits), good[held])
    return model


def surest(documents: DataFrame, labels: DataFrame, model: QualityModel, taken: int) -> DataFrame:
    """Unlabelled documents as examples for the classifier that each didn't come from: the surest of all, ``taken`` at most from each."""
    scored = scores(documents, model, lambda logits: [probability(logits[:, i], beta) for i, beta in enumerate(model.single)], ["content", "page"])
    scored = stored(scored.where("doc_id is not null and content is not null").join(labels, "doc_id", "left_anti"))
    out = []
    for name, other in (("content", 1), ("page", 0)):
        for good, sure in ((1.0, F.col(name)), (0.0, 1 - F.col(name))):
            best = scored.where(sure >= CONFIDENT).orderBy(sure.desc(), F.xxhash64("doc_id")).limit(taken // 2)
            out.append(best.select("doc_id", F.lit(good).alias("good"), F.lit(other).alias("taught")))
    return reduce(DataFrame.unionByName, out)


def train(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED, taken: int = TAKEN, rounds: int = ROUNDS) -> QualityModel | None:
    """Learn from ``labels`` (``doc_id``, ``quality``, ``toxic``): good are documents of quality 1 that aren't toxic.

    None if the labelled documents are too few or all alike, so that there is nothing to learn.
    """
    labels = good_or_not(labels)
    known = labelled_examples(documents, labels, labelled, LABELLED_BYTES)
    good = known["good"].to_numpy()
    order = np.random.default_rng(0).permutation(len(good))
    held = order[: max(2, len(order) // 4)]
    if min((len(np.unique(good[rows])) for rows in (held, order[len(held) :])), default=0) < 2:
        return None
    model = learn(known, held)
    for _ in range(rounds - 1):
        more = examples(documents, surest(documents, labels, model, taken))
        model = learn(pa.concat_tables([known, more]), held)
    return model


def scores(documents: DataFrame, model: QualityModel, combine: Callable[[np.ndarray], list[np.ndarray]], names: list[str]) -> DataFrame:
    """``doc_id`` and what ``combine`` makes of both classifiers' logits for every whole text; null for a text without a word."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_parts(batch.column(1)):
                hashes, bounds = words(data, offsets)
                langs, sources = (batch.column(i)[rows].to_pylist() for i in (2, 3))
                found = combine(shared.value.logits(short(hashes), bounds, layout(data, offsets, hashes, bounds), langs, sources))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *(pa.array(x, mask=np.diff(bounds) == 0) for x in found)], ["doc_id", *names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    return map_batches(read, score, ", ".join([f"doc_id {kind}", *(f"{n} double" for n in names)]))


def score_quality(documents: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``keep`` (at least ``least``) of every whole text.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``. Null texts count as
    empty; null or unknown languages and sources say nothing. A text without a
    word gets 0. Each row gets one, repeated rows and null ids too. Without a
    model, both are null.
    """
    if model is None:
        return documents.select("doc_id", F.lit(None).cast("double").alias("quality"), F.lit(None).cast("boolean").alias("keep"))
    beta = model.combined
    found = scores(documents, model, lambda logits: [probability(logits, beta)], ["quality"])
    return found.withColumn("quality", F.coalesce("quality", F.lit(0.0))).withColumn("keep", F.col("quality") >= least)


def document_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learnt from ``labels``."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(documents, train(documents, labels))
