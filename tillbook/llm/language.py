"""Language identification with naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts in a fixed number of buckets for
each language. The log-probabilities make a small matrix that is broadcast;
a batch of texts is scored by looking up the matrix rows of its n-grams and
adding them up text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, text_parts

#: The prediction for texts without a letter.
UNDETERMINED = "und"
BUCKETS, SIZES = 1 << 14, (1, 2, 3)
#: Bytes of text that are looked at at once; each takes some fifty bytes of memory meanwhile.
PART = 1 << 19
#: About how many labelled texts of each language are learnt from.
SAMPLE = 20_000


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all character n-grams of some texts, one size at a time, and the text of each.

    White space and case make no difference; n-grams never cross texts.
    """
    text = data.tobytes().decode("utf-8", "replace").lower()
    if len(text) != int(((data & 0xC0) != 0x80).sum()):  # a few letters grow in lower case
        text = data.tobytes().decode("utf-8", "replace")
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).copy()
    codes[codes <= 32] = 32
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(1, max(SIZES) + 1):
        size = max(0, len(codes) - n + 1)
        mixed = (mixed[:size] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n in SIZES:
            inside = owner[:size] == owner[n - 1 :]
            yield (mixed & np.uint32(BUCKETS - 1))[inside], owner[:size][inside]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: For each bucket the log-probability in each language.
    weights: np.ndarray
    prior: np.ndarray


class NothingToLearnFrom(ValueError):
    """No row has both a text and a language."""


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows of ``doc_id``, ``text`` and ``lang``; rows where text or lang is null count for nothing.

    Of a language with over ``sample`` texts, about that many are used, chosen by a
    hash of ``doc_id``. The driver receives ``BUCKETS`` counts for each language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        raise NothingToLearnFrom("there is no labelled text to learn from")
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for rows, data, offsets in text_parts(batch.column(0), PART):
                names, of = np.unique(labels[rows].astype(str), return_inverse=True)
                for buckets, owner in ngrams(data, offsets):
                    found = np.bincount(of[owner] * BUCKETS + buckets, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                    for name, line in zip(names, found, strict=True):
                        counts[name] = counts.get(name, 0) + line
        for name, line in counts.items():
            at = np.flatnonzero(line)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(line[at].astype(np.int64))], ["lang", "bucket", "n"])

    counted = map_batches(chosen.select("text", "lang"), count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    languages = sorted(sizes)
    table = counted.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).toArrow()
    totals = np.ones((BUCKETS, len(languages)))
    for lang, counts in zip(table["lang"].to_pylist(), table["counts"], strict=True):
        pairs = counts.values
        totals[pairs.field("bucket").to_numpy(), languages.index(lang)] += pairs.field("n").to_numpy()
    prior = np.log([sizes[lang] / sum(sizes.values()) for lang in languages])
    return LanguageModel(languages, np.log(totals / totals.sum(0)).astype(np.float32), prior)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to whole texts.

    A text that is null or has no letter gets ``und`` and 0; any other text gets null
    and 0 from a model without languages. Only ``text`` is looked at; all other
    columns are kept, except earlier ones of the two new names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    read = documents.select(*kept)
    at = kept.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*(model.languages or [None]), UNDETERMINED], object)
        for batch in batches:
            best, sure = [], []
            for rows, data, offsets in text_parts(batch.column(at), PART):
                sums = np.tile(model.prior if model.languages else np.zeros(1), (len(offsets) - 1, 1))
                for buckets, owner in ngrams(data, offsets) if model.languages else ():
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    if len(first):
                        sums[owner[first]] += np.add.reduceat(model.weights[buckets], first, dtype=np.float64)
                odds = np.exp(sums - sums.max(1, keepdims=True))
                texts = batch.column(at)[rows].to_pylist()
                letters = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
                best.append(np.where(letters, sums.argmax(1), len(names) - 1))
                sure.append(np.where(letters & bool(model.languages), 1 / odds.sum(1), 0.0))
            if best:
                new = [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(sure))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "lang_pred", "score"])

    schema = read.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0)}).schema
    return map_batches(read, score, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def trained_on(documents: DataFrame) -> LanguageModel:
    """A model of the documents that aren't held out; it has no languages if none of them has a text and a language."""
    try:
        return train(documents.where(~held_out(F.col("doc_id"))))
    except NothingToLearnFrom:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))


def predict_language_at(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every text of ``documents`` with a model of those that aren't held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict(documents.select("doc_id", "text"), trained_on(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
