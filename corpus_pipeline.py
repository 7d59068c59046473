"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import clean_documents
from tillbook.llm.encoding import tokenizer_file
from tillbook.llm.language import UNDETERMINED, predict, trained_on
from tillbook.llm.line_dedup import drop_shared_lines
from tillbook.llm.near_duplicates import without_near_duplicates
from tillbook.llm.packing import packed_documents
from tillbook.llm.storage import stored

#: Words that a worker remembers while it packs; its memory also has to do for the stages before.
REMEMBERED = 100_000


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; those without a letter go.

    Where ``lang`` is null it becomes the predicted language, or stays null if no
    document tells what a language looks like.
    """
    found = predict(docs, trained_on(docs)).where(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more different texts share; ``n_chars`` follows the text.

    Copies count once here: they stay whole, for the next stage to keep one of them.
    """
    kind = docs.schema["n_chars"].dataType
    return drop_shared_lines(docs, copies_once=True).withColumn("n_chars", F.char_length("text").cast(kind)).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat nothing of the ``benchmark`` table."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"), REMEMBERED)


STAGES = [
    ("language", in_a_language),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
