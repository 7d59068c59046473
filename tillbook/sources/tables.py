"""Reading the raw files and storing result tables.

``SourceTables`` reads one Parquet file per table from a folder under the
declared schema. ``TableStore`` keeps job outputs as Parquet folders under a
root; writing a table replaces its earlier contents, so a rerun never doubles
rows.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import GROWING_TABLES, SCHEMAS


def spread(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df``, hash partitioned on ``keys``, by default into one partition for each core.

    Worth its shuffle only for files that can't be read in parallel, such as one
    large row group. Hash partitioning is repeatable when a task is retried.
    """
    return df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism, *keys)


class SourceTables:
    """The raw tables of one folder, each read as ``<folder>/<name>.parquet``.

    Tables are read plainly. With ``spread_facts``, or the session setting
    ``tillbook.spreadFacts=true``, the growing tables are always spread over the cores.
    """

    def __init__(self, spark: SparkSession, folder: str, spread_facts: bool | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        if spread_facts is None:
            spread_facts = spark.conf.get("tillbook.spreadFacts", "false").lower() == "true"
        self.spread_facts = spread_facts

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return spread(df, GROWING_TABLES[name]) if self.spread_facts and name in GROWING_TABLES else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A lasting folder for stored tables and stream progress, the same in every session.

    It lies below ``tillbook.storage.dir`` or else ``spark.checkpoint.dir``. Only a
    local session may have neither; its folder then ends with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("tillbook.storage.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set tillbook.storage.dir to a folder that all executors share")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        root = sc.getCheckpointDir()
    return "/".join([root.rstrip("/"), "tillbook", *parts])


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def shared(cls, spark: SparkSession, name: str, source: str | None = None) -> "TableStore":
        """A store in the lasting shared folder.

        With ``source`` (the folder the inputs come from) the store is kept apart
        per source, so jobs over different inputs never share stored tables.
        """
        parts = ["tables", name]
        if source is not None:
            parts.append(hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16])
        return cls(spark, shared_folder(spark, *parts))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name``, replacing earlier contents; return the stored table."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True
