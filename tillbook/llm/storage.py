"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the session's checkpoint directory.

    The directory comes from ``spark.checkpoint.dir``. Where that is unset, a
    local session gets a temporary folder; on a cluster this is an error, since
    executors could not see each other's files.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if not folder and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tillbook-"))
    return f"{sc.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(df: DataFrame, *by: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps neither
    repeat its work nor depend on the executors that did it. Filters on the last
    columns, if named in ``by``, then read only the files that they need."""
    folder = shared_folder(df.sparkSession)
    df.write.partitionBy(*by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
