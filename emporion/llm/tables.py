"""Reading input tables, and writing intermediate ones where every executor finds them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder; on a cluster
    it is an error, as executors could not read each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="emporion-")
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet in the shared folder and returns the stored table.

    Later steps read the files instead of computing ``df`` again, also after
    the loss of an executor. So its shuffle files go at once; else they would
    stay until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    folder = shared_folder(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame, *keep: str) -> DataFrame:
    """``docs`` with all columns but ``keep`` named by number.

    An operator can then join and add columns whatever names the others had.
    """
    return docs.toDF(*(x if x in keep else f"column_{i}" for i, x in enumerate(docs.columns)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
