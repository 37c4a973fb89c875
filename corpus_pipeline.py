"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder with the other tables, and returns a DataFrame. ``run`` stores the result
of every stage, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.contamination import remove_contamination
from emporion.llm.encoding import encode_texts
from emporion.llm.passages import remove_repeated_passages
from emporion.llm.perplexity import drop_low_quality
from emporion.llm.simhash import drop_near_duplicates
from emporion.llm.tables import read_table, written


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose perplexity is far from that of trusted text."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 bytes and more that an earlier document has."""
    return _recounted(remove_repeated_passages(docs, length=50))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts benchmark passages out of contaminated documents."""
    return _recounted(remove_contamination(docs, read_table(spark, data_dir, "benchmark")))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turns the texts into token ids."""
    return encode_texts(docs, ["doc_id", "lang", "source"])


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
