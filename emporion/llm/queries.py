"""The operators of this package applied to whole tables of a data folder.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.llm.contamination import contamination_report
from emporion.llm.encoding import encode_texts
from emporion.llm.language import language_prototypes, predict_language
from emporion.llm.licenses import license_report
from emporion.llm.neighbours import nearest_neighbours
from emporion.llm.passages import passage_report
from emporion.llm.perplexity import judge_quality
from emporion.llm.sharding import interleaved_shards
from emporion.llm.simhash import near_duplicate_groups
from emporion.llm.tables import read_table
from emporion.llm.token_counts import count_tokens


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and group of near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of 50 bytes seen before are removed."""
    return passage_report(read_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot in it for every document, with the same source mixture in all 16."""
    shards = interleaved_shards(read_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark's items, and of which."""
    report = contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states, and the sentences that show it."""
    return license_report(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them by a hash of the id."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    prototypes = language_prototypes(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return predict_language(docs, prototypes, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it is accepted."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-tokens and tokens of each document."""
    return count_tokens(read_table(spark, data_dir, "documents"), ["doc_id"])


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as token ids, and whether decoding them gives its text back."""
    return encode_texts(read_table(spark, data_dir, "documents"), ["doc_id"])
