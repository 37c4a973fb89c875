"""Deals rows out to shards so that each shard mirrors the mixture of sources.

Rows are shuffled by a seeded hash within their source, ranked, and placed at
the fraction of their source that lies before them. In the order of these
fractions every stretch holds the sources in proportion, so equal cuts of it do.

Ranks come without a single-task sort: rows fall into slices of their order
(leading bits of the hash, then equal ranges of the fraction), which are evenly
filled by construction. A row's rank is its place in the slice plus the rows of
the slices before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporion.llm.tables import written

#: Rows that one slice holds on average.
SLICE_ROWS = 20_000


def _ranked(rows: DataFrame, within: list[str], part: str, order: list[str | Column], name: str) -> DataFrame:
    """Adds the rank (from 0) within ``within`` by (part, order), and the group's size."""
    keys = [*within, part]
    before = Window.partitionBy(*within).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("rows_here"))
    sizes = sizes.withColumn("rows_before", F.coalesce(F.sum("rows_here").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("place", place).join(sizes.drop("rows_here"), keys)
        .withColumn(name, F.col("place") - 1 + F.col("rows_before")).drop("place", "rows_before")
    )


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row.

    size is the UTF-8 length of the text plus 1 (NULL: 1), text_crc32 its
    checksum (NULL text counts as empty). Shards differ by one row at most;
    slots count from 0 without gaps. NULL is a source of its own. Rows alike in
    doc_id, text and source are interchangeable. An empty table gives no rows.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = written(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("stratum"),
        (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    ).withColumn("mixed", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "stratum")))
    totals = rows.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    total = rows.count()
    bits = max(1, (total // SLICE_ROWS).bit_length())
    ties = ["mixed", "doc_id", "text_crc32", "size"]

    rows = rows.withColumn("slice", F.shiftrightunsigned("mixed", 64 - bits))
    # Signed order of the hash equals its unsigned order within a slice.
    rows = _ranked(rows, ["stratum"], "slice", ties, "rank").drop("slice").join(totals, "stratum")
    rows = rows.withColumn("fraction", (F.col("rank") + 0.5) / F.col("stratum_rows"))
    rows = rows.withColumn("slice", F.floor(F.col("fraction") * (1 << bits)))
    rows = _ranked(rows.withColumn("all", F.lit(0)), ["all"], "slice", ["fraction", "stratum", *ties], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (
        rows.withColumn("shard", shard.cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("position") - start).cast("long").alias("slot"))
    )
