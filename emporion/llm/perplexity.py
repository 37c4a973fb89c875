"""A quality filter: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over UTF-8 bytes. Its
n-grams are counted in all trusted texts and grow with them, so the model stays a
table, sharded by n-gram, and no task ever holds all of it. Documents are dealt
to blocks; a block asks the table for the distinct strings that its texts
contain, and scores the texts with the answers. A text is rejected if its
perplexity lies beyond that of most trusted texts in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporion.llm.tables import numbered, written

#: Bytes of the longest n-grams.
ORDER = 5
#: Text bytes that one block of documents holds on average, and that are cut into n-grams at a time.
BLOCK_BYTES, PIECE_BYTES = 48 << 20, 1 << 20
#: A quantile is fully known if so many texts lie beyond it.
BEYOND = 3
#: A string's key: its length above this bit, its bytes below.
_SIZE_BIT = 8 * ORDER


def _keys(grams: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of n-grams as keys."""
    return (size << _SIZE_BIT) | (grams & ((1 << 8 * size) - 1))


def _pieces(column: pa.ChunkedArray) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Row and length of some pieces of text, and the n-gram that ends at each of their bytes.

    Texts begin after zero bytes.
    """
    rows, sizes, parts = [], [], []
    for row, text in enumerate(column.cast(pa.large_binary())):
        text = text.as_py() or b""
        for at in range(0, len(text), PIECE_BYTES):
            piece = text[max(0, at - ORDER + 1) : at].rjust(ORDER - 1, b"\0") + text[at : at + PIECE_BYTES]
            data = np.frombuffer(piece, np.uint8)
            size = len(data) - ORDER + 1
            gram = np.zeros(size, np.int64)
            for i in range(ORDER):
                gram = gram << 8 | data[i : i + size]
            rows.append(row)
            sizes.append(size)
            parts.append(gram)
            if sum(sizes) >= PIECE_BYTES:
                yield rows, sizes, np.concatenate(parts)
                rows, sizes, parts = [], [], []
    if rows:
        yield rows, sizes, np.concatenate(parts)


def _count(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """How often each n-gram occurs in the trusted texts of a block."""
    texts = docs.filter(pc.is_in(docs["doc_id"], trusted["doc_id"].combine_chunks()))["text"]
    found = [pa.table({"gram": x.field("values"), "n": x.field("counts")}) for x in (pc.value_counts(pa.array(grams)) for _, _, grams in _pieces(texts))]
    if not found:
        return pa.table({"gram": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    return pa.concat_tables(found).group_by("gram").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["gram", "n"])


def _ask(key: tuple, docs: pa.Table) -> pa.Table:
    """The strings up to ORDER bytes in a block's texts."""
    found = [pc.unique(pa.array(grams)) for _, _, grams in _pieces(docs["text"])]
    grams = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    # An n-gram's history ends one byte before it.
    keys = [np.unique(np.concatenate((_keys(grams, size), _keys(grams >> 8, size)))) for size in range(ORDER)]
    asked = np.concatenate([*keys, _keys(grams, ORDER)])
    return pa.table({"block": pa.array(np.full(len(asked), key[0].as_py(), np.int32)), "key": asked})


def _score(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Perplexity per byte of each text in a block."""
    # A last entry stands for all strings that the model lacks.
    order = np.argsort(known["key"].to_numpy())
    keys = np.append(known["key"].to_numpy()[order], np.iinfo(np.int64).max)
    own, rest = np.append(known["own"].to_numpy()[order], 0), np.append(known["rest"].to_numpy()[order], 1)

    def find(wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, at, len(keys) - 1)

    total, length = np.zeros(len(docs)), np.zeros(len(docs))
    for rows, sizes, grams in _pieces(docs["text"]):
        coded = pa.array(grams).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        probability = np.full(len(distinct), 1 / 256)
        for size in range(1, ORDER + 1):
            probability = own[find(_keys(distinct, size))] + rest[find(_keys(distinct >> 8, size - 1))] * probability
        sums = np.add.reduceat(np.log(probability)[coded.indices.to_numpy()], np.cumsum([0, *sizes[:-1]]))
        np.add.at(total, rows, sums)
        np.add.at(length, rows, sizes)
    perplexity = pa.array(np.exp(-total / np.maximum(length, 1)), mask=length == 0)
    return pa.table([docs["doc_id"], docs["lang"], docs["mark"], perplexity], names=["doc_id", "lang", "mark", "perplexity"])


def kneser_ney(grams: DataFrame) -> DataFrame:
    """The model as a table, from n-grams of ORDER bytes and their counts (gram, n).

    For each string (key): own, the discounted share it has among those with its
    history, and rest, the share that it leaves, as a history, to shorter n-grams.
    """
    masks = F.array(*(F.lit((1 << 8 * size) - 1) for size in range(1, ORDER + 1)))

    def last(size: Column) -> Column:
        return F.col("gram").bitwiseAND(F.element_at(masks, size))

    # Below the highest order a string counts once for each byte that precedes it.
    longer = (
        grams.select("gram", "n", F.explode(F.sequence(F.lit(2), F.lit(ORDER))).alias("size"))
        .groupBy("size", last(F.col("size")).alias("gram")).agg(F.sum("n").alias("n"))
    )
    # The longest stay as they are, too.
    cuts = F.when(F.col("size") == ORDER, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
    counts = (
        longer.select("size", "gram", "n", F.explode(cuts).alias("cut"))
        .groupBy((F.col("size") - F.col("cut")).alias("size"), last(F.col("size") - F.col("cut")).alias("gram"))
        .agg(F.sum(F.when(F.col("cut") == 0, F.col("n")).otherwise(F.lit(1))).alias("n"))
    )

    n1, n2, n3, n4 = (F.greatest(F.count_if(F.col("n") == i), F.lit(1)) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    discounts = counts.groupBy("size").agg(F.array(*(F.least(F.greatest(x, F.lit(0.1)), F.lit(i + 0.9)) for i, x in enumerate(raw))).alias("discounts"))
    # One row for each size.
    counts = counts.join(F.broadcast(discounts), "size").select(
        "size", "gram", "n", F.shiftright("gram", 8).alias("history"), F.element_at("discounts", F.least("n", F.lit(3)).cast("int")).alias("less"))
    # A history has at most 256 strings.
    among = Window.partitionBy("size", "history")
    counts = counts.withColumns({"total": F.sum("n").over(among), "free": F.sum("less").over(among)})

    def entry(size: Column, text: str, own: Column, rest: Column) -> Column:
        key = F.shiftleft(size.cast("long"), _SIZE_BIT).bitwiseOR(F.col(text))
        return F.struct(key.alias("key"), own.cast("float").alias("own"), rest.cast("float").alias("rest"))

    entries = F.array(
        entry(F.col("size"), "gram", (F.col("n") - F.col("less")) / F.col("total"), F.lit(1)),
        entry(F.col("size") - 1, "history", F.lit(0), F.col("free") / F.col("total")))
    return counts.select(F.inline(entries)).groupBy("key").agg(F.max("own").alias("own"), F.min("rest").alias("rest"))


def _mark() -> Column:
    """Tells apart rows that repeat a document id."""
    return F.xxhash64("text", "lang")


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, mark and perplexity of every row; NULL where there is no text.

    The model is learned from the documents whose doc_id is in ``trusted``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def block(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(1 + size // BLOCK_BYTES)).cast("int").alias("block")

    # All three steps group the same rows by the same key, so the texts are shuffled once.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", _mark().alias("mark"))
    blocks = rows.select("*", block(F.coalesce("doc_id", "mark"))).groupBy("block")
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).select("doc_id", block(F.col("doc_id")))
    grams = blocks.cogroup(ids.groupBy("block")).applyInArrow(_count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    asked = blocks.applyInArrow(_ask, "block int, key bigint")
    answers = asked.join(kneser_ney(grams).hint("merge"), "key").select("block", "key", "own", "rest")
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(_score, "doc_id bigint, lang string, mark bigint, perplexity double")


def _judged(docs: DataFrame, labels: DataFrame, quantile: float) -> DataFrame:
    # Labels may grow with the corpus, so their ids are never broadcast.
    trusted = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    # Texts that the model learned from look better to it than others, so a quarter sets the fences only.
    judges = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scores = written(perplexities(docs, trusted.where(~judges)))
    known = scores.where("perplexity IS NOT NULL").join(trusted.where(judges).hint("merge"), "doc_id", "left_semi")
    fence = F.percentile_approx("perplexity", F.lit(quantile), F.lit(1000))
    # How well that many texts show the quantile: from 0 to 1.
    unsure = 1 - F.least(F.count("*") * (1 - quantile) / BEYOND, F.lit(1))
    # By Cantelli's inequality no distribution has more than 1 - quantile beyond this.
    bound = F.avg("perplexity") + F.coalesce(F.stddev_samp("perplexity"), F.lit(0)) * (quantile / (1 - quantile)) ** 0.5
    overall = F.lit(known.agg(fence + unsure * F.greatest(bound - fence, F.lit(0))).first()[0]).cast("double")
    # A few texts say too little to reject what passes elsewhere.
    own = fence + unsure * F.greatest(overall - fence, F.lit(0))
    fences = known.where("lang IS NOT NULL").groupBy("lang").agg(own.alias("own_fence"))
    # One row for each language.
    return (
        scores.join(F.broadcast(fences), "lang", "left")
        .select("doc_id", "lang", "mark", "perplexity", F.coalesce("own_fence", overall).alias("fence"))
        .withColumn("accepted", F.coalesce(F.expr("perplexity <= fence"), F.lit(True)))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.95) -> DataFrame:
    """doc_id, lang, perplexity, fence and accepted of every row.

    Texts labelled quality 1 and not toxic are trusted; the model learns from
    three quarters of them. The fence of a language is the ``quantile`` of the
    others' perplexities. The fewer of them a language has for that, the nearer a lower
    fence moves to that of all languages. Languages without any, and NULL, take the fence of
    all. Rows without text, and all rows where nothing is trusted, are accepted.
    """
    return _judged(docs, labels, quantile).drop("mark")


def drop_low_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.95) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects; same columns."""
    rows = numbered(docs, "doc_id", "text", "lang")
    rejected = _judged(rows, labels, quantile).where("NOT accepted").select(F.col("doc_id").alias("rejected_id"), "mark").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (_mark() == F.col("mark"))
    return rows.join(rejected.hint("merge"), same, "left_anti").toDF(*docs.columns)
