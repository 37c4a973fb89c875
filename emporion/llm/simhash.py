"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their hash. Two fingerprints that differ in at most three bits
agree, but for one bit at most, in their lower or in their upper half. So each
half is a table; every fingerprint looks up its half and those one bit away,
and what it meets there is checked over all 64 bits.

Equal fingerprints are looked up once, and a table entry hands on a spanning
tree of its links, so large groups of copies cost no more than their rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporion.llm.components import connected_components
from emporion.llm.tables import numbered, written

SEED = 42
_BLOCK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Table entries above this size are split further before comparing.
_LARGE = 2048


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The lower-case words (A-Z only), a block of the text at a time."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + _BLOCK)
        end = cut.start() if cut else len(text)
        yield text[at:end].lower().split()
        at = end


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's shingles, 0 for a text without words."""
    votes, total, words = np.zeros(64, np.int64), 0, []
    for block in _word_blocks(text):
        words += block
        if len(words) < shingle:
            continue
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in pieces], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        words = words[len(words) - shingle + 1 :] if shingle > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (as a signed long) and mark (a hash of the text) of every row; NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py() or b"", shingle) for x in batch["text"].cast(pa.binary())), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64)), batch["mark"]], ["doc_id", "fingerprint", "mark"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(run, "doc_id bigint, fingerprint bigint, mark bigint")


def _join_rows(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Adds links a-b to the forest ``root``, in place; roots are the smallest rows."""
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root[:] = up


def _link_equal(key: np.ndarray, prints: np.ndarray, rows: np.ndarray, root: np.ndarray, bits: int) -> None:
    """Links rows with equal key whose fingerprints differ in at most ``bits`` bits."""
    order = np.argsort(key, kind="stable")
    key, prints, rows = key[order], prints[order], rows[order]
    here = np.arange(len(key) - 1)
    step = 1
    while len(here := here[: np.searchsorted(here, len(key) - step)]):
        here = here[key[here] == key[here + step]]
        near = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= bits]
        if len(near):
            _join_rows(root, rows[near], rows[near + step])
        step += 1


def _link_entries(bits: int):
    """Per table entry: a spanning forest of the links between its fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(x["entry"].to_numpy(), x["fingerprint"].to_numpy()) for x in batches if len(x)]
        if not parts:
            return
        entry, prints = (np.concatenate(x) for x in zip(*parts))
        _, inverse, count = np.unique(entry, return_inverse=True, return_counts=True)
        size = count[inverse]
        root, unsigned = np.arange(len(entry)), prints.view(np.uint64)
        small = np.flatnonzero((size > 1) & (size <= _LARGE))
        _link_equal(inverse[small], unsigned[small], small, root, bits)
        # Of bits + 1 parts of the half that the entry leaves open, one is equal.
        large = np.flatnonzero(size > _LARGE)
        if len(large):
            other = np.where(entry[large] >> 32 == 0, unsigned[large] >> np.uint64(32), unsigned[large] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            edges = np.linspace(0, 32, bits + 2).astype(int)
            for low, high in zip(edges[:-1], edges[1:]):
                part = (other >> low) & ((1 << (high - low)) - 1)
                _link_equal(inverse[large] << (high - low) | part, unsigned[large], large, root, bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``bits`` apart (3 or fewer)."""
    if not 0 <= bits <= 3:
        raise ValueError("two tables with balls of one bit find up to 3 differing bits")
    # Of two halves one bit apart, the one with the bit set looks the other up.
    entries = """
        explode(flatten(transform(array(fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32)), (half, t) ->
            transform(
                array_append(filter(sequence(0, 31), i -> shiftright(half, i) & 1 = 1), -1),
                i -> shiftleft(CAST(t AS BIGINT), 32) | IF(i < 0, half, half ^ shiftleft(1L, i))))))
    """
    return (
        prints.select("fingerprint").distinct().selectExpr("fingerprint", f"{entries} AS entry")
        .repartition("entry").mapInArrow(_link_entries(bits), "a bigint, b bigint").distinct()
    )


def _first_rows(prints: DataFrame, row: Column, bits: int) -> DataFrame:
    """fingerprint and first, the least ``row`` in its group of near-duplicates."""
    groups = connected_components(fingerprint_links(prints, bits)).withColumnRenamed("node", "fingerprint")
    owners = prints.groupBy("fingerprint").agg(F.min(row).alias("first")).join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = owners.groupBy("component").agg(F.min("first").alias("first"))
    return owners.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every row.

    component_id is the smallest doc_id that links lead to. Texts without
    words have fingerprint 0 and link like others. Rows with equal text always
    share a component; a row without doc_id belongs to one but never names it.
    """
    prints = written(fingerprints(docs, shingle))
    return prints.join(_first_rows(prints, F.col("doc_id"), bits), "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Keeps one row of each group: that with the smallest doc_id, or one without if no row has any.

    Rows that share a doc_id but not their text are told apart; of exact repeats one stays.
    """

    def row(mark: Column) -> Column:
        # No field is ever NULL, so that both sides of the join below have the same type and the texts move once.
        return F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), mark.alias("mark"))

    rows = numbered(docs, "doc_id", "text").withColumn("row", row(F.xxhash64("text")))
    prints = written(fingerprints(docs, shingle)).withColumn("row", row(F.coalesce("mark", F.lit(0))))
    gone = prints.join(_first_rows(prints, F.col("row"), bits), "fingerprint").where("row <> first").select("row").distinct()
    return rows.join(gone.hint("merge"), "row", "left_anti").dropDuplicates(["row"]).drop("row").toDF(*docs.columns)
