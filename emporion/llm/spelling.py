"""Groups spelling variants: words that differ in one letter.

Two such words have letter counts at a squared distance of two at most, and their
lengths differ by one at most. All distances within a block of words come from one
matrix product of their letter counts; only pairs that pass are compared letter by letter.

A block holds words of a length and the next one that also agree in two of three
parts. An edit touches one part only, so no pair is lost, and blocks stay small
however large the vocabulary grows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.llm.tables import written

#: Runs of letters, accented Latin ones included.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
_SEPARATOR = re.compile("[^A-Za-zÀ-ÿ]")
#: Characters and distinct words that a task holds at a time.
BLOCK_CHARS, HELD_WORDS = 1 << 20, 1 << 18
#: Parts of a word, columns of the letter counts, and words that one matrix product compares.
PARTS, COLUMNS, TILE = 3, 64, 512


def runs(text: str) -> Iterator[list[str]]:
    """The text's runs with A to Z in lower case, a block at a time."""
    at = 0
    while at < len(text):
        cut = _SEPARATOR.search(text, at + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield RUN.findall(text[at:end].encode("utf-8", "replace").lower().decode())
        at = end


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n, its occurrences in all texts, for words of at least that length and count. NULL has no words."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words = [x for x in counts if len(x) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[x] for x in words], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for words in runs(text.as_py() or ""):
                    counts.update(words)
                    if len(counts) > HELD_WORDS:
                        yield batch_of(counts)
                        counts = Counter()
        yield batch_of(counts)

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each word by column; several letters may share one, which never adds distance."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % COLUMNS
    row = np.repeat(np.arange(len(words)), [len(x) for x in words])
    return np.bincount(row * COLUMNS + codes, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def _one_edit(a: str, b: str, part: int) -> bool:
    """Whether an edit in this part, and in none before it, turns a into b, which is no shorter.

    The other parts are known to agree.
    """
    size = len(a)
    start, end = part * size // PARTS, (part + 1) * size // PARTS
    own, other = a[start:end], b[start : len(b) - size + end]
    if len(a) == len(b):
        return sum(x != y for x, y in zip(own, other)) == 1
    # An extra letter at the start of a part belongs to the part before.
    return any(other[:i] + other[i + 1 :] == own for i in range(len(other))) and not (part and other[1:] == own)


def _compare(block: np.ndarray, words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of near words in sorted blocks. ``block`` numbers them; its words share size and part."""
    ends = np.searchsorted(block, block, side="right")
    letters = _letter_counts(words)
    squares = (letters**2).sum(axis=1)
    for a in range(0, len(words), TILE):
        here = slice(a, a + TILE)
        for b in range(a, ends[min(a + TILE, len(words)) - 1], TILE):
            there = slice(b, b + TILE)
            distance = squares[here, None] + squares[None, there] - 2 * letters[here] @ letters[there].T
            i, j = np.nonzero((distance <= 2.5) & (block[here, None] == block[None, there]))
            for i, j in zip((i + a).tolist(), (j + b).tolist()):
                if i < j:
                    yield i, j


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its near words and their counts. Rows come in order of block."""

    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, words, counts = rows["block"].combine_chunks().dictionary_encode(), rows["word"].to_pylist(), rows["n"].to_numpy()
        sizes, parts = zip(*(map(int, x.split(" ", 2)[:2]) for x in keys.dictionary.to_pylist()))
        numbers = keys.indices.to_numpy()
        out = []
        for i, j in _compare(numbers, words):
            a, b = (i, j) if len(words[i]) <= len(words[j]) else (j, i)
            # Two words of the longer length meet in a block of their own.
            if len(words[a]) == sizes[numbers[i]] and _one_edit(words[a], words[b], parts[numbers[i]]):
                out += [(words[a], words[b], counts[b]), (words[b], words[a], counts[a])]
            if len(out) >= HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["word", "near", "near_n"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["word", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and len(batch) and sum(map(len, held)) >= HELD_WORDS and batch["block"][0] != batch["block"][len(batch) - 1]:
            # The last block may go on in this batch.
            first = int(np.argmax(batch["block"].to_numpy(zero_copy_only=False) != batch["block"][0].as_py()))
            yield from found(pa.Table.from_batches([*held, batch.slice(0, first)]))
            held, batch = [], batch.slice(first)
        held.append(batch)
    if sum(map(len, held)):
        yield from found(pa.Table.from_batches(held))


def word_blocks(words: DataFrame) -> DataFrame:
    """word, n and block, a row for each block that a word belongs to."""
    blocks = """
        explode(flatten(transform(array(length(word), length(word) - 1), size -> transform(sequence(0, {last}), part ->
            concat_ws(' ', size, part, left(word, part * size div {parts}), right(word, size - (part + 1) * size div {parts}))))))
    """.format(parts=PARTS, last=PARTS - 1)
    return words.selectExpr("word", "n", f"{blocks} AS block")


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for each ordered pair of words (word, n) that are one edit apart."""
    return word_blocks(words).repartition("block").sortWithinPartitions("block").mapInArrow(_near_pairs, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form that each word's forms lead to. Every step doubles the distance covered."""
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not roots.join(further, "root", "left_semi").take(1):
            return roots
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts, each with the common spelling it may be a variant of.

    Returns word, form, root, n, n_near and form_n. A word's near words differ from it by
    one letter added, dropped or replaced. Its form is the most frequent of them, or the
    first in code point order among equals, if it occurs ``ratio`` times as often as the
    word or more; else NULL. root is where following the forms ends. Words shorter or
    rarer than the limits take no part. An empty table gives no rows.
    """
    words = written(word_counts(docs, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = F.expr(f"-best.rank >= {ratio} * n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("best.form")).alias("form"), F.when(known, -F.col("best.rank")).alias("form_n")))
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
