"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the
product of its letters' vectors, each rotated by its place; a text's vector is
the sum over its trigrams. A language's prototype is the sum over its texts, and
a text goes to the prototype with the largest cosine.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of the vectors; chance similarity of unrelated ones is about 1 / sqrt(DIMENSIONS).
DIMENSIONS = 512
#: Characters whose trigrams are counted at a time.
BLOCK_CHARS = 1 << 19


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The vector of each letter, drawn from its code point."""
    x = codes.astype(np.uint64)[:, None] * np.uint64(1 << 20) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _letters(text: str) -> np.ndarray:
    """Lower-case letters as code points; one 0 for each stretch between words.

    Combining marks belong to words, but make none by themselves (as in emoji).
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    present = np.flatnonzero(np.bincount(codes))
    if not any(chr(x).isalpha() for x in present.tolist()):
        return codes[:0]
    other = present[[not chr(x).isalpha() and not unicodedata.category(chr(x)).startswith("M") for x in present.tolist()]]
    table = np.arange(present[-1] + 1)
    table[other] = 0
    codes = table[codes]
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    return codes if len(codes) > 2 else codes[:0]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row per text; zeros where there is no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    letters, rows, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), BLOCK_CHARS):
            own = _letters(text[at : at + BLOCK_CHARS])
            letters.append(own)
            rows.append(i)
            size += len(own)
        if letters and (size >= BLOCK_CHARS or len(rows) >= 256 or i == len(texts) - 1):
            _add_block(out, letters, np.array(rows))
            letters, rows, size = [], [], 0
    if letters:
        _add_block(out, letters, np.array(rows))
    return out


def _add_block(out: np.ndarray, letters: list[np.ndarray], rows: np.ndarray) -> None:
    codes = np.concatenate(letters)
    if not len(codes):
        return
    text = np.repeat(np.arange(len(letters)), [len(x) for x in letters])
    alphabet = np.flatnonzero(np.bincount(codes))
    table = np.zeros(alphabet[-1] + 1, np.int64)
    table[alphabet] = np.arange(len(alphabet))
    n, ids = len(alphabet), table[codes]
    grams = (ids[:-2] * n + ids[1:-1]) * n + ids[2:]
    key, count = np.unique((text[:-2] * n**3 + grams)[text[:-2] == text[2:]], return_counts=True)
    grams, column = np.unique(key % n**3, return_inverse=True)
    counts = np.zeros((len(letters), len(grams)), np.float32)
    counts[key // n**3, column] = count
    vectors = _letter_vectors(alphabet)
    bound = np.roll(vectors, 2, axis=1)[grams // n**2] * np.roll(vectors, 1, axis=1)[grams // n % n] * vectors[grams % n]
    np.add.at(out, rows, counts @ bound.astype(np.float32))


def _text_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, text_vectors([x or "" for x in part["text"].to_pylist()])


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each value of ``lang``; rows without text or lang teach nothing.

    What reaches the driver is one vector per language, whatever the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part, vectors in _text_slices(batches):
            langs = np.array(part["lang"].to_pylist(), object)
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)], ["lang", "i", "value"])

    taught = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sums = taught.mapInArrow(run, "lang string, i int, value double").groupBy("lang", "i").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row.lang, np.zeros(DIMENSIONS))[row.i] = row.value
    return {lang: found[lang] for lang in sorted(found) if found[lang].any()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str]) -> DataFrame:
    """Columns ``keep`` with lang_pred and score (the cosine, 0 to 1).

    Text that is NULL or has no letter is ``und`` with score 0, as is every
    text when there are no prototypes. Ties go to the first name in the alphabet.
    """
    names = np.array([*prototypes] or ["und"], object)
    matrix = np.array([*prototypes.values()] or [np.zeros(DIMENSIONS)])
    matrix = (matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)).astype(np.float32).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _text_slices(batches):
            length = np.linalg.norm(vectors, axis=1)
            cosine = vectors @ matrix / np.maximum(length, 1e-9)[:, None]
            best = cosine.argmax(axis=1)
            score = np.where(length > 0, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*(part[x] for x in keep), pa.array(np.where(length > 0, names[best], "und"), pa.string()), pa.array(score)], [*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in keep)
    return docs.select(*dict.fromkeys(["text", *keep])).mapInArrow(run, f"{schema}, lang_pred string, score double")
