"""Removes passages that repeat across documents, byte for byte.

A byte goes if a string of ``length`` bytes around it also starts in a document
with a smaller id, so the first document keeps a passage and later ones lose it.

The texts' suffixes are indexed sparsely: only where a run of windows with a
common anchor begins (see ``runs``), ordered by fingerprint. The index is dealt
out in buckets of anchors. In each, every batch of texts gets its sorted suffix
array, which is scanned against the existing levels and becomes a level itself;
levels of equal size merge, so there are only ever a logarithmic number.

Equal runs are settled there. Runs that share an anchor but differ elsewhere match in
part at most: only their windows go through a second index of the same kind, dealt out
by their own bytes. So an anchor may have any number of contexts, as around a common
phrase, and no task has to hold them all.

Both indexes together would take several times the disk of the texts. Equal windows have
equal anchors, so the work is done for one part of the anchors after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.llm.runs import Fingerprints, window_runs
from emporion.llm.tables import numbered, shuffle_partitions, written

ANCHOR = 20
#: Text bytes that are cut into runs at a time, and runs that make one suffix array.
BLOCK_BYTES, ARRAY_RUNS = 1 << 18, 1 << 18
#: The index holds less than the texts, but all at once; its tasks are smaller than others,
#: and grow in number with the text.
BUCKETS_PER_PARTITION, BUCKET_BYTES = 3, 32 << 20
#: Parts of the index, by anchor, that are built one after another: only one is on disk at a time.
PARTS = 2
_SIZE_BITS, _TAG_BITS = 16, 16
_LONGEST = (1 << _SIZE_BITS) - 1

#: Columns that are added to the documents.
ASKED, SPANS = "asked", "spans"
_RUNS = "bucket int, anchor array<bigint>, content array<bigint>, doc array<bigint>, place array<bigint>"
#: Of a window's anchor a few bits do, to tell it from others with the same fingerprint.
_WINDOWS = _RUNS.replace("anchor array<bigint>", "anchor array<smallint>")
_FOUND = "doc bigint, place bigint, anchor bigint"


def _place(start: np.ndarray, size: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """Start, size and text tag of a run in one number."""
    return (start << (_SIZE_BITS + _TAG_BITS)) | (size << _TAG_BITS) | tag


def _unplace(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> (_SIZE_BITS + _TAG_BITS), (place >> _TAG_BITS) & _LONGEST, place & ((1 << _TAG_BITS) - 1)


def _tag(text: bytes) -> int:
    """Tells apart the texts of rows that repeat a document id."""
    return int.from_bytes(hashlib.blake2b(text, digest_size=2).digest(), "little")


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Blocks of text with (doc, tag, offset) of each piece.

    A long text comes in pieces that overlap by one byte less than a window, so
    that each of its windows lies in exactly one.
    """
    rows, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"], batch["text"].cast(pa.binary())):
            text = text.as_py() or b""
            tag = _tag(text)
            for at in range(0, max(1, len(text) - length + 1), BLOCK_BYTES):
                texts.append(text[at : at + BLOCK_BYTES + length - 1])
                rows.append((doc.as_py(), tag, at))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield np.array(rows, np.int64), texts
                    rows, texts, size = [], [], 0
    if texts:
        yield np.array(rows, np.int64), texts


def _dealt(parts: list[tuple[np.ndarray, ...]], by: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Anchors, contents, docs and places, dealt to buckets by the leading bits of column ``by``."""
    columns = [np.concatenate(x) for x in zip(*parts)]
    parts.clear()
    bucket = ((columns[by].view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x[order])) for x in columns]
    table = pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *lists], ["bucket", "anchor", "content", "doc", "place"])
    table = table.filter(pa.array(np.diff(edges) > 0))
    for i in range(0, len(table), 64):
        yield table.slice(i, 64)


def _deal_runs(length: int, buckets: int, part: int, parts: int):
    """Per batch of texts: its runs whose anchors are in this part of the index, dealt to its buckets.

    They travel in order of the text, which compresses well; their bucket sorts them.
    """

    def runs_of(rows: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        ends = np.cumsum([len(x) for x in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        runs = window_runs(data, ends, length, ANCHOR)
        own = runs[0] % np.uint64(parts) == part
        anchor, content, text, start, size = (x[own] for x in runs)
        doc, tag, offset = rows[text].T
        begin = np.concatenate(([0], ends[:-1]))[text]
        return anchor.view(np.int64), content.view(np.int64), doc, _place(start - begin + offset, size, tag)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: list[tuple[np.ndarray, ...]] = []
        for rows, texts in _pieces(batches, length):
            blocks.append(runs_of(rows, texts))
            if sum(len(x[0]) for x in blocks) >= ARRAY_RUNS:
                yield from _dealt(blocks, 0, buckets)
        if blocks:
            yield from _dealt(blocks, 0, buckets)

    return run


class LevelFamily:
    """Sorted levels of runs. A level holds, for each content, only the runs of the smallest document."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self.repeats: list[np.ndarray] = []

    def _settle(self, runs: np.ndarray) -> np.ndarray:
        """Sorts runs; those whose content a smaller document has are repeats."""
        runs = runs[np.argsort(runs["key"], kind="stable")]
        other = runs["content"][1:] != runs["content"][:-1]
        if (other & (runs["key"][1:] == runs["key"][:-1])).any():
            runs = runs[np.lexsort((runs["content"], runs["key"]))]
            other = runs["content"][1:] != runs["content"][:-1]
        first = np.flatnonzero(np.append(True, other | (runs["key"][1:] != runs["key"][:-1])))
        least = np.repeat(np.minimum.reduceat(runs["doc"], first), np.diff(np.append(first, len(runs))))
        self.repeats.append(runs[runs["doc"] > least])
        return runs[runs["doc"] == least]

    def add(self, batch: np.ndarray) -> None:
        batch = self._settle(batch)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["key"], batch["key"]), len(level) - 1)
            while (past := (level["key"][at] == batch["key"]) & (level["content"][at] < batch["content"]) & (at < len(level) - 1)).any():
                at += past
            later = (level["key"][at] == batch["key"]) & (level["content"][at] == batch["content"]) & (level["doc"][at] < batch["doc"])
            self.repeats.append(batch[later])
            batch = batch[~later]
        if len(batch):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-1]) * 2 > len(self.levels[-2]):
            self.levels.append(self._settle(np.concatenate((self.levels.pop(), self.levels.pop()))))

    def taken(self) -> list[np.ndarray]:
        """Repeats found since the last call."""
        found, self.repeats = [x for x in self.repeats if len(x)], []
        return found

    def merged(self) -> np.ndarray:
        while len(self.levels) > 1:
            self.levels.append(self._settle(np.concatenate((self.levels.pop(), self.levels.pop()))))
        return self.levels[0]


#: The key is made of anchor and content, so that key and content together stand for both.
_ENTRY = np.dtype([("key", np.uint64), ("content", np.uint64), ("doc", np.int64), ("place", np.int64)])
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 2**64)


def _anchors(runs: np.ndarray) -> np.ndarray:
    return ((runs["key"] ^ runs["content"]) * np.uint64(_GATHER)).view(np.int64)


def _found(runs: np.ndarray) -> pa.RecordBatch:
    """Repeated runs as rows."""
    return pa.RecordBatch.from_arrays([pa.array(runs["doc"]), pa.array(runs["place"]), pa.nulls(len(runs), pa.int64())], ["doc", "place", "anchor"])


def _partial(runs: np.ndarray) -> pa.RecordBatch:
    """Runs whose anchor stands with other contents in other documents."""
    anchor = _anchors(runs)
    order = np.argsort(anchor, kind="stable")
    runs, anchor = runs[order], anchor[order]
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    size = np.diff(np.append(first, len(runs)))
    mixed = np.repeat(np.minimum.reduceat(runs["doc"], first) != np.maximum.reduceat(runs["doc"], first), size)
    return pa.RecordBatch.from_arrays([pa.array(x[mixed]) for x in (runs["doc"], runs["place"], anchor)], ["doc", "place", "anchor"])


def _match(partial: bool):
    """Repeated runs (without anchor) and, if asked for, runs that may match in part (with it).

    Rows come in order of bucket; each bucket has a family of levels of its own.
    """

    def ended(family: LevelFamily) -> Iterator[pa.RecordBatch]:
        """What only shows once all levels are one, as a smaller document may have come last."""
        if family.levels:
            runs = family.merged()
            if partial:
                yield _partial(runs)
            yield from map(_found, family.taken())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, family = None, LevelFamily()
        for batch in batches:
            for i, own in enumerate(batch["bucket"].to_pylist()):
                if own != bucket:
                    yield from ended(family)
                    bucket, family = own, LevelFamily()
                anchor, content, doc, place = (batch[x][i].values.to_numpy().astype(np.int64, copy=False) for x in ("anchor", "content", "doc", "place"))
                runs = np.empty(len(anchor), _ENTRY)
                runs["content"], runs["doc"], runs["place"] = content.view(np.uint64), doc, place
                runs["key"] = anchor.view(np.uint64) * np.uint64(_SPREAD) ^ runs["content"]
                family.add(runs)
                yield from map(_found, family.taken())
        yield from ended(family)

    return run


def _deal_windows(length: int, buckets: int, asked: str):
    """The windows of the runs in column ``asked``, dealt to buckets by their own bytes."""

    def windows_of(text: bytes, doc: int, runs: pa.StructArray) -> tuple[np.ndarray, ...]:
        start, size, tag = _unplace(runs.field("place").to_numpy())
        own = tag == _tag(text)
        start, count, anchor = start[own], size[own] - length + 1, runs.field("anchor").to_numpy()[own]
        row = np.repeat(np.arange(len(start)), count)
        at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        window = Fingerprints(np.frombuffer(text, np.uint8)).between(at, at + length).view(np.int64)
        return anchor[row].astype(np.int16), window, np.full(len(row), doc), _place(at, length, _tag(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for doc, text, runs in zip(batch["doc_id"], texts, batch[asked]):
                if runs.is_valid and text.is_valid:
                    parts.append(windows_of(text.as_py(), doc.as_py(), runs.values))
                    if sum(len(x[0]) for x in parts) >= ARRAY_RUNS:
                        yield from _dealt(parts, 1, buckets)
        if parts:
            yield from _dealt(parts, 1, buckets)

    return run


def _merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > end[:-1])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def _remove(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """For each text the bytes kept and the spans removed."""
    for text, places in zip(_as_bytes(texts), spans):
        cut: list[tuple[int, int]] = []
        if places.is_valid and len(places.values):
            start, size, tag = _unplace(places.values.to_numpy())
            own = tag == _tag(text)
            if own.any():
                cut = list(zip(*(x.tolist() for x in _merge_spans(start[own], (start + size)[own]))))
        edges = [0, *(x for span in cut for x in span), len(text)]
        yield b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if cut else text, cut


def with_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with the repeated spans of each document id in a last column, in packed form.

    ``docs`` is read once for its size, twice for each part of the index and once for the result.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS_PER_PARTITION * shuffle_partitions(spark), size // BUCKET_BYTES) // PARTS + 1

    def matched(runs: DataFrame, partial: bool) -> DataFrame:
        return runs.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_match(partial), _FOUND)

    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    places = []
    for part in range(PARTS):
        found = written(matched(known.mapInArrow(_deal_runs(length, buckets, part, PARTS), _RUNS), True))
        asked = found.where("anchor IS NOT NULL").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("anchor", "place")).alias(ASKED))
        windows = known.join(asked.hint("merge"), "doc_id").mapInArrow(_deal_windows(length, buckets, ASKED), _WINDOWS)
        places += [found.where("anchor IS NULL"), written(matched(windows, False))]
    spans = reduce(DataFrame.union, places).groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("place").alias(SPANS))
    return docs.join(spans.hint("merge"), "doc_id", "left")


def passage_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """What removing repeated passages does to each document.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs of bytes) and
    kept_sha256 (of the bytes kept). NULL text counts as empty. A row without
    doc_id has no place in the order: it loses nothing and takes nothing from
    others. Rows that repeat a doc_id are judged one by one and never against
    each other. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(kept) + sum(b - a for a, b in cut), sum(b - a for a, b in cut), len(cut), hashlib.sha256(kept).hexdigest())
                    for kept, cut in _remove(batch["text"], batch[SPANS])]
            if rows:
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_repeated_spans(docs.select("doc_id", "text"), length).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without repeated passages; same columns and rows, text cut.

    Where a cut falls inside a character, its other bytes go too. A NULL text
    stays NULL. See ``passage_report`` for odd rows.
    """
    rows = numbered(docs, "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [None if not known else text.decode("utf-8", "ignore")
                    for known, (text, _) in zip(batch["text"].is_valid().to_pylist(), _remove(batch["text"], batch[SPANS]))]
            names = [x for x in batch.schema.names if x != SPANS]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string()) if x == "text" else batch[x] for x in names], names)

    return with_repeated_spans(rows, length).select(*rows.columns, SPANS).mapInArrow(run, rows.schema).toDF(*docs.columns)
