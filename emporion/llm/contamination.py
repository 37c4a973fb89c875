"""Finds and removes passages of benchmark items in training text.

Texts are compared as lower-case words. The items' words form one generalised
suffix automaton; a document's words run through it, which tells at every word
how many of the last words stand somewhere in an item. A window is ``window``
consecutive words of an item, or all words of a shorter one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.llm.tables import numbered

WINDOW = 13
#: Item text that one automaton holds; it takes about 120 times as much memory. More items
#: take further passes, in which a task keeps one automaton and this much text of documents.
AUTOMATON_BYTES, BLOCK_BYTES = 2 << 20, 64 << 20

_SEPARATORS = {*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}
_TO_WORDS = bytes(0x20 if i in _SEPARATORS else i | 0x20 if 0x41 <= i <= 0x5A else i for i in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of all items."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = []
        for name, text in items:
            if own := [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]:
                texts.append((name, own))
        self.shortest = min((min(len(x), window) for _, x in texts), default=0)
        for _, own in texts:
            state = 0
            for word in own:
                state = self._extend(state, word)
        #: Per state: the items that hold its strings, and those it is the whole of.
        self.items: list[set[str]] = [set() for _ in self.next]
        self.whole: list[list[str]] = [[] for _ in self.next]
        for name, own in texts:
            state = 0
            for word in own:
                state = up = self.next[state][word]
                while up > 0 and name not in self.items[up] and self.length[up] >= window:
                    self.items[up].add(name)
                    up = self.link[up]
            if len(own) < window:
                self.whole[state].append(name)
        #: Nearest state up the links, itself included, that is a whole short item.
        self.short = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = state if self.whole[state] else self.short[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            at = self.next[last][word]
            return at if self.length[at] == self.length[last] + 1 else self._clone(last, word, at)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            at = self.next[last][word]
            self.link[new] = at if self.length[at] == self.length[last] + 1 else self._clone(last, word, at)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _clone(self, last: int, word: int, at: int) -> int:
        """Splits off the strings of state ``at`` that end in ``last`` and ``word``."""
        new = self._state(self.length[last] + 1, dict(self.next[at]))
        self.link[new], self.link[at] = self.link[at], new
        while last >= 0 and self.next[last].get(word) == at:
            self.next[last][word] = new
            last = self.link[last]
        return new

    def scan(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of words inside windows, and the items with a window there."""
        if not self.shortest or len(tokens) < self.shortest:
            return [], set()
        ids = np.fromiter(map(self.vocabulary.get, tokens, repeat(-1)), np.int32, len(tokens))
        # Only stretches of known words that are long enough can hold a window.
        edge = np.flatnonzero(np.diff(np.concatenate(([-1], ids, [-1])) >= 0))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for begin, end in edge.reshape(-1, 2)[np.diff(edge.reshape(-1, 2))[:, 0] >= self.shortest].tolist():
            state = matched = 0
            for i, word in enumerate(ids[begin:end].tolist(), begin + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.next[state]:
                    state = self.next[state][word]
                    matched += 1
                size = 0
                if matched >= self.window:
                    size, at = self.window, state
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    found |= self.items[at]
                at = self.short[state]
                if at == state and matched < self.length[state]:
                    at = self.short[self.link[state]]
                while at > 0:
                    found.update(self.whole[at])
                    size = max(size, self.length[at])
                    at = self.short[self.link[at]]
                if size:
                    start = i - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i))
        return spans, found


_automata: dict[int, ItemAutomaton] = {}


def _automaton(items, window: int) -> ItemAutomaton:
    """The last one stays in the worker process, so a single pass builds it once."""
    if items.id not in _automata:
        _automata.clear()
        _automata[items.id] = ItemAutomaton(items.value, window)
    return _automata[items.id]


class _Broadcast:
    """Items of one pass, with a name to keep their automaton by."""

    def __init__(self, spark, items):
        self.held, self.id = spark.sparkContext.broadcast(items), hashlib.sha256(repr(items).encode()).hexdigest()

    @property
    def value(self):
        return self.held.value


def _passes(benchmark: DataFrame) -> list[_Broadcast]:
    """The items, in as many broadcasts as keep each under ``AUTOMATON_BYTES``."""
    spark = benchmark.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // AUTOMATON_BYTES
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    return [_Broadcast(spark, sorted((str(r.item), r.text.encode()) for r in items.where(part == i).collect())) for i in range(count)]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _judge(texts: list[bytes], passes, window: int) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """Per text: its number of words, the stretches inside windows and the items found."""
    counts, spans, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
    for held in passes:
        automaton = _automaton(held, window)
        for i, text in enumerate(texts):
            tokens = words(text)
            more, names = automaton.scan(tokens)
            counts[i] = len(tokens)
            spans[i] += more
            items[i] |= names
    return list(zip(counts, map(_merge, spans), items))


def _blocks(batches: Iterator[pa.RecordBatch], passes) -> Iterator[pa.RecordBatch]:
    """The batches; with several passes, joined to larger ones, as each needs every automaton anew."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if len(passes) == 1 or size >= BLOCK_BYTES:
            yield pa.concat_batches(block)
            block, size = [], 0
    if block:
        yield pa.concat_batches(block)


def is_contaminated(n_words: int, n_hit: int) -> bool:
    """At least a twentieth of the words lie in benchmark windows."""
    return n_hit > 0 and 20 * n_hit >= n_words


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside windows), items (whose
    windows occur, sorted as text) and contaminated.

    NULL and empty texts have no words. Repeated rows each get a row. Items
    without words match nothing; equal items all count.
    """
    passes = _passes(benchmark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches, passes):
            rows = []
            for n, spans, items in _judge([x.as_py() or b"" for x in batch["text"].cast(pa.binary())], passes, window):
                hit = sum(b - a for a, b in spans)
                rows.append((n, hit, sorted(items), is_contaminated(n, hit)))
            if rows:
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_hit", "items", "contaminated"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, contaminated boolean")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cuts benchmark passages out of contaminated documents; other rows stay as they are.

    A line break takes the place of each passage. Rows and columns stay the same.
    """
    passes = _passes(benchmark)

    def clean(texts: list[bytes | None]) -> list[bytes | None]:
        # What is left of a text may hold a window again, so changed texts are judged anew.
        rest = [i for i, text in enumerate(texts) if text]
        while rest:
            changed = []
            for i, (n, spans, _) in zip(rest, _judge([texts[i] for i in rest], passes, window)):
                if is_contaminated(n, sum(b - a for a, b in spans)):
                    text = texts[i]
                    places = [m.span() for m in _WORD.finditer(text)]
                    edges = [0, *(x for a, b in spans for x in (places[a][0], places[b - 1][1])), len(text)]
                    texts[i] = b"\n".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    changed.append(i)
            rest = changed
        return texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches, passes):
            kept = pa.array(clean([x.as_py() for x in batch["text"].cast(pa.binary())]), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([kept if x == "text" else batch[x] for x in batch.schema.names], batch.schema.names)

    rows = numbered(docs, "text")
    return rows.mapInArrow(run, rows.schema).toDF(*docs.columns)
