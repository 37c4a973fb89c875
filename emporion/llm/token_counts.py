"""Counts tokens without encoding: one forward pass over a trie of distinct words.

Words that begin alike share their prefix in the trie, and the best score of a
prefix under the unigram model is worked out once. The trie is built and scored
level by level: a node is a distinct prefix, and looks back at its ancestors.
Where a word ends, the token count of its best way is stored. Very long words are
few at a time, so they go through the trie depth-first instead: each keeps the path of
the one before as far as both agree.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporion.llm.encoding import REMEMBERED, text_blocks
from emporion.llm.pieces import Pieces, byte_count, code_points, default_model

#: Characters of words in one trie.
TRIE_CHARS = 1 << 20
#: Characters from which a word counts as very long, and positions looked up at a time.
LONG_WORD, STRETCH = 1000, 1 << 15


def _long_counts(pieces: Pieces, words: list[str]) -> list[int]:
    """Token counts of distinct very long words in sorted order."""
    counts = []
    scores, tokens = array("d", [0]), array("q", [0])
    before = np.zeros(0, np.uint64)
    for word in words:
        chars = code_points([word], len(word))[0]
        both = min(len(before), len(chars))
        differ = before[:both] != chars[:both]
        shared = int(differ.argmax()) if differ.any() else both
        del scores[shared + 1 :], tokens[shared + 1 :]
        for begin in range(shared, len(chars), STRETCH):
            _advance(pieces, chars, begin, min(begin + STRETCH, len(chars)), scores, tokens)
        counts.append(tokens[-1])
        before = chars
    return counts


def _advance(pieces: Pieces, chars: np.ndarray, begin: int, end: int, scores: array, tokens: array) -> None:
    """Appends the best score and its token count for each prefix of more than ``begin`` and up to ``end`` characters."""
    first = max(0, begin - pieces.longest + 1)
    window = chars[first:end]
    state = np.zeros(len(window), np.uint64)
    size_of = byte_count(window[begin - first :])
    spelled = np.ones(end - begin, bool)
    found = []
    for size in range(1, min(pieces.longest, len(window)) + 1):
        state = pieces.step(state[: len(window) - size + 1], window[size - 1 :])
        at, which = pieces.find(state)
        to = at + size - 1 - (begin - first)
        at, which = to[to >= 0], which[to >= 0]
        if size == 1:
            spelled[at] = False
        found.append((at, np.full(len(at), size), pieces.scores[which].astype(np.float32), np.ones(len(at), np.int64)))
    at = np.flatnonzero(spelled)
    found.append((at, np.ones(len(at), np.int64), (pieces.byte_score * size_of[at]).astype(np.float32), size_of[at]))
    to, size, score, count = map(np.concatenate, zip(*found))
    # By end, longest piece first: each end closes with its single character.
    order = np.lexsort((-size, to))
    best, fewest = -np.inf, 0
    for n, gain, more in zip(size[order].tolist(), score[order].tolist(), count[order].tolist()):
        way = scores[-n] + gain
        if way > best:
            best, fewest = way, tokens[-n] + more
        if n == 1:
            scores.append(best)
            tokens.append(fewest)
            best = -np.inf


def _trie_counts(pieces: Pieces, words: list[str]) -> np.ndarray:
    """Token counts of distinct words in sorted order."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    begin = np.cumsum(lengths) - lengths
    counts = np.zeros(len(words), np.int64)
    alive = np.arange(len(words))
    node = np.zeros(len(words), np.int64)
    # Of the last levels, by word: score and count of its node. Of the current one,
    # by node and substring start: the fingerprint so far.
    scores, tokens = [np.zeros(1)], [np.zeros(1, np.int64)]
    ancestors = np.zeros((0, 1), np.int64)
    states = np.zeros((0, 1), np.uint64)
    for depth in range(int(lengths.max(initial=0))):
        stay = lengths[alive] > depth
        alive, node = alive[stay], node[stay]
        char = chars[begin[alive] + depth]
        new = np.append(True, (node[1:] != node[:-1]) | (char[1:] != char[:-1]))
        parent, own = node[new], char[new]
        node = np.cumsum(new) - 1
        # Row j: the ancestor j + 1 levels up, and the substring since then.
        ancestors = np.concatenate((parent[None], ancestors[:, parent]))[: pieces.longest]
        states = np.concatenate((np.zeros((1, len(parent)), np.uint64), states[:, parent]))[: pieces.longest]
        states = pieces.step(states, own)
        score = np.full(states.shape, -np.inf, np.float32)
        at, which = pieces.find(states.ravel())
        score.ravel()[at] = pieces.scores[which]
        spelled = np.isinf(score[0])
        size = np.where(spelled, byte_count(own), 1)
        score[0][spelled] = pieces.byte_score * size[spelled]
        ways = np.stack([scores[-1 - j][ancestors[j]] for j in range(len(states))]) + score
        best = len(ways) - 1 - ways[::-1].argmax(axis=0)
        here = np.arange(len(parent))
        before = np.stack([tokens[-1 - j][ancestors[j]] for j in range(len(states))])[best, here]
        scores = [*scores, ways[best, here]][-pieces.longest :]
        tokens = [*tokens, before + np.where(best == 0, size, 1)][-pieces.longest :]
        ends = lengths[alive] == depth + 1
        counts[alive[ends]] = tokens[-1][node[ends]]
    return counts


def word_token_counts(pieces: Pieces, words: list[str]) -> dict[str, int]:
    """Tokens of each distinct word; between equal scores, the longer last piece decides."""
    words = sorted(set(words))
    long = [w for w in words if len(w) >= LONG_WORD]
    out = dict(zip(long, _long_counts(pieces, long)))
    words = [w for w in words if len(w) < LONG_WORD]
    block, size = [], 0
    for word in [*words, None]:
        if block and (word is None or size + len(word) > TRIE_CHARS):
            out.update(zip(block, _trie_counts(pieces, block).tolist()))
            block, size = [], 0
        if word is not None:
            block.append(word)
            size += len(word)
    return out


def count_tokens(docs: DataFrame, keep: list[str], model: str | None = None) -> DataFrame:
    """Columns ``keep`` with n_words (pre-tokens) and n_tokens; both NULL for NULL text, 0 for empty."""
    held = docs.sparkSession.sparkContext.broadcast(Pieces(model or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = held.value, {}
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                split = [pieces.split.findall(f" {x}") if x else [] for x in texts]
                if len(known) > REMEMBERED:
                    known = {}
                known.update(word_token_counts(pieces, [w for own in split for w in own if w not in known]))
                null = np.array([x is None for x in texts])
                n_words = np.array([len(own) for own in split], np.int64)
                n_tokens = np.array([sum(map(known.__getitem__, own)) for own in split], np.int64)
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(part[x] for x in keep), pa.array(n_words, mask=null), pa.array(n_tokens, mask=null)], [*keep, "n_words", "n_tokens"])
                at += len(texts)

    schema = ", ".join(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in keep)
    return docs.select(*dict.fromkeys(["text", *keep])).mapInArrow(run, f"{schema}, n_words bigint, n_tokens bigint")
