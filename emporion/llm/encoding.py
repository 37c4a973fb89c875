"""SentencePiece encoding and decoding with a Viterbi search over many words at once.

A text is cut into words where no piece reaches across, so the best pieces of
its words are the best of the text. Distinct words of equal length advance
together: fingerprints of their substrings are looked up among the sorted
pieces, and the best way to each position is kept with a pointer back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporion.llm.pieces import Pieces, by_length, byte_count, code_points, default_model

#: Distinct words that a task remembers, and characters that it encodes at a time.
REMEMBERED, BLOCK_CHARS = 400_000, 1 << 21


def best_pieces(pieces: Pieces, words: list[str]) -> list[bytes]:
    """The most likely pieces of each word, as the bytes of 32-bit ids.

    Between equal ways the longer last piece decides.
    """
    out = [b""] * len(words)
    for length, own in by_length(words, 1 << 16):
        chars = code_points([words[i] for i in own], length)
        n, most = len(own), min(pieces.longest, length)
        score = np.full((length, most, n), -np.inf, np.float32)
        piece = np.full((length, most, n), -1, np.int32)
        state = np.zeros((n, length), np.uint64)
        for size in range(1, most + 1):
            state = pieces.step(state[:, : length - size + 1], chars[:, size - 1 :])
            at, which = pieces.find(state.ravel())
            row, start = np.divmod(at, length - size + 1)
            score[start + size - 1, size - 1, row] = pieces.scores[which]
            piece[start + size - 1, size - 1, row] = pieces.ids[which]
        spelled = piece[:, 0] < 0
        score[:, 0][spelled] = pieces.byte_score * byte_count(chars).T[spelled]
        best = np.full((length + most, n), -np.inf)
        best[most - 1 + 0] = 0
        back = np.empty((length, n), np.int32)
        for end in range(length):
            # Row most - 1 + i of best is the best score of the first i characters.
            ways = best[end : end + most][::-1] + score[end]
            size = most - 1 - ways[::-1].argmax(axis=0)
            back[end] = size
            best[most + end] = ways[size, np.arange(n)]
        at, live = np.full(n, length - 1), np.arange(n)
        steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(live):
            size = back[at[live], live]
            steps.append((live, at[live], piece[at[live], size, live]))
            at[live] -= size + 1
            live = live[at[live] >= 0]
        row, end, ids = (np.concatenate(x) for x in zip(*steps))
        order = np.lexsort((end, row))
        row, end, ids = row[order], end[order], ids[order]
        edges = np.searchsorted(row, np.arange(n + 1)).tolist()
        data = ids.tobytes()
        for word, a, b in zip(own.tolist(), edges, edges[1:]):
            out[word] = data[4 * a : 4 * b]
        for i in set(row[ids < 0].tolist()):
            word, found = words[own[i]], slice(edges[i], edges[i + 1])
            out[own[i]] = np.concatenate([
                pieces.bytes[list(word[e].encode("utf-8", "surrogatepass"))] if x < 0 else [x]
                for x, e in zip(ids[found].tolist(), end[found].tolist())]).astype(np.int32).tobytes()
    return out


class Encoder:
    """Encodes texts and remembers the pieces of words it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.pieces.split.findall(f" {x}") if x else [] for x in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({w for own in split for w in own if w not in self.known})
        self.known.update(zip(new, best_pieces(self.pieces, new)))
        find = self.known.__getitem__
        return [np.frombuffer(b"".join(map(find, own)), np.int32) for own in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.pieces.texts.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def text_blocks(column: pa.Array, most: int = BLOCK_CHARS) -> Iterator[list[str | None]]:
    """The column's texts in order, as many at a time as ``most`` characters hold."""
    block, size = [], 0
    for text in column:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_texts(docs: DataFrame, keep: list[str], model: str | None = None) -> DataFrame:
    """Columns ``keep`` with token_ids, n_tokens and restored.

    As SentencePiece does, the text gets a space in front, which decoding
    removes. A vocabulary made for byte-pair merges is searched for the best split
    by the ranks of its pieces, so its own tokenizer gives other ids in places. restored tells that decoding the ids gave the text back. An empty
    text has no ids; for NULL all three columns are NULL.
    """
    held = docs.sparkSession.sparkContext.broadcast(Pieces(model or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        for batch in batches:
            at = 0
            for texts in text_blocks(batch["text"]):
                ids = encoder.encode([x or "" for x in texts])
                null = np.array([x is None for x in texts])
                same = [encoder.decode(x) == (text or "") for x, text in zip(ids, texts)]
                sizes = np.array([len(x) for x in ids], np.int32)
                edges = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges, mask=np.append(null, False)), pa.array(np.concatenate(ids)))
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*(part[x] for x in keep), lists, pa.array(sizes, mask=null), pa.array(same, mask=null)], [*keep, "token_ids", "n_tokens", "restored"])
                at += len(texts)

    schema = ", ".join(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in keep)
    return docs.select(*dict.fromkeys(["text", *keep])).mapInArrow(run, f"{schema}, token_ids array<int>, n_tokens int, restored boolean")
