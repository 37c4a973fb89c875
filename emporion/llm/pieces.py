"""A tokenizer's pieces as sorted arrays, for lookups of many substrings at once."""

from __future__ import annotations

import os
import re

import numpy as np
import sentencepiece

SPACE = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def code_points(words: list[str], length: int) -> np.ndarray:
    """Words of equal length as one row of code points each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length).astype(np.uint64)


class Pieces:
    """Pieces with their ids and scores.

    A piece's score is the logarithm of its share under Zipf's law, taken by its
    place in the vocabulary, which lists frequent pieces first. A character
    that no piece holds is spelled in byte pieces, at a cost beyond any piece.
    """

    def __init__(self, model: str):
        source = sentencepiece.SentencePieceProcessor(model_file=model)
        names = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in range(len(names))]
        is_byte = [source.is_byte(i) for i in range(len(names))]
        #: Text of each id; a byte piece stands for one byte.
        self.texts = [b"" if s else bytes([int(n[1:-1], 16)]) if b else n.replace(SPACE, " ").encode() for n, s, b in zip(names, special, is_byte)]
        self.bytes = np.full(256, -1, np.int32)
        self.bytes[[self.texts[i][0] for i in range(len(names)) if is_byte[i]]] = np.flatnonzero(is_byte)
        if (self.bytes < 0).any():
            raise ValueError("the model must have all byte pieces, or some texts could not be encoded")
        plain = [i for i in range(len(names)) if not special[i] and not is_byte[i]]
        texts = [names[i].replace(SPACE, " ") for i in plain]
        self.longest = max(map(len, texts))
        scores = -np.log(np.arange(len(plain)) + 2.0) - np.log(np.log(len(plain) + 2.0))
        self.byte_score = float(scores.min()) - 10
        # Single characters are listed last, after all merges, though they are frequent.
        rank = np.array(plain)
        keys = np.array([self.key(code_points([x], len(x)))[0] for x in texts])
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], rank[order].astype(np.int32), scores[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same fingerprint")
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True
        self.split = self._splitter(texts)

    @staticmethod
    def _splitter(texts: list[str]) -> re.Pattern:
        """Cuts text where no piece reaches across: before spaces, and around line breaks."""
        if any(" " in x.lstrip(" ") for x in texts) or any("\n" in x for x in texts):
            raise ValueError("pieces must hold spaces only at their start, and no line breaks")
        return re.compile(r" *[^ \n]+| +|\n")

    @staticmethod
    def step(key: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The fingerprint of a substring with one more character."""
        key = (key ^ (char + np.uint64(1))) * _FACTOR
        return key ^ (key >> np.uint64(29))

    @classmethod
    def key(cls, chars: np.ndarray) -> np.ndarray:
        key = np.zeros(len(chars), np.uint64)
        for i in range(chars.shape[1]):
            key = cls.step(key, chars[:, i])
        return key * _FACTOR

    def find(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the fingerprints ``state`` that are pieces, and which."""
        key = state * _FACTOR
        at = np.flatnonzero(self._maybe[(key >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
        hit = self.keys[place] == key[at]
        return at[hit], place[hit]


def byte_count(chars: np.ndarray) -> np.ndarray:
    """UTF-8 length of code points."""
    return 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)


def by_length(words: list[str], most: int) -> list[tuple[int, np.ndarray]]:
    """Positions of words of equal length, in groups of at most ``most`` characters (or one word)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    groups = []
    for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(own):
            n = int(lengths[own[0]])
            size = max(1, most // max(n, 1))
            groups += [(n, own[i : i + size]) for i in range(0, len(own), size)]
    return groups
