"""Token counts of words against a plain search. All texts are made up."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from emporion.llm import token_counts as T
from emporion.llm.pieces import Pieces, default_model


@pytest.fixture(scope="module")
def pieces():
    return Pieces(default_model())


def _plain_count(pieces: Pieces, score: dict[str, float], word: str) -> int:
    """Best way to every position; the longer last piece between equal ones."""
    ways = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best = None
        for start in range(max(0, end - pieces.longest), end):
            part, n = word[start:end], 1
            gain = score.get(part)
            if gain is None and end - start == 1:
                n = len(part.encode())
                gain = float(np.float32(pieces.byte_score * n))
            if gain is not None and (best is None or ways[start][0] + gain > best[0]):
                best = (ways[start][0] + gain, ways[start][1] + n)
        ways.append(best)
    return ways[-1][1]


def test_counts_equal_a_plain_search(pieces, monkeypatch):
    score = {pieces.texts[i].decode(): float(np.float32(s)) for i, s in zip(pieces.ids.tolist(), pieces.scores.tolist())}
    random.seed(3)
    parts = ["the", "ing", "Ünder", "ab", "a", "\U0001F600", "ꙮ", "tion", "1", "--", " "]
    words = ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(300)]
    words += [w + tail for w in words[:40] for tail in ("s", "sh", "ꙮ")] + ["a" * n for n in (1, 30, 31, 99)]
    expected = {w: _plain_count(pieces, score, w) for w in words}
    assert T.word_token_counts(pieces, words) == expected
    # The depth-first way gives the same, also where words share a beginning across stretches.
    monkeypatch.setattr(T, "LONG_WORD", 1)
    for stretch in (7, 1 << 15):
        monkeypatch.setattr(T, "STRETCH", stretch)
        assert T.word_token_counts(pieces, words) == expected


def test_a_word_of_a_million_characters_takes_seconds(pieces):
    random.seed(4)
    word = "".join(random.choices("abcdefghijklmnop", k=1_000_000))
    begin = time.perf_counter()
    counts = T.word_token_counts(pieces, [word, word + "x", word[:-5]])
    assert len(counts) == 3 and time.perf_counter() - begin < 20
