"""Spelling variants against a comparison of all pairs of words, which are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from emporion.llm import spelling
from emporion.llm.spelling import spelling_variants


def texts() -> list[str | None]:
    rnd = random.Random(4)
    base = ["".join(rnd.choices("abéß", k=rnd.randint(4, 9))) for _ in range(60)]
    out: list[str | None] = [None, "", "12 ?", "x" * 3000 + " " + "x" * 3001 + " " + "x" * 3000, "É É"]
    for _ in range(400):
        word = rnd.choice(base[: rnd.randint(1, 60)])
        if rnd.random() < 0.4:
            at = rnd.randrange(len(word) + 1)
            word = word[:at] + rnd.choice(["", "a", "b"]) + word[at + rnd.randint(0, 1) :]
        out.append(rnd.choice([f"{word}, {word.upper()}!", f"({word})7{word}", word]))
    return out


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(rows: list[str | None], least: int) -> dict[str, tuple]:
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    n = Counter(w for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= least}
    friends = {w: [x for x in n if near(w, x)] for w in n}
    form = {w: min(f, key=lambda x: (-n[x], x)) for w, f in friends.items() if f}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(friends[w]), n[form[w]] if w in form else None) for w in n}


def test_variants_match_all_pairs(spark):
    rows = [*texts(), *("aaaaaa " * 3, "aaaaab " * 7, "aaaabb " * 15, "aaaabbb " * 40, "aaaabb " * 2)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, word string").repartition(3)
    found = spelling_variants(docs, min_count=2).collect()
    want = plain_variants(rows, 2)
    assert {r.word: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert want["aaaaaa"][:2] == ("aaaaab", "aaaabbb")


def test_small_tiles_and_batches_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 7)
    monkeypatch.setattr(spelling, "HELD_WORDS", 20)
    words = [(x, 1) for x in {"".join(random.Random(i).choices("ab", k=5 + i % 2)) for i in range(80)}]
    blocks = spelling.word_blocks(spark.createDataFrame(words, "word string, n long")).orderBy("block").toArrow()
    found = [x for part in spelling._near_pairs(iter(blocks.to_batches(max_chunksize=9))) for x in part.to_pylist()]
    assert sorted((x["word"], x["near"]) for x in found) == sorted((a, b) for a, _ in words for b, _ in words if near(a, b))


def test_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
