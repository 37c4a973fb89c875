"""Exact tiles against a plain sort done in Python."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from emporion.functions.ranking import exact_ntiles


def ntile(n, tiles, pos):
    q, m = divmod(n, tiles)
    return pos // (q + 1) + 1 if pos < m * (q + 1) else m + (pos - m * (q + 1)) // q + 1


def brute(rows, key, tiles=5):
    ordered = sorted(rows, key=key)
    return {r[0]: ntile(len(rows), tiles, i) for i, r in enumerate(ordered)}


def test_tiles_with_narrow_brackets_match_sort(spark):
    rnd = random.Random(7)
    # Made-up people: most share one frequency, values repeat often.
    rows = [(f"id{i:05d}", rnd.choice([1] * 30 + [2, 3, 7]), rnd.randint(0, 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, f long, rec long").repartition(7)
    out = exact_ntiles(df, {"f_score": [("f", True), ("k", True)], "r_score": [("rec", False), ("k", True)]},
                       rows_per_bracket=100)
    got = {r["k"]: (r["f_score"], r["r_score"]) for r in out.collect()}
    f = brute(rows, lambda r: (r[1], r[0]))
    rr = brute(rows, lambda r: (-r[2], r[0]))
    assert got == {k: (f[k], rr[k]) for k in f}


def test_ties_and_uneven_sizes(spark):
    df = spark.createDataFrame([(k, 1) for k in "gfedcba"], "k string, v long").repartition(3)
    tiles = {r["k"]: r["t"] for r in exact_ntiles(df, {"t": [("v", True), ("k", True)]}).collect()}
    assert tiles == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 3, "f": 4, "g": 5}


def test_brackets_narrow_by_sampling(spark):
    df = spark.range(60_000).selectExpr("id AS k", "id % 3 AS v").repartition(5)
    sizes = exact_ntiles(df, {"t": [("v", True), ("k", True)]}, rows_per_bracket=500).groupBy("t", "v").count().collect()
    assert {(r["t"], r["v"]): r["count"] for r in sizes} == {
        (1, 0): 12000, (2, 0): 8000, (2, 1): 4000, (3, 1): 12000, (4, 1): 4000, (4, 2): 8000, (5, 2): 12000}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=40))
def test_tiles_sizes_differ_by_at_most_one(spark, values):
    rows = [(f"k{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: r["t"] for r in exact_ntiles(df, {"t": [("v", True), ("k", True)]}, rows_per_bracket=3).collect()}
    assert got == brute(rows, lambda r: (r[1], r[0]))
    sizes = [list(got.values()).count(t) for t in range(1, 6) if t in got.values()]
    assert max(sizes) - min(sizes) <= 1


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "k string, v long")
    assert exact_ntiles(df, {"t": [("v", True), ("k", True)]}).collect() == []
