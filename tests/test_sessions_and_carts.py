"""Visits, carts, distances and relationships at their boundaries. All rows are made up."""

from __future__ import annotations

import datetime as dt

from emporion.operators.behavior import abandoned_carts, visitor_sessions
from emporion.operators.quality import check_relationships

MINUTE = 60_000
EVENTS = "timestamp long, visitorid long, event string, itemid long"


def _at(ms):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_a_pause_of_exactly_the_gap_continues_the_visit(spark):
    day = 24 * 60 * MINUTE
    times = [day - 5 * MINUTE, day + 25 * MINUTE, day + 55 * MINUTE + 1, day + 55 * MINUTE + 1]
    events = spark.createDataFrame([(t, 1, e, 5) for t, e in zip(times, (" View", "odd", "addtocart", "view"))], EVENTS)
    got = [tuple(r) for r in visitor_sessions(events).orderBy("session_start").collect()]
    assert got == [(1, _at(times[0]), _at(times[1]), 2, 1, 0, 0, 1), (1, _at(times[2]), _at(times[2]), 2, 1, 1, 0, 2)]


def test_missing_visitors_times_and_labels_still_make_visits(spark):
    rows = [(None, 1, "view", 5), (None, 1, None, 5), (0, 1, None, 5), (0, 1, None, 5), (10 * MINUTE, 1, "addtocart", 5),
            (0, None, "view", 5), (40 * MINUTE, None, "transaction", 5), (-1, 2, "view", 5), (0, 2, "view", 5)]
    got = {tuple(r) for r in visitor_sessions(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got == {
        (1, None, None, 2, 1, 0, 0, 1), (1, _at(0), _at(10 * MINUTE), 3, 0, 1, 0, 2),
        (None, _at(0), _at(0), 1, 1, 0, 0, 1), (None, _at(40 * MINUTE), _at(40 * MINUTE), 1, 0, 0, 1, 3), (2, _at(-1), _at(0), 2, 2, 0, 0, 1)}
    assert visitor_sessions(spark.createDataFrame([], EVENTS)).count() == 0


def test_only_the_same_item_bought_later_closes_a_cart(spark):
    rows = [(10, 1, "addtocart", 5), (10, 1, "transaction", 5), (11, 1, "AddToCart ", 5), (11, 1, "addtocart", 5),
            (12, 1, "transaction", 6), (9, 2, "transaction", 5), (10, 2, "addtocart", 5), (1, 3, "addtocart", 7), (2, 3, "transaction", 7)]
    got = sorted(tuple(r) for r in abandoned_carts(spark.createDataFrame(rows, EVENTS)).collect())
    assert got == [(1, 5, 2, _at(11), _at(11)), (2, 5, 1, _at(10), _at(10))]


def test_relationships_count_orphans_and_nulls_apart(spark):
    tables = {
        "child": spark.createDataFrame([("a",), ("a",), ("x",), ("x",), (None,)], "k string"),
        "parent": spark.createDataFrame([("a",), ("a",), (None,)], "p string"),
        "none": spark.createDataFrame([], "k string"),
    }
    got = [tuple(r)[4:] for r in check_relationships(tables, [("child", "k", "parent", "p"), ("none", "k", "parent", "p")]).collect()]
    assert got == [(5, 1, 2, False), (0, 0, 0, True)]
