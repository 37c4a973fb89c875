"""Busy visitors, bootstrap intervals and city spellings. All rows are made up."""

from __future__ import annotations

import pytest

from emporion.operators.behavior import ab_bootstrap_interval, busiest_visitors, daily_visitor_sketches
from emporion.operators.places import city_name_variants

DAY = 86_400_000


def test_busy_visitors_are_found_over_days_and_on_one(spark):
    # 100,000 events over 10 days: one visitor a few times a day, one on a single day, one just below the share.
    few = f"""CASE WHEN id % 1000 = 0 THEN -1 WHEN id BETWEEN 20001 AND 20150 THEN -2 WHEN id BETWEEN 30001 AND 30089 THEN -3 ELSE id END"""
    events = spark.range(100_000).selectExpr(f"id div 10000 * {DAY} AS timestamp", f"{few} AS visitorid").repartition(7)
    sketches = daily_visitor_sketches(events)
    assert sketches.count() == 10
    assert {(r.visitor_id, r.approx_events) for r in busiest_visitors(sketches).collect()} == {(-1, 100), (-2, 150)}


def _groups(spark, a: int, a_bought: int, b: int, b_bought: int):
    rows = [(2 * i, "Transaction " if i < a_bought else "view") for i in range(a)] + [(2 * i + 1, "transaction" if i < b_bought else "view") for i in range(b)]
    return spark.createDataFrame(rows + rows[:1], "visitorid long, event string")


@pytest.mark.parametrize("sizes", [(600, 100, 500, 60), (60, 20, 50, 25), (9000, 300, 9000, 4000)])
def test_bootstrap_interval_is_as_wide_as_theory_says(spark, sizes):
    a, ka, b, kb = sizes
    events = _groups(spark, *sizes)
    r = ab_bootstrap_interval(events).first()
    deviation = 100 * (ka / a * (1 - ka / a) / a + kb / b * (1 - kb / b) / b) ** 0.5
    assert (r.group_a_size, r.group_b_size) == (a, b) and r.difference_pct_points == pytest.approx(100 * (ka / a - kb / b))
    for bound, side in ((r.lower_pct_points, -1), (r.upper_pct_points, 1)):
        assert abs(bound - (r.difference_pct_points + side * 1.96 * deviation)) < 0.12 * 3.92 * deviation
    assert ab_bootstrap_interval(events.repartition(5)).first() == r


def test_bootstrap_without_one_group(spark):
    assert tuple(ab_bootstrap_interval(_groups(spark, 3, 1, 0, 0)).first()) == (3, 0, None, None, None)


def test_common_spelling_of_a_city(spark):
    rows = [("SP", "São Paulo")] * 3 + [(" sp", "sao paulo ")] * 2 + [("SP", "sao paolo"), ("SP", "Santos"), ("RJ", "sao paulo"), ("SP", None), ("SP", "a"), ("SP", "")]
    found = city_name_variants([spark.createDataFrame(rows[:4], "s string, c string"), spark.createDataFrame(rows[4:], "s string, c string")])
    assert sorted(map(tuple, found.collect())) == [
        ("SP", "a", 1, "", 1, 1), ("SP", "sao paolo", 1, "são paulo", 3, 1), ("SP", "sao paulo", 2, "são paulo", 3, 0)]
