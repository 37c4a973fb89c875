"""Item funnels, baskets, returns, places and distances at their boundaries. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from emporion.operators.baskets import products_bought_together
from emporion.operators.behavior import ordered_item_funnel
from emporion.operators.customers import customer_place_history, repeat_purchase_survival
from emporion.operators.operations import nearest_sellers

DAY = 86_400_000
EVENTS = "timestamp long, visitorid long, event string, itemid long"


def test_item_funnel_needs_the_order_and_the_time_limit(spark):
    rows = [
        # Exactly seven days from the view to the purchase.
        (0, 1, "view", 5), (3 * DAY, 1, "Addtocart ", 5), (7 * DAY, 1, "transaction", 5),
        # A millisecond more, counted from the only view that the cart add can build on.
        (0, 2, "view", 5), (DAY, 2, "addtocart", 5), (2 * DAY, 2, "view", 5), (7 * DAY + 1, 2, "transaction", 5),
        # All at one time, in any order of rows; a repeated row.
        (9, 3, "transaction", 5), (9, 3, "addtocart", 5), (9, 3, "view", 5), (9, 3, "view", 5),
        # Cart before view, and a purchase without a cart.
        (1, 4, "addtocart", 5), (2, 4, "view", 5), (3, 4, "transaction", 5), (1, 5, "view", 5), (2, 5, "transaction", 5),
        (1, 6, "view", 6), (1, 6, "addtocart", 7),
    ]
    got = [tuple(r) for r in ordered_item_funnel(spark.createDataFrame(rows, EVENTS)).orderBy("item_id").collect()]
    assert got == [(5, 5, 3, 2, 60.0, pytest.approx(200 / 3)), (6, 1, 0, 0, 0.0, None)]


def test_baskets_match_all_subsets(spark):
    rnd = Random(2)
    baskets = [rnd.sample("abcdefgh", k=rnd.choice([1, 1, 2, 3, 5])) for _ in range(60)] + [[f"p{i}" for i in range(300)] + ["a", "b"]]
    rows = [(str(i), x) for i, own in enumerate(baskets) for x in [*own, own[0]]]
    n = Counter(s for own in baskets for k in range(1, 6) for s in combinations(sorted(x for x in own if len(x) == 1), k))
    want = {}
    for items, count in n.items():
        if len(items) > 1 and count >= 2:
            for then in items:
                rest = tuple(x for x in items if x != then)
                want[",".join(rest), then] = (count, count / len(baskets), count / n[rest], count / n[rest] / (n[then,] / len(baskets)))
    got = {(r.if_products, r.then_product): tuple(r)[2:] for r in products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()}
    assert got.keys() == want.keys() and all(got[x] == pytest.approx(want[x]) for x in want)
    assert products_bought_together(spark.createDataFrame([("1", "a")], "order_id string, product_id string")).count() == 0


def test_waiting_people_count_as_at_risk(spark):
    day = lambda n: dt.datetime(2018, 1, 1, 12) + dt.timedelta(days=n)
    # Two return after 0 and 3 days, one waits for 2 days until the last order, one for 10.
    orders = [("a", day(0)), ("a", day(0)), ("a", day(1)), ("b", day(2)), ("b", day(5)), ("c", day(8)), ("d", day(0)), (None, day(10))]
    o = spark.createDataFrame([(str(i), t) for i, (_, t) in enumerate(orders)], "customer_id string, order_purchase_timestamp timestamp_ntz")
    b = spark.createDataFrame([(str(i), p) for i, (p, _) in enumerate(orders)], "customer_id string, customer_unique_id string")
    got = [tuple(r) for r in repeat_purchase_survival(o, b).orderBy("days_since_first").collect()]
    assert got == [(0, 4, 1, 0.75), (3, 2, 1, 0.375)]


def test_a_return_to_an_old_place_is_a_new_period(spark):
    zips = [7, 7, None, 7, 8]
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", f"2018-01-0{i + 1} 00:00:00") for i in range(5)], "order_id string, customer_id string, order_purchase_timestamp string")
    buyers = spark.createDataFrame([(f"c{i}", "p", z) for i, z in enumerate(zips)], "customer_id string, customer_unique_id string, customer_zip_code_prefix long")
    items = spark.createDataFrame([("o0", 1.1, 0.2), ("o1", 2.0, 0.0), ("o1", 2.0, 0.0)], "order_id string, price double, freight_value double")
    got = [(r.period_no, r.zip_code_prefix, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.orders, r.order_value)
           for r in customer_place_history(orders, buyers, items).orderBy("period_no").collect()]
    assert got == [(1, 7, 1, 3, False, 2, 5.3), (2, None, 3, 4, False, 1, 0.0), (3, 7, 4, 5, False, 1, 0.0), (4, 8, 5, None, True, 1, 0.0)]


def test_nearest_sellers_across_the_date_line_and_far_away(spark):
    places = [("00001", 0.0, 179.9), ("00002", 0.0, -179.9), ("00003", 0.0, 170.0), ("00004", 89.9, 10.0), ("00005", 89.9, -170.0)]
    geo = spark.createDataFrame(places, "zip_code_prefix string, latitude double, longitude double")
    buyers = spark.createDataFrame([(1,), (1,), (4,), (9,)], "customer_zip_code_prefix long")
    sellers = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 5), ("e", 1), ("f", 9)], "seller_id string, seller_zip_code_prefix long")
    got = {(r.zip_code_prefix, r.seller_rank): (r.seller_id, round(r.distance_km)) for r in nearest_sellers(buyers, sellers, geo, k=4).collect()}
    assert [got[1, i] for i in range(1, 5)] == [("e", 0), ("a", 22), ("b", 22), ("c", 1101)]
    assert got[4, 1] == ("d", 22) and len(got) == 8
    few = nearest_sellers(buyers, sellers.filter("seller_id = 'd'"), geo).collect()
    assert sorted((r.zip_code_prefix, r.seller_rank) for r in few) == [(1, 1), (4, 1)]
