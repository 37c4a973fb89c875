"""Hand-made boundary cases, one small table per case.

Ids, names and amounts below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporion.operators import behavior as B
from emporion.operators import customers as C
from emporion.operators import intermediate as I
from emporion.operators import marketing as MK
from emporion.operators import marts as M
from emporion.operators import revenue as R
from emporion.operators import staging as S
from emporion.plans.warehouse import Warehouse
from emporion.sources.schemas import RAW_SCHEMAS


def table(spark, name, rows):
    """Rows as dicts; missing columns are NULL."""
    fields = RAW_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], RAW_SCHEMAS[name])


def order(oid, cust, status="delivered", bought="2017-01-10 10:00:00", delivered="2017-01-15 10:00:00",
          estimated="2017-01-20 00:00:00"):
    return dict(order_id=oid, customer_id=cust, order_status=status, order_purchase_timestamp=bought,
                order_delivered_customer_date=delivered, order_estimated_delivery_date=estimated)


def item(oid, n, price, freight=0.0, product="p1", seller="s1"):
    return dict(order_id=oid, order_item_id=n, product_id=product, seller_id=seller,
                shipping_limit_date="2017-01-11 00:00:00", price=price, freight_value=freight)


def buyer(cust, person, state="SP", city="x", zip_=1000):
    return dict(customer_id=cust, customer_unique_id=person, customer_state=state, customer_city=city,
                customer_zip_code_prefix=zip_)


class FakeRaw:
    """Raw tables given as DataFrames; absent tables are empty."""

    def __init__(self, spark, **tables):
        self.spark = spark
        self.tables = tables

    def __getattr__(self, name):
        if name in ("spark", "tables"):
            raise AttributeError(name)
        if name in self.tables:
            return self.tables[name]
        return self.spark.createDataFrame([], RAW_SCHEMAS[name])


def warehouse(spark, **tables):
    return Warehouse(spark, "unused", raw=FakeRaw(spark, **{k: table(spark, k, v) for k, v in tables.items()}))


def test_stg_orders_dates_not_times(spark):
    rows = [
        order("a", "c1", delivered="2017-01-20 23:59:00", estimated="2017-01-20 00:00:00"),
        order("b", "c2", status="shipped", delivered=None),
        order("c", "c3", status=None),
        order("d", "c4", status="canceled"),
    ]
    out = {r["order_id"]: r for r in S.stg_orders(table(spark, "shop_orders", rows)).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"]["delivery_delay_days"] == 0 and out["a"]["is_late_delivery"] is False
    assert out["b"]["delivery_delay_days"] is None and out["b"]["is_late_delivery"] is False


def test_stg_events_epoch_and_label(spark):
    ev = table(spark, "web_events", [dict(timestamp=1433221332117, visitorid=1, event=" View ", itemid=5)])
    row = S.stg_events(ev).collect()[0]
    assert row["event_type"] == "view"
    assert row["event_datetime"] == dt.datetime(2015, 6, 2, 5, 2, 12, 117000)
    assert row["event_date"] == dt.date(2015, 6, 2)


def test_stg_customers_zip_city_state(spark):
    b = table(spark, "buyers", [buyer("c1", "p1", state=" sp ", city=" São Paulo ", zip_=1037)])
    row = S.stg_customers(b).collect()[0]
    assert (row["customer_zip_code_prefix"], row["customer_city"], row["customer_state"]) == ("01037", "são paulo", "SP")
    assert S.stg_customers(b, fold_accents=True).collect()[0]["customer_city"] == "sao paulo"


def test_stg_products_fallbacks(spark):
    p = table(spark, "products", [dict(product_id="p1", product_category_name="sem_traducao"),
                                  dict(product_id="p2", product_category_name=None),
                                  dict(product_id="p3", product_category_name="casa")])
    t = table(spark, "category_translation", [dict(product_category_name="casa", product_category_name_english="home")])
    out = {r["product_id"]: (r["product_category_name_pt"], r["product_category_name_en"]) for r in S.stg_products(p, t).collect()}
    assert out == {"p1": ("sem_traducao", "uncategorized"), "p2": ("uncategorized", "uncategorized"), "p3": ("casa", "home")}


def test_cpa_without_conversions(spark):
    c = table(spark, "campaigns", [dict(campaign_month="2017-01-01", channel="Email", spend=50.0, impressions=1000,
                                        clicks=10, conversions=0, revenue_attributed=100.0)])
    m = S.campaign_metrics(c)
    assert m.collect()[0]["cpa"] == 50.0
    assert MK.channel_performance(m).collect()[0]["blended_cpa"] is None


def test_payment_summary(spark):
    p = table(spark, "order_payments", [
        dict(order_id="o1", payment_sequential=1, payment_type="voucher", payment_installments=1, payment_value=5.0),
        dict(order_id="o1", payment_sequential=2, payment_type="voucher", payment_installments=1, payment_value=5.0),
        dict(order_id="o1", payment_sequential=3, payment_type="credit_card", payment_installments=4, payment_value=90.0),
    ])
    row = I.int_order_payments(S.stg_order_payments(p)).collect()[0]
    assert (row["total_payment_value"], row["payment_method_count"], row["primary_payment_type"], row["is_split_payment"]) == (100.0, 3, "voucher", True)


def test_order_totals_not_doubled(spark):
    wh = warehouse(
        spark,
        shop_orders=[order("o1", "c1"), order("o2", "c2")],
        buyers=[buyer("c1", "p1"), buyer("c2", "p2")],
        order_items=[item("o1", 1, 10.0, 1.0, seller="s9"), item("o1", 2, 20.0, 2.0, seller="s1")],
        order_payments=[dict(order_id="o1", payment_sequential=1, payment_type="boleto", payment_installments=1, payment_value=16.5),
                        dict(order_id="o1", payment_sequential=2, payment_type="boleto", payment_installments=1, payment_value=16.5)],
        order_reviews=[dict(review_id="r1", order_id="o1", review_score=3), dict(review_id="r2", order_id="o1", review_score=4)],
    )
    out = {r["order_id"]: r for r in wh.fact_orders.collect()}
    assert out["o1"]["total_order_value"] == 33.0 and out["o1"]["item_count"] == 2
    assert out["o1"]["seller_id"] == "s9"
    assert out["o1"]["review_score"] == 3.5 and out["o1"]["review_sentiment"] == "negative"
    assert out["o2"]["total_order_value"] == 0.0 and out["o2"]["item_count"] == 0
    assert out["o2"]["primary_payment_type"] is None and out["o2"]["review_sentiment"] == "negative"
    enriched = {r["order_id"]: r for r in wh.int_orders_enriched.collect()}
    assert enriched["o1"]["total_payment_value"] == 33.0


def test_lifespan_counts_calendar_days(spark):
    wh = warehouse(
        spark,
        shop_orders=[order("o1", "c1", bought="2017-03-01 23:59:00"), order("o2", "c2", bought="2017-03-02 00:01:00")],
        buyers=[buyer("c1", "p1", city="old"), buyer("c2", "p1", city="new")],
    )
    row = wh.int_customer_orders.collect()[0]
    assert row["customer_lifespan_days"] == 1 and row["total_orders"] == 2 and row["customer_city"] == "new"


def test_value_tiers(spark):
    rows, items, buyers = [], [], []
    for i, value in enumerate([299.99, 300.0, 1000.0]):
        rows.append(order(f"o{i}", f"c{i}"))
        items.append(item(f"o{i}", 1, value))
        buyers.append(buyer(f"c{i}", f"p{i}"))
    wh = warehouse(spark, shop_orders=rows, order_items=items, buyers=buyers)
    seg = {r["customer_key"]: r["customer_segment"] for r in wh.dim_customer.collect()}
    assert seg == {"p0": "low_value", "p1": "mid_value", "p2": "high_value"}


def test_day_without_views_has_null_rates(spark):
    ev = table(spark, "web_events", [dict(timestamp=1433221332117, visitorid=1, event="addtocart", itemid=1)])
    row = M.fact_events(I.int_funnel_events(S.stg_events(ev))).collect()[0]
    assert row["view_to_cart_rate"] is None and row["overall_conversion_rate"] is None
    assert row["cart_to_purchase_rate"] == 0.0


def test_equal_frequencies_split_by_key(spark):
    rows, items, buyers = [], [], []
    for i in range(7):
        rows.append(order(f"o{i}", f"c{i}"))
        items.append(item(f"o{i}", 1, 10.0 + i))
        buyers.append(buyer(f"c{i}", f"person{i}"))
    raw = FakeRaw(spark, shop_orders=table(spark, "shop_orders", rows), order_items=table(spark, "order_items", items),
                  buyers=table(spark, "buyers", buyers))
    rfm = M.fact_rfm(raw.shop_orders, raw.order_items, raw.buyers)
    f = [r["f_score"] for r in rfm.orderBy("customer_unique_id").collect()]
    assert f == [1, 1, 2, 2, 3, 4, 5]


def test_month_gaps_compare_previous_present_month(spark):
    wh = warehouse(
        spark,
        shop_orders=[order("o1", "c1", bought="2017-01-10 10:00:00"), order("o2", "c2", bought="2017-03-10 10:00:00")],
        order_items=[item("o1", 1, 100.0), item("o2", 1, 150.0)],
        buyers=[buyer("c1", "p1"), buyer("c2", "p1")],
    )
    k = {r["time_period"]: r for r in R.kpi_summary(wh.orders_reviewed).collect()}
    assert k["2017-03"]["prev_month_revenue"] == 100.0 and k["2017-03"]["revenue_growth_pct"] == 50.0
    assert k["Overall"]["prev_month_revenue"] is None
    matrix = C.cohort_matrix(C.cohort_retention(wh.orders_valued)).collect()[0]
    assert matrix["Month 0"] == 100.0 and matrix["Month 1"] is None and matrix["Month 2"] == 100.0


def test_item_weighted_against_order_weighted_lateness(spark):
    wh = warehouse(
        spark,
        shop_orders=[order("late", "c1", delivered="2017-01-25 10:00:00"), order("ontime", "c2")],
        order_items=[item("late", 1, 10.0), item("late", 2, 10.0), item("late", 3, 10.0), item("ontime", 1, 10.0)],
        buyers=[buyer("c1", "p1"), buyer("c2", "p2")],
        products=[dict(product_id="p1", product_category_name="casa", product_weight_g=100)],
        category_translation=[dict(product_category_name="casa", product_category_name_english="home")],
    )
    lines = R.category_items(wh.orders_reviewed, wh.stg_order_items, wh.stg_products)
    assert R.category_revenue(lines).collect()[0]["late_delivery_pct"] == 75.0
    risk = R.category_delivery_risk(wh.stg_orders, wh.stg_order_items, wh.stg_products, min_orders=1).collect()[0]
    assert risk["late_delivery_rate_pct"] == 50.0 and risk["delivery_risk_tier"] == "Critical"


@pytest.mark.parametrize("late,total,tier", [(1, 10, "Normal"), (2, 10, "Elevated"), (201, 1000, "Critical")])
def test_risk_tiers(spark, late, total, tier):
    rows, items = [], []
    for i in range(total):
        rows.append(order(f"o{i}", f"c{i}", delivered="2017-01-25 10:00:00" if i < late else "2017-01-15 10:00:00"))
        items.append(item(f"o{i}", 1, 5.0))
    wh = warehouse(
        spark, shop_orders=rows, order_items=items,
        products=[dict(product_id="p1", product_category_name="casa")],
        category_translation=[dict(product_category_name="casa", product_category_name_english="home")],
    )
    row = R.category_delivery_risk(wh.stg_orders, wh.stg_order_items, wh.stg_products, min_orders=1).collect()[0]
    assert row["delivery_risk_tier"] == tier


def _ab_events(spark, a_conv, b_conv, n=100):
    rows = []
    for i in range(n):
        for vid, conv in ((2 * i, i < a_conv), (2 * i + 1, i < b_conv)):
            rows.append(dict(timestamp=1433221332117, visitorid=vid, event="view", itemid=1))
            if conv:
                rows.append(dict(timestamp=1433221332117, visitorid=vid, event="transaction", itemid=1))
    return S.stg_events(table(spark, "web_events", rows))


def test_ab_ztest_significant(spark):
    row = B.ab_ztest(_ab_events(spark, 60, 40)).collect()[0]
    assert row["z_score"] == 2.828 and row["winning_group"] == "Group A converts better"
    assert row["significance_conclusion"] == "Statistically significant at 99% confidence"


def test_ab_ztest_no_conversions(spark):
    row = B.ab_ztest(_ab_events(spark, 0, 0)).collect()[0]
    assert row["z_score"] is None and row["winning_group"] == "No difference"
    assert row["significance_conclusion"].startswith("Not statistically significant")


def test_histogram_edges(spark):
    def dist(values):
        rows = [order(f"o{i}", f"c{i}") for i in range(len(values))]
        items = [item(f"o{i}", 1, v) for i, v in enumerate(values)]
        wh = warehouse(spark, shop_orders=rows, order_items=items)
        return R.order_value_distribution(wh.orders_valued).orderBy("bin").collect()

    bins = dist([10.0, 20.0, 30.0, 999.0, 1000.0])
    assert len(bins) == 50 and sum(b["order_count"] for b in bins) == 4
    assert bins[-1]["order_count"] == 1 and bins[-1]["bin_end"] == 999.0
    assert bins[0]["median_order_value"] == 25.0
    same = dist([7.0, 7.0, 7.0])
    assert [b["order_count"] for b in same if b["order_count"]] == [3] and same[0]["order_count"] == 3
    assert dist([]) == []


def test_campaign_extremes_overlap(spark):
    rows = [dict(campaign_month=f"2017-0{i}-01", channel="Email", spend=100.0, impressions=10, clicks=1,
                 conversions=1, revenue_attributed=100.0 * i) for i in range(1, 4)]
    out = MK.campaign_extremes(S.campaign_metrics(table(spark, "campaigns", rows)), k=5).collect()
    best = [r["roas"] for r in out if r["extreme"] == "best"]
    worst = [r["roas"] for r in out if r["extreme"] == "worst"]
    assert best == [3.0, 2.0, 1.0] and sorted(worst) == [1.0, 2.0, 3.0]
    assert {(r["extreme"], r["position"], r["roas"]) for r in out if r["extreme"] == "worst"} == {
        ("worst", 1, 1.0), ("worst", 2, 2.0), ("worst", 3, 3.0)}


def test_rounding_is_half_away_from_zero(spark):
    from emporion.functions.columns import r

    df = spark.createDataFrame([(2064.37 / 14, 1.005, -0.125)], "a double, b double, c double")
    row = df.select(r("a", 2).alias("a"), r("b", 2).alias("b"), r("c", 2).alias("c")).collect()[0]
    assert (row["a"], row["b"], row["c"]) == (147.46, 1.01, -0.13)
    assert df.select(r(F.lit(3.4149996), 2)).collect()[0][0] == 3.41


def test_row_rules_against_brute_force(spark, sf001):
    from emporion.operators import quality as Q
    from emporion.sources.tables import read_table

    events = read_table(spark, sf001, "web_events")
    orders = read_table(spark, sf001, "shop_orders")
    today = "2017-06-30"
    got = {r["rule_name"]: (r["observed"], r["passed"]) for r in Q.check_row_rule(events, orders, today).collect()}
    per_day = {}
    for r in events.collect():
        day = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["timestamp"])
        label = r["event"].strip().lower()
        v, t = per_day.get(day.date(), (0, 0))
        per_day[day.date()] = (v + (label == "view"), t + (label == "transaction"))
    days = sum(1 for v, t in per_day.values() if t > v)
    future = sum(
        1 for r in orders.collect()
        if r["order_status"] not in (None, "canceled", "unavailable")
        and r["order_purchase_timestamp"][:10] > today
    )
    assert got == {"transactions_exceed_views": (days, days == 0), "future_order_date": (future, future == 0)}
    assert future > 0
