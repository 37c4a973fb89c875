"""Bad raw rows, and rows that depend on them, are set apart. All rows are made up."""

from __future__ import annotations

from emporion.plans.jobs import quarantine_rows
from emporion.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from emporion.sources.store import TableStore
from emporion.sources.tables import GivenTables

BOUGHT = "2018-01-02 03:04:05"
ROWS = {
    "buyers": [{"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP"}, {"customer_id": "c2", "customer_unique_id": "u2"}],
    "products": [{"product_id": "p1"}],
    "sellers": [{"seller_id": "s1"}],
    "shop_orders": [
        {"order_id": "o1", "customer_id": "c1", "order_status": "delivered", "order_purchase_timestamp": BOUGHT},
        {"order_id": "o2", "customer_id": "c2", "order_status": "lost", "order_purchase_timestamp": "2031-01-01 00:00:00"},
        {"order_id": "o3", "customer_id": None, "order_status": "canceled", "order_purchase_timestamp": "soon"}],
    "order_items": [
        {"order_id": "o1", "product_id": "p1", "seller_id": "s1", "price": 1.0, "freight_value": 0.0},
        {"order_id": "o1", "product_id": "p1", "seller_id": "s1", "price": 1.0, "freight_value": 0.0},
        {"order_id": "o2", "product_id": "p1", "seller_id": "S1", "price": -1.0, "freight_value": None}],
    "order_payments": [{"order_id": "o1", "payment_type": "boleto"}, {"order_id": "o1", "payment_type": "shells"}],
    "order_reviews": [{"order_id": "o3", "review_score": 5}],
}
WANT = {
    ("buyers", "", 1), ("buyers", "not_null:customer_state", 1), ("products", "", 1), ("sellers", "", 1), ("shop_orders", "", 1),
    ("shop_orders", "accepted_values:order_status,range:order_purchase_timestamp,relationship:customer_id", 1),
    ("shop_orders", "not_null:customer_id,relationship:customer_id", 1),
    ("order_items", "", 2), ("order_items", "range:price,relationship:order_id,relationship:seller_id", 1),
    ("order_payments", "", 1), ("order_payments", "accepted_values:payment_type", 1), ("order_reviews", "relationship:order_id", 1),
}


def _tables(spark):
    return {t: spark.createDataFrame([tuple(r.get(f.name) for f in RAW_SCHEMAS[t]) for r in ROWS.get(t, [])], RAW_SCHEMAS[t]) for t in RAW_TABLES}


def test_bad_rows_and_their_dependents_are_set_apart(spark, tmp_path):
    store, raw = TableStore(spark, str(tmp_path)), _tables(spark)
    for _ in range(2):
        assert {tuple(r) for r in quarantine_rows(GivenTables(raw), store).collect()} == WANT
    for name in ("order_items", "shop_orders"):
        stored = store.read("checked", name)
        assert sorted(map(str, stored.drop("verdict", "failed_rules").collect())) == sorted(map(str, raw[name].collect()))
        assert stored.filter("(verdict = 'accepted') != (failed_rules = '')").count() == 0
    assert [r.order_id for r in store.read("checked", "shop_orders").filter("verdict = 'accepted'").collect()] == ["o1"]
