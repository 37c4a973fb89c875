"""Refreshed marts equal a full rebuild, and the report lists every changed row."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import diff_rows, same_value
from emporion.plans.refresh import REFRESHED, refresh_marts, store_marts
from emporion.plans.warehouse import Warehouse
from emporion.sources.store import TableStore
from emporion.sources.tables import GivenTables


def test_refresh_equals_rebuild(spark, sf001, tmp_path):
    after = Warehouse(spark, sf001)
    raw = after.raw.all()
    # An earlier state made up from the tables: fewer orders, other states, buyers and categories, one order since gone.
    orders = raw["shop_orders"].filter("order_purchase_timestamp < '2018-06-01'")
    gone = orders.filter("order_status = 'delivered'").orderBy("order_id").limit(1).withColumn("order_id", F.lit("gone"))
    before = Warehouse(spark, sf001, GivenTables(raw | {
        "shop_orders": orders.withColumn("order_status", F.expr("IF(order_id < '2', 'shipped', order_status)")).unionByName(gone),
        "buyers": raw["buyers"].withColumn("customer_state", F.expr("IF(customer_id < '1', 'XX', customer_state)")),
        "products": raw["products"].withColumn("product_photos_qty", F.expr("IF(product_id < '1', 99, product_photos_qty)")),
    }))
    store = TableStore(spark, str(tmp_path))
    old = {n: {r[k]: r for r in getattr(before, n).collect()} for n, k in REFRESHED.items()}
    new = {n: {r[k]: r for r in getattr(after, n).collect()} for n, k in REFRESHED.items()}
    want = {
        (n, k, "inserted" if k not in old[n] else "deleted" if k not in new[n] else "updated")
        for n in REFRESHED for k in old[n].keys() | new[n].keys()
        if k not in old[n] or k not in new[n] or not all(map(same_value, old[n][k], new[n][k]))}
    assert {c for _, _, c in want} == {"inserted", "updated", "deleted"}
    store_marts(before, store)
    got = [tuple(r) for r in refresh_marts(before, after, store).collect()]
    assert len(got) == len(want) and set(got) == want
    for name in REFRESHED:
        assert not diff_rows([tuple(r) for r in store.read("refreshed", name).collect()], [tuple(r) for r in new[name].values()])
    assert refresh_marts(after, after, store).count() == 0
