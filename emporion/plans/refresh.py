"""Brings stored marts up to date after a later load, and reports what changed.

The order and item marts are worked out again only for orders that a changed
raw row touches; their other rows are carried over.  The customer and product
dimensions are built anew, as one order changes a whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.plans.warehouse import Warehouse
from emporion.sources.schemas import RAW_TABLES
from emporion.sources.store import TableStore
from emporion.sources.tables import GivenTables

#: Marts that are kept up to date, and their keys.
REFRESHED = {
    "fact_orders": "order_id", "fact_order_item": "order_item_key",
    "dim_customer": "customer_key", "dim_product": "product_key",
}
ORDER_MARTS = ("fact_orders", "fact_order_item")
BY_ORDER = ("shop_orders", "order_items", "order_payments", "order_reviews")


def store_marts(wh: Warehouse, store: TableStore, layer: str = "refreshed") -> None:
    """Store the marts whole, as the state that later refreshes start from."""
    for name in REFRESHED:
        store.write(getattr(wh, name), layer, name)


def _changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two states of a table, repeats counted."""

    def rows(df: DataFrame, weight: int) -> DataFrame:
        # The hash passes over NULL, so where NULLs stand is hashed too.
        columns = sorted(df.columns)
        content = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
        return df.select(key, content.alias("content"), F.lit(weight).alias("weight"))

    both = rows(before, -1).unionByName(rows(after, 1))
    return both.groupBy(key, "content").agg(F.sum("weight").alias("weight")).filter("weight <> 0").select(key)


def changed_orders(before: Warehouse, after: Warehouse) -> DataFrame:
    """Ids of the orders whose mart rows may differ between two loads."""
    parts = [_changed_keys(getattr(before.raw, t), getattr(after.raw, t), "order_id") for t in BY_ORDER]
    buyers = _changed_keys(before.raw.buyers, after.raw.buyers, "customer_id")
    products = _changed_keys(before.stg_products, after.stg_products, "product_id")
    parts.append(after.raw.shop_orders.join(buyers, "customer_id", "left_semi").select("order_id"))
    parts.append(after.raw.order_items.join(products, "product_id", "left_semi").select("order_id"))
    return reduce(DataFrame.unionByName, parts).filter("order_id IS NOT NULL").distinct()


def _same(name: str, kind: str):
    a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
    if kind != "double":
        return a.eqNullSafe(b)
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def mart_changes(name: str, key: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """mart_name, row_key and change of every row that was inserted, updated or
    deleted.  NULL equals NULL; floats may differ by a billionth."""
    pairs = old.select(F.col(key).alias("row_key"), F.struct("*").alias("old")).join(
        new.select(F.col(key).alias("row_key"), F.struct("*").alias("new")), "row_key", "full")
    same = reduce(lambda x, y: x & y, (_same(c, kind) for c, kind in new.dtypes))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(~same, "updated")
    return pairs.select(F.lit(name).alias("mart_name"), "row_key", change.alias("change")).filter("change IS NOT NULL")


def refresh_marts(before: Warehouse, after: Warehouse, store: TableStore, layer: str = "refreshed") -> DataFrame:
    """Update the marts stored from ``before`` to the state of ``after``; return their changed rows."""
    spark = after.spark
    path, _ = store.write(changed_orders(before, after), layer, "changed_orders")
    changed = spark.read.parquet(path)
    tables = {t: getattr(after.raw, t) for t in RAW_TABLES}
    touched = Warehouse(spark, after.data_dir, GivenTables(
        tables | {t: tables[t].join(changed, "order_id", "left_semi") for t in BY_ORDER}))
    report = []
    for name, key in REFRESHED.items():
        old = store.read(layer, name)
        if name in ORDER_MARTS:
            kept = old.join(changed, "order_id", "left_anti").select(*old.columns)
            path, _ = store.write(kept.unionByName(getattr(touched, name)), layer, name)
            old = old.join(changed, "order_id", "left_semi")
            new = spark.read.schema(old.schema).parquet(path).join(changed, "order_id", "left_semi")
        else:
            path, _ = store.write(getattr(after, name), layer, name)
            new = spark.read.schema(old.schema).parquet(path)
        report.append(mart_changes(name, key, old, new))
    return reduce(DataFrame.unionByName, report)
