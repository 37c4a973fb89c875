"""End-to-end jobs: load, publish, test and export the warehouse.

Each job takes a Spark session and the folder of source tables.  Output goes
to the session's :class:`emporion.sources.store.TableStore` (root from
``emporion.warehouse.dir`` or ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.operators import forecast as FC
from emporion.operators import quality as Q
from emporion.operators.intermediate import INTERMEDIATE
from emporion.operators.staging import STAGED
from emporion.plans.warehouse import Warehouse
from emporion.sources import loaders as L
from emporion.sources.schemas import ORDER_TABLES, RAW_TABLES
from emporion.sources.store import VERSION_PREFIX, StoreRawTables, TableStore, new_version, run_concurrently
from emporion.sources.tables import RawTables, read_table

log = logging.getLogger(__name__)

LAYERS = ("staging", "intermediate", "marts")
MART_NAMES = (
    "fact_orders", "fact_order_item", "fact_rfm", "fact_events", "fact_marketing",
    "dim_customer", "dim_product", "dim_date",
)


def load_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine order-domain sources into raw tables; rows per table."""
    return L.load_order_tables(spark, data_dir, TableStore(spark))


def load_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clickstream into the raw events table and return it."""
    return L.load_clickstream(spark, data_dir, TableStore(spark))


def load_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the campaign rows through a header CSV into the raw marketing table."""
    return L.load_campaigns(spark, read_table(spark, data_dir, "campaigns"), TableStore(spark))


def load_raw_tables(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Copy every raw source unchanged into the store (the warehouse's raw layer)."""
    return L.load_order_tables(spark, data_dir, store, tables=RAW_TABLES)


def publish_layers(wh: Warehouse, store: TableStore) -> DataFrame:
    """Publish staged and intermediate relations as views, and marts as tables,
    each in the namespace of its layer; return what the catalog then holds.

    Staged views read the tables of the ``raw`` namespace.  The joined order
    table is written once; order-level views and marts read it.
    """
    spark = wh.spark
    for ns in LAYERS:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    names = {t: f"raw.{t}" for t in RAW_TABLES} | {t: f"staging.{t}" for t in STAGED}
    names["orders"] = f"parquet.`{wh.store_orders(store)}`"
    for layer, relations in (("staging", STAGED), ("intermediate", INTERMEDIATE)):
        for name, select in relations.items():
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {select.format_map(names)}")
    marts = wh.marts()
    written = run_concurrently(spark, [lambda n=n, d=d: store.write(d, "marts", n) for n, d in marts.items()])
    for name, (path, rows) in zip(marts, written):
        store.register("marts", name, path)
        log.info("published marts.%s (%d rows) at %s", name, rows, path)
    published = {*STAGED, *INTERMEDIATE, *marts}
    present = [
        (layer, t.name, "view" if t.tableType == "VIEW" else "table")
        for layer in LAYERS for t in spark.catalog.listTables(layer) if t.name in published and not t.isTemporary
    ]
    return spark.createDataFrame(present, "layer string, relation string, kind string")


def publish_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables and publish the staging, intermediate and mart layers; return the listing."""
    store = TableStore(spark)
    load_raw_tables(spark, data_dir, store)
    return publish_layers(Warehouse(spark, data_dir, raw=StoreRawTables(store)), store)


# Partition columns offered for exported marts: readers filtering on the
# year then skip whole folders.
YEAR_PARTITIONS = {"fact_orders": ["order_year"], "dim_date": ["year"]}


def export_marts_to(wh: Warehouse, out: TableStore,
                    partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Write each of the eight marts to its own Parquet folder ``export/<mart>``, which
    replaces its content, and report the rows written, counted during the write.

    ``partition_by`` (for example :data:`YEAR_PARTITIONS`) lays chosen marts
    out in one sub-folder per value, so filters on those columns prune
    folders; a partition column then reads back as the last column.
    """
    wh.store_orders(out)
    marts = wh.marts()
    tasks = [lambda n=n, d=d: out.export(d, n, partition_by=(partition_by or {}).get(n))
             for n, d in marts.items()]
    report = list(zip(marts, run_concurrently(wh.spark, tasks)))
    return wh.spark.createDataFrame(report, "mart_name string, row_count bigint")


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight marts to Parquet folders and report rows per mart."""
    return export_marts_to(Warehouse(spark, data_dir), TableStore(spark))


def warehouse_quality_suite(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    """Every data test over the staged relations and marts, one row per check."""
    wh = Warehouse(spark, data_dir)
    wh.store_orders(TableStore(spark))
    return Q.warehouse_quality_suite(wh.staged() | wh.marts(), today)


def raw_load_reconciliation(spark: SparkSession, data_dir: str, expected: dict | None = None) -> DataFrame:
    """Load the raw tables, then compare each stored table's rows with the
    expected count (by default, the source's own row count)."""
    store = TableStore(spark)
    load_raw_tables(spark, data_dir, store)
    if expected is None:
        src = RawTables(spark, data_dir)
        counts = None
        for name in RAW_TABLES:
            c = getattr(src, name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
            counts = c if counts is None else counts.unionByName(c)
        expected = {row["t"]: row["n"] for row in counts.collect()}
    stored = {n: (store.read("raw", n) if store.has("raw", n) else None) for n in expected}
    return Q.raw_load_reconciliation(spark, stored, expected)


def quarantine_rows(raw, store: TableStore) -> DataFrame:
    """Set apart the raw rows that break a rule or depend on such a row.

    Every table is written once to the layer ``checked``, whole, with its failed
    rules and divided by ``verdict`` (accepted or quarantined): a reader of either
    part skips the other's files, and a rerun replaces both at once. A table is judged after those that it
    links to. Returns the rows per table and combination of failed rules.
    """
    done: dict[str, DataFrame] = {}

    def check(name: str) -> DataFrame:
        rows = getattr(raw, name)
        good = {t: checked.filter("verdict = 'accepted'") for t, checked in done.items()}
        marked = Q.mark_failed_rules(name, rows, good).withColumn("verdict", F.when(F.col("failed_rules") == "", "accepted").otherwise("quarantined"))
        path, _ = store.write(marked, "checked", name, partition_by=["verdict"])
        return store.spark.read.schema(marked.schema).parquet(path)

    while ready := [t for t in RAW_TABLES if t not in done and all(p in done for child, _, p, _ in Q.RAW_LINKS if child == t)]:
        done |= dict(zip(ready, run_concurrently(store.spark, [lambda t=t: check(t) for t in ready])))
    counts = [rows.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "failed_rules", "row_count") for name, rows in done.items()]
    return reduce(DataFrame.unionByName, counts)


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every raw row, store good and bad ones apart, and report what was kept and why."""
    return quarantine_rows(RawTables(spark, data_dir), TableStore(spark))


def late_delivery_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2018-06-01 00:00:00") -> DataFrame:
    """Which orders bought from ``cutoff`` on will arrive late, learned from those delivered before it.

    The model is stored under ``models/late_delivery`` and scores the new orders
    from there.  The forecast and its quality, on orders whose outcome is known by
    now, are stored as ``forecasts.late_delivery`` and ``reports.late_delivery``.
    """
    wh, store = Warehouse(spark, data_dir), TableStore(spark)
    path, _ = store.write(FC.orders_at_purchase(
        wh.raw.shop_orders, wh.stg_order_items, wh.raw.products, wh.stg_customers, wh.stg_sellers, wh.stg_geolocation), "forecasts", "orders_at_purchase")
    traits = spark.read.parquet(path)
    model = f"{store.table_dir('models', 'late_delivery')}/{VERSION_PREFIX}{new_version()}"
    FC.learn_lateness(traits, cutoff).save(model)
    path, _ = store.write(FC.forecast_lateness(traits, PipelineModel.load(model), cutoff), "forecasts", "late_delivery")
    forecast = spark.read.parquet(path)
    store.write(FC.forecast_quality(forecast).withColumn("model", F.lit(model)), "reports", "late_delivery")
    return forecast


def build_warehouse(spark: SparkSession, data_dir: str, today=None) -> DataFrame:
    """The whole build: load raw tables, publish the layers, run the quality
    suite and export the marts.  One row per step and object with its row
    count or check verdict.

    Marts are computed once, when published; the tests and the export read
    the published tables back instead of recomputing them.
    """
    store = TableStore(spark)
    loaded = load_raw_tables(spark, data_dir, store)
    wh = Warehouse(spark, data_dir, raw=StoreRawTables(store))
    publish_layers(wh, store)
    published = {name: store.read("marts", name) for name in MART_NAMES}
    suite = Q.warehouse_quality_suite(wh.staged() | published, today)
    checks = store.write(suite, "reports", "quality")[0]
    rows = run_concurrently(spark, [lambda n=n, d=d: store.export(d, n) for n, d in published.items()])
    exported = spark.createDataFrame(list(zip(published, rows)), "mart_name string, row_count bigint")
    q = spark.read.parquet(checks).select(
        F.lit("test").alias("step"),
        F.concat_ws(".", "table_name", "check_name", "column_name").alias("name"),
        F.col("observed").alias("rows"),
        "passed",
    )
    # A source that was skipped shows as a failed load: the build used its previous copy.
    counts = {r["table_name"]: r["row_count"] for r in loaded.collect()}
    ld = spark.createDataFrame(
        [("load", t, counts.get(t), t in counts) for t in RAW_TABLES], "step string, name string, rows bigint, passed boolean")
    ex = exported.select(F.lit("export").alias("step"), F.col("mart_name").alias("name"),
                         F.col("row_count").alias("rows"), F.lit(None).cast("boolean").alias("passed"))
    return ld.unionByName(q).unionByName(ex)


__all__ = [
    "ORDER_TABLES", "build_warehouse", "export_marts", "late_delivery_forecast", "load_campaigns", "load_clickstream",
    "load_order_tables", "publish_warehouse_layers", "quarantine_raw_rows", "raw_load_reconciliation", "warehouse_quality_suite",
]
