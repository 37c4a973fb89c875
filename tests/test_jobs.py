"""End-to-end jobs: publishing layers, exporting marts, reconciliation and
the whole build, each run twice to show reruns replace rather than add."""

from __future__ import annotations

from compare import diff_rows
from emporion.plans import jobs as J
from emporion.plans.warehouse import Warehouse
from emporion.sources.store import StoreRawTables, TableStore


def test_publish_layers_listing_and_rerun(spark, sf001):
    first = sorted(tuple(r) for r in J.publish_warehouse_layers(spark, sf001).collect())
    second = sorted(tuple(r) for r in J.publish_warehouse_layers(spark, sf001).collect())
    assert first == second and len(first) == 22
    kinds = {(layer, kind) for layer, _, kind in first}
    assert kinds == {("staging", "view"), ("intermediate", "view"), ("marts", "table")}
    assert {r.name for r in spark.catalog.listDatabases()} >= {"staging", "intermediate", "marts"}
    assert spark.table("marts.fact_orders").count() == Warehouse(spark, sf001).fact_orders.count()
    assert spark.table("staging.stg_orders").count() == Warehouse(spark, sf001).stg_orders.count()


def test_export_reads_back_equal(spark, sf001):
    report = {r["mart_name"]: r["row_count"] for r in J.export_marts(spark, sf001).collect()}
    again = {r["mart_name"]: r["row_count"] for r in J.export_marts(spark, sf001).collect()}
    assert report == again and len(report) == 8
    store = TableStore(spark)
    wh = Warehouse(spark, sf001)
    for name in ("fact_orders", "dim_product", "fact_events"):
        back = spark.read.parquet(store.table_dir("export", name))
        mart = getattr(wh, name)
        assert back.count() == report[name]
        assert back.exceptAll(mart).count() == 0 and mart.exceptAll(back).count() == 0


def test_reconciliation_ok_and_mismatch(spark, sf001):
    ok = J.raw_load_reconciliation(spark, sf001).collect()
    assert ok and all(r["status"] == "OK" and r["all_match"] for r in ok)
    off = J.raw_load_reconciliation(spark, sf001, expected={"shop_orders": 1, "no_such_table": 5})
    rows = {r["table_name"]: r for r in off.collect()}
    assert rows["shop_orders"]["status"] == "MISMATCH" and rows["no_such_table"]["actual_rows"] is None
    assert not rows["shop_orders"]["all_match"]


def test_build_warehouse(spark, sf001):
    out = J.build_warehouse(spark, sf001, today="2030-01-01").collect()
    steps = {r["step"] for r in out}
    assert steps == {"load", "test", "export"}
    assert len([r for r in out if r["step"] == "load"]) == 11
    assert len([r for r in out if r["step"] == "export"]) == 8
    tests = {r["name"]: r["passed"] for r in out if r["step"] == "test"}
    assert tests["fact_orders.unique.order_id"] is True
    assert tests["fact_rfm.accepted_values.segment"] is True
    store = TableStore(spark)
    assert Warehouse(spark, sf001, raw=StoreRawTables(store)).fact_orders.count() == \
        Warehouse(spark, sf001).fact_orders.count()


def test_views_hold_the_rows_of_their_queries(spark, sf001):
    J.publish_warehouse_layers(spark, sf001)
    wh = Warehouse(spark, sf001)
    for layer, relations in (("staging", wh.staged()), ("intermediate", wh.intermediate()), ("marts", wh.marts())):
        for name, df in relations.items():
            view = spark.table(f"{layer}.{name}")
            assert view.dtypes == df.dtypes
            assert not diff_rows([tuple(r) for r in view.collect()], [tuple(r) for r in df.collect()]), name


def test_partitioned_export_prunes_by_year(spark, sf001, tmp_path):
    import contextlib
    import io

    out = TableStore(spark, str(tmp_path / "export"))
    report = {r["mart_name"]: r["row_count"] for r in
              J.export_marts_to(Warehouse(spark, sf001), out, partition_by=J.YEAR_PARTITIONS).collect()}
    back = spark.read.parquet(out.table_dir("export", "fact_orders"))
    assert back.count() == report["fact_orders"] and back.columns[-1] == "order_year"
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        back.filter("order_year = 2017").explain("formatted")
    assert "PartitionFilters: [isnotnull(order_year" in buf.getvalue()
