"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporion.plans import queries as Q


def test_daily_unique_visitors_error(spark, sf001):
    est = Q.approx_daily_unique_visitors(spark, sf001)
    exact = Q.stg_events(spark, sf001).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("visitor_id").alias("d"))
    rows = est.join(exact, "event_date").collect()
    assert rows and all(r["events"] == r["n"] for r in rows)
    errs = [abs(r["approx_unique_visitors"] - r["d"]) / r["d"] for r in rows]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_column_profile_error(spark, odd):
    est = {(r["table_name"], r["column_name"]): r for r in Q.approx_column_profile(spark, odd).collect()}
    exact = {(r["table_name"], r["column_name"]): r for r in Q.raw_profile(spark, odd).collect()}
    assert est.keys() == exact.keys()
    for key, e in exact.items():
        a = est[key]
        assert (a["row_count"], a["null_count"], a["null_pct"]) == (e["row_count"], e["null_count"], e["null_pct"])
        d = e["distinct_count"]
        assert abs(a["approx_distinct"] - d) <= 0.05 * d, key


def test_order_value_quantiles_rank_error(spark, sf001):
    from emporion.plans.warehouse import Warehouse

    wh = Warehouse(spark, sf001)
    values = sorted(float(r["order_value"]) for r in wh.orders_valued.filter("order_status = 'delivered'").select("order_value").collect())
    n = len(values)
    for r in Q.approx_order_value_quantiles(spark, sf001).collect():
        assert r["orders"] == n
        lo = sum(v < r["value"] for v in values)
        hi = sum(v <= r["value"] for v in values)
        target = r["quantile_level"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
