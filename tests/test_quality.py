"""Quality checks fail where the dirty tables break a rule and pass where
they do not."""

from __future__ import annotations

from emporion.operators.quality import profile_columns
from emporion.plans import jobs as J
from emporion.plans import queries as Q
from test_plans import plan


def _verdicts(df):
    return {(r["table_name"], r["column_name"]): (r["observed"], r["passed"]) for r in df.collect()}


def test_checks_fail_on_dirty_rows(spark, odd):
    nn = _verdicts(Q.check_not_null(spark, odd))
    assert nn[("shop_orders", "order_status")][1] is False and nn[("shop_orders", "order_id")] == (0, True)
    assert nn[("buyers", "customer_unique_id")][1] is False
    uq = _verdicts(Q.check_unique(spark, odd))
    assert uq[("order_reviews", "review_id")][1] is False and uq[("shop_orders", "order_id")] == (0, True)
    av = _verdicts(Q.check_accepted_values(spark, odd))
    assert av[("web_events", "event")][1] is False and av[("campaigns", "channel")] == (0, True)


def test_row_counts_and_suite(spark, sf001):
    rc = {r["table_name"]: r for r in Q.check_row_count(
        spark, sf001, rules=[("campaigns", None, 110), ("shop_orders", 10**9, None)]).collect()}
    assert rc["campaigns"]["passed"] is True and rc["shop_orders"]["passed"] is False
    suite = J.warehouse_quality_suite(spark, sf001).collect()
    assert len({(r["table_name"], r["check_name"], r["column_name"]) for r in suite}) == len(suite)
    failing = {(r["table_name"], r["check_name"], r["column_name"]) for r in suite if not r["passed"]}
    assert ("fact_orders", "unique", "order_id") not in failing
    assert ("stg_events", "accepted_values", "event_type") in failing


def test_exact_profile_of_odd_values_and_empty_tables(spark):
    rows = [(1, "a", 0.0, [1], True), (1, "a", -0.0, [1], True), (2, "A", float("nan"), [1, 2], None), (None, "", float("nan"), None, None), (2, " ", None, [], None)]
    tables = {
        "odd": spark.createDataFrame(rows, "n long, t string, x double, list array<int>, flag boolean"),
        "empty": spark.createDataFrame([], "t string, n long"),
    }
    assert [tuple(r) for r in profile_columns(tables).collect()] == [
        ("odd", "n", 5, 1, 20.0, 2), ("odd", "t", 5, 0, 0.0, 4), ("odd", "x", 5, 1, 20.0, 2), ("odd", "list", 5, 1, 20.0, 3), ("odd", "flag", 5, 3, 60.0, 1),
        ("empty", "t", 0, 0, 0.0, 0), ("empty", "n", 0, 0, 0.0, 0)]


def test_exact_profile_holds_one_column_in_a_task(spark, sf001):
    schemas = [line for line in plan(Q.raw_profile(spark, sf001)).splitlines() if line.startswith("ReadSchema")]
    assert len(schemas) == Q.raw_profile(spark, sf001).count() and not any("," in line for line in schemas)
