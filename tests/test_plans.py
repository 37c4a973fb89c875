"""Plan properties and data invariants: no Python UDFs or cartesian products,
filters and column pruning reach the scans, quantiles never sort in one task,
and results do not depend on the partition count."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from emporion.plans import queries as Q


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "kpi_summary", "fact_orders", "dim_customer", "category_revenue", "fact_events", "ab_ztest",
    "cohort_retention", "category_delivery_risk", "fact_rfm", "rfm_customers", "raw_profile",
])
def test_no_python_or_cartesian_operators(spark, sf001, name):
    text = plan(getattr(Q, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(Q.kpi_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_status), Not(In(order_status, [canceled,unavailable])), EqualTo(order_status,delivered)" in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("order_approved_at" in line or "review_comment_message" in line for line in schemas)


def test_visits_move_with_one_time_only(spark, sf001):
    """Times hardly compress, so each one more that a shuffle by visitor carries makes it much larger."""
    text = plan(Q.visitor_sessions(spark, sf001))
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(visitor_id#\d+L, \d+\)", text)
    assert moved
    for columns in moved:
        assert "first#" in columns and "last#" not in columns and "slot#" not in columns


def test_rfm_scores_need_no_window(spark, sf001):
    spark.conf.set("emporion.rank.rowsPerBracket", "100")
    try:
        text = plan(Q.fact_rfm(spark, sf001))
    finally:
        spark.conf.unset("emporion.rank.rowsPerBracket")
    assert "Window" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_same_result_for_any_partition_count(spark, sf001):
    results = []
    for parts, per_bucket in (("3", "1000000"), ("11", "50")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("emporion.rank.rowsPerBracket", per_bucket)
        results.append([tuple(r) for r in Q.fact_rfm(spark, sf001).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("emporion.rank.rowsPerBracket")
    assert not diff_rows(results[0], results[1])


def test_one_fact_row_per_staged_order_and_totals_match_items(spark, sf001):
    facts = Q.fact_orders(spark, sf001)
    staged = Q.stg_orders(spark, sf001)
    assert facts.count() == staged.count() == facts.select("order_id").distinct().count()
    items = Q.stg_order_items(spark, sf001).join(staged.select("order_id"), "order_id")
    a = facts.agg(F.sum(F.col("total_order_value").cast("decimal(18,2)"))).collect()[0][0]
    b = items.agg(F.sum(F.col("item_total_value").cast("decimal(18,2)"))).collect()[0][0]
    assert a == b


def test_cohort_month_zero_is_full(spark, sf001):
    zero = Q.cohort_retention(spark, sf001).filter("months_since_first = 0")
    assert zero.filter("retention_pct <> 100 OR active_customers <> cohort_size").count() == 0


def test_quintile_sizes_differ_by_at_most_one(spark, sf001):
    rfm = Q.fact_rfm(spark, sf001)
    for score in ("r_score", "f_score", "m_score"):
        sizes = [r["count"] for r in rfm.groupBy(score).count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_library_source_avoids_slow_or_fragile_calls():
    from pathlib import Path

    import emporion

    root = Path(emporion.__file__).parent
    banned = ("localCheckpoint", "F.udf(", "@udf", "pandas_udf", ".rdd.", "spark.ui.enabled\", \"true")
    for path in root.rglob("*.py"):
        text = path.read_text()
        for word in banned:
            assert word not in text, f"{path.name} uses {word}"
