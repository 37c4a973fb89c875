"""Loading, streaming and profiles with inputs that are easy to get wrong. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporion.operators.quality import sketch_input, warehouse_quality_suite
from emporion.operators.revenue import category_concentration, order_review_text_profile
from emporion.operators.staging import stg_customers
from emporion.plans.warehouse import Warehouse
from emporion.sources.schemas import RAW_SCHEMAS
from emporion.sources.store import TableStore
from emporion.streaming.clickstream import stream_events_to_raw


def test_stream_reads_a_folder_and_resumes(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    source, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "out"))
    events.limit(1000).repartition(3).write.parquet(f"{source}/web_events.parquet")
    assert stream_events_to_raw(spark, source, store).count() == 1000
    events.limit(200).write.mode("append").parquet(f"{source}/web_events.parquet")
    assert stream_events_to_raw(spark, source, store).count() == 1200


def test_accents_of_all_latin_letters_fold(spark):
    buyers = spark.createDataFrame([("a", "b", 7, " Škođa Őř ẽ São e\u0301 ", "sp")], RAW_SCHEMAS["buyers"])
    row = stg_customers(buyers, fold_accents=True).first()
    assert (row["customer_city"], row["customer_zip_code_prefix"], row["customer_state"]) == ("skoda or e sao e", "00007", "SP")


def test_suite_turns_on_broken_rows(spark, sf001):
    wh = Warehouse(spark, sf001)
    tables = {n: d.limit(40) for n, d in (wh.staged() | wh.marts()).items()}
    marketing = tables["stg_marketing"]
    broken = marketing.limit(1).withColumn("roas", F.lit(None).cast("double")).withColumn("channel", F.lit("Radio"))
    tables["stg_marketing"] = marketing.unionByName(broken)
    orders = tables["fact_orders"]
    tables["fact_orders"] = orders.unionByName(orders.limit(1).withColumn("total_order_value", F.lit(-1.0)))
    # Each table once: reading a limit twice may give other rows.
    for name in ("stg_marketing", "fact_orders"):
        tables[name] = spark.createDataFrame(tables[name].collect(), tables[name].schema)
    suite = warehouse_quality_suite(tables, "2030-01-01", {"stg_events": 41}).collect()
    failed = {(r["table_name"], r["check_name"], r["column_name"]) for r in suite if not r["passed"]}
    assert failed >= {
        ("stg_marketing", "not_null", "roas"), ("stg_marketing", "accepted_values", "channel"),
        ("fact_marketing", "same_row_count", "stg_marketing"), ("stg_events", "row_count", ""),
        ("fact_orders", "range", "total_order_value"), ("fact_orders", "unique", "order_id")}
    assert ("fact_orders", "row_rule", "future_order_date") not in failed


def test_empty_text_is_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    n = df.select(sketch_input("x", "string").alias("x")).selectExpr("hll_sketch_estimate(hll_sketch_agg(x)) AS n").first()["n"]
    assert n == 3


def test_concentration_without_items_is_one_row(spark):
    items = spark.createDataFrame([], "order_id string, product_id string, price double, freight_value double")
    products = spark.createDataFrame([], "product_id string, product_category_name_en string")
    assert [r["category_count"] for r in category_concentration(items, products).collect()] == [0]


def test_review_comments(spark):
    rows = [(5, "good"), (3, " \t\n "), (1, None), (4, "x" * 70_000), (2, "good")]
    got = {r["has_comment"]: r for r in order_review_text_profile(spark.createDataFrame(rows, "review_score long, review_comment_message string")).collect()}
    assert (got[False]["reviews"], got[False]["review_share_pct"], got[False]["avg_review_score"], got[False]["max_length"]) == (2, 40.0, 2.0, None)
    assert (got[True]["min_length"], got[True]["median_length"], got[True]["p75_length"], got[True]["max_length"]) == (4, 4, 70_000, 70_000)
