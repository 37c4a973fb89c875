"""Data-quality checks and profiling as Spark aggregations.

Each check over one table is a single aggregation pass (all of its columns in
one ``agg``), and results from several tables are unioned.  Checks report
``observed`` counts and a ``passed`` verdict rather than raising, so a
pipeline can decide what a failure means.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporion.functions.columns import count_where, epoch_ms_to_ntz, event_label, exact_pct, r
from emporion.operators.staging import is_staged

CHECK_COLUMNS = "table_name string, check_name string, column_name string, observed bigint, passed boolean"

# Columns that must be filled, per raw table.
NOT_NULL_RULES = {
    "shop_orders": ("order_id", "customer_id", "order_status"),
    "order_items": ("order_id", "product_id", "seller_id", "price"),
    "buyers": ("customer_id", "customer_unique_id", "customer_state"),
    "web_events": ("visitorid", "event", "itemid"),
    "campaigns": ("campaign_month", "channel", "spend"),
}

# Keys that must be unique, per raw table (several columns for a composite key).
UNIQUE_RULES = (
    ("shop_orders", ("order_id",)),
    ("buyers", ("customer_id",)),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("order_reviews", ("review_id",)),
    ("category_translation", ("product_category_name",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
)

# Allowed values: order statuses after staging, clickstream labels, channels, payment types.
ORDER_STATUSES = ("delivered", "shipped", "invoiced", "processing", "created", "approved")
EVENT_TYPES = ("view", "addtocart", "transaction")
CHANNELS = ("Google Search", "Instagram", "Facebook", "Email", "Organic")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def _rows(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(agg_row: DataFrame, table: str, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn one aggregate row with a column per rule into one row per rule;
    ``rules`` lists (check name, column name, aggregate column alias)."""
    items = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(name).alias("column_name"),
            F.col(alias).cast("bigint").alias("observed"),
        )
        for check, name, alias in rules
    ]
    return agg_row.select(F.inline(F.array(*items))).select(
        F.lit(table).alias("table_name"),
        "check_name",
        "column_name",
        "observed",
        (F.col("observed") == 0).alias("passed"),
    )


def count_violations(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Rows breaking each rule, with every rule on a table counted in one
    aggregation pass over that table.

    ``rules`` lists (table, check name, column name, violation), where the
    violation is a boolean expression over the table's rows.
    """
    by_table: dict[str, list] = {}
    for table, check, column, violation in rules:
        by_table.setdefault(table, []).append((check, column, violation))
    parts = []
    for table, rs in by_table.items():
        aliases = [f"__o{i}" for i in range(len(rs))]
        agg = tables[table].agg(*[count_where(v).alias(a) for (_, _, v), a in zip(rs, aliases)])
        parts.append(_stack(agg, table, [(c, n, a) for (c, n, _), a in zip(rs, aliases)]))
    return _rows(next(iter(tables.values())).sparkSession, parts, CHECK_COLUMNS)


def not_null_rules(rules: Mapping[str, Sequence[str]] = NOT_NULL_RULES):
    return [(t, "not_null", c, F.col(c).isNull()) for t, cols in rules.items() for c in cols]


def check_not_null(tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]] = NOT_NULL_RULES) -> DataFrame:
    """NULL count per listed column (repeats counted); passes at zero.
    Empty text is not NULL."""
    return count_violations(tables, not_null_rules(rules))


def check_unique(tables: Mapping[str, DataFrame], rules: Iterable[tuple[str, Sequence[str]]] = UNIQUE_RULES) -> DataFrame:
    """Number of key values held by more than one row; rows with a NULL key
    column are ignored (NULLs are the not-null check's concern)."""
    parts = []
    for table, key in rules:
        df = tables[table]
        k = df.select(*key).dropna(how="any")
        dup = k.groupBy(*key).agg(F.count(F.lit(1)).alias("__c")).filter(F.col("__c") > 1)
        agg = dup.agg(F.count(F.lit(1)).alias("__o"))
        parts.append(_stack(agg, table, [("unique", ",".join(key), "__o")]))
    return _rows(next(iter(tables.values())).sparkSession, parts, CHECK_COLUMNS)


# Allowed value sets: (table, column name, cleaned value, allowed values, rows the rule applies to).
def accepted_values_spec():
    return [
        ("shop_orders", "order_status", F.col("order_status"), ORDER_STATUSES, is_staged()),
        ("web_events", "event", event_label("event"), EVENT_TYPES, None),
        ("campaigns", "channel", F.col("channel"), CHANNELS, None),
        ("order_payments", "payment_type", F.col("payment_type"), PAYMENT_TYPES, None),
    ]


def accepted_values_rules(spec=None):
    out = []
    for table, column, expr, allowed, where in (spec if spec is not None else accepted_values_spec()):
        bad = expr.isNotNull() & ~expr.isin(list(allowed))
        out.append((table, "accepted_values", column, bad if where is None else (where & bad)))
    return out


def check_accepted_values(tables: Mapping[str, DataFrame], spec=None) -> DataFrame:
    """Rows whose non-NULL value lies outside the allowed set (exact match)."""
    return count_violations(tables, accepted_values_rules(spec))


def range_spec():
    """(table, column name, value expression, low, high, low_inclusive, high_inclusive)."""
    year = F.year(F.col("order_purchase_timestamp").try_cast("timestamp_ntz"))
    return [
        ("order_reviews", "review_score", F.col("review_score"), 1, 5, True, True),
        ("order_items", "price", F.col("price"), 0, None, True, True),
        ("order_items", "freight_value", F.col("freight_value"), 0, None, True, True),
        ("shop_orders", "order_purchase_timestamp", year, 2016, 2019, True, True),
        ("campaigns", "spend", F.col("spend"), 0, None, False, True),
        ("campaigns", "revenue_attributed", F.col("revenue_attributed"), 0, None, True, True),
    ]


def _outside(expr: Column, low, high, low_inc: bool, high_inc: bool) -> Column:
    bad = F.lit(False)
    if low is not None:
        bad = bad | ((expr < low) if low_inc else (expr <= low))
    if high is not None:
        bad = bad | ((expr > high) if high_inc else (expr >= high))
    return expr.isNotNull() & bad


def range_rules(spec=None):
    return [(t, "range", c, _outside(e, lo, hi, li, hi_inc))
            for t, c, e, lo, hi, li, hi_inc in (spec if spec is not None else range_spec())]


def check_range(tables: Mapping[str, DataFrame], spec=None) -> DataFrame:
    """Rows with a non-NULL value outside numeric or date bounds, per rule."""
    return count_violations(tables, range_rules(spec))


def check_row_rule(events: DataFrame, orders: DataFrame, today=None) -> DataFrame:
    """Cross-column rules: days with more purchases than views, and staged
    orders dated after ``today`` (default: the run date)."""
    today_col = F.current_date() if today is None else F.lit(dt.date.fromisoformat(str(today)))
    t = event_label("event")
    days = events.groupBy(F.to_date(epoch_ms_to_ntz("timestamp")).alias("__d")).agg(
        count_where(t == "transaction").alias("__t"), count_where(t == "view").alias("__v")
    )
    a = days.agg(count_where(F.col("__t") > F.col("__v")).alias("observed")).select(
        F.lit("transactions_exceed_views").alias("rule_name"), "observed"
    )
    day = F.to_date(F.col("order_purchase_timestamp").try_cast("timestamp_ntz"))
    b = orders.filter(is_staged()).agg(count_where(day > today_col).alias("observed")).select(
        F.lit("future_order_date").alias("rule_name"), "observed"
    )
    return a.unionByName(b).withColumn("passed", F.col("observed") == 0)


# Relationships of the star schema: (child table, column, parent table, column).
RELATIONSHIPS = (
    ("fact_orders", "order_date", "dim_date", "date_day"),
    ("fact_events", "event_date", "dim_date", "date_day"),
    ("fact_orders", "customer_unique_id", "dim_customer", "customer_key"),
    ("fact_rfm", "customer_unique_id", "dim_customer", "customer_key"),
    ("fact_order_item", "product_id", "dim_product", "product_key"),
    ("fact_order_item", "order_id", "fact_orders", "order_id"),
)


def check_relationships(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS) -> DataFrame:
    """Per relationship: child rows, those without a key, and those whose key
    the parent lacks; passes when no key lacks a parent.

    Child rows are counted per key before the join, so a popular key meets its
    parent once.
    """
    parts = []
    for child, column, parent, key in rules:
        keys = tables[child].groupBy(F.col(column).alias("child_key")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[parent].select(F.col(key).alias("parent_key")).distinct()
        met = keys.join(known, F.col("child_key") == F.col("parent_key"), "left")
        orphan = F.col("child_key").isNotNull() & F.col("parent_key").isNull()
        rows = [F.lit(True), F.col("child_key").isNull(), orphan]
        sums = [F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("bigint") for c in rows]
        parts.append(met.agg(*(s.alias(a) for s, a in zip(sums, ("child_rows", "null_rows", "orphan_rows")))).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(key).alias("parent_column"),
            "child_rows", "null_rows", "orphan_rows", (F.col("orphan_rows") == 0).alias("passed"),
        ))
    return _rows(next(iter(tables.values())).sparkSession, parts, (
        "child_table string, child_column string, parent_table string, parent_column string, "
        "child_rows bigint, null_rows bigint, orphan_rows bigint, passed boolean"))


# Keys that rows of a raw table need in another: (table, column, other table, its key).
RAW_LINKS = (
    ("shop_orders", "customer_id", "buyers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def mark_failed_rules(table: str, rows: DataFrame, accepted: Mapping[str, DataFrame], links=RAW_LINKS) -> DataFrame:
    """Raw rows with failed_rules: the names 'check:column' of the rules that each
    breaks, in ascending order and joined by commas; empty for a good row.

    ``accepted`` holds the good rows of the tables that this one links to. A NULL
    key has no partner there, so it breaks the link as well.
    """
    rules = [(f"{check}:{column}", broken) for t, check, column, broken in not_null_rules() + accepted_values_rules() + range_rules() if t == table]
    # The rules name columns of the raw table, so they are judged before the joins.
    marked = rows.withColumn("failed_rules", F.array(*(F.when(broken, F.lit(name)) for name, broken in rules)).cast("array<string>"))
    for child, column, parent, key in links:
        if child == table:
            known = accepted[parent].select(F.col(key).alias("known_key")).distinct()
            lost = F.when(F.col("known_key").isNull(), F.lit(f"relationship:{column}"))
            marked = marked.join(known, F.col(column) == F.col("known_key"), "left").withColumn(
                "failed_rules", F.array_append("failed_rules", lost)).drop("known_key")
    return marked.withColumn("failed_rules", F.array_join(F.array_sort(F.array_compact("failed_rules")), ","))


def check_row_count(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, int | None, int | None]]) -> DataFrame:
    """Table sizes against a minimum and/or an exact expected count."""
    parts = []
    for table, at_least, exactly in rules:
        n = F.col("row_count")
        ok = F.lit(True)
        if at_least is not None:
            ok = ok & (n >= at_least)
        if exactly is not None:
            ok = ok & (n == exactly)
        parts.append(
            tables[table].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"),
                "row_count",
                F.lit(at_least).cast("bigint").alias("at_least"),
                F.lit(exactly).cast("bigint").alias("exactly"),
                ok.alias("passed"),
            )
        )
    spark = next(iter(tables.values())).sparkSession
    return _rows(spark, parts, "table_name string, row_count bigint, at_least bigint, exactly bigint, passed boolean")


def value_counts(df: DataFrame, column) -> DataFrame:
    """Rows and share of rows per value of ``column`` (a name or expression)."""
    c = F.col(column) if isinstance(column, str) else column
    s = df.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    share = F.try_divide(F.col("rows").cast("double") * 100.0, total.cast("double"))
    return s.select("value", "rows", share.alias("share_pct"))


def raw_load_reconciliation(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], expected: Mapping[str, int]
) -> DataFrame:
    """Actual against expected rows per table; a missing table (None) is a
    mismatch with NULL actual rows.  Mismatches are reported, never raised."""
    parts = []
    for table, exp in expected.items():
        df = tables.get(table)
        if df is None:
            part = spark.range(1).select(F.lit(None).cast("bigint").alias("actual_rows"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("actual_rows"))
        parts.append(part.select(
            F.lit(table).alias("table_name"), F.lit(exp).cast("bigint").alias("expected_rows"), "actual_rows"
        ))
    out = _rows(spark, parts, "table_name string, expected_rows bigint, actual_rows bigint")
    ok = F.coalesce(F.col("actual_rows") == F.col("expected_rows"), F.lit(False))
    out = out.withColumn("status", F.when(ok, "OK").otherwise("MISMATCH"))
    all_ok = F.min(F.col("status") == "OK").over(Window.partitionBy())
    return out.withColumn("all_match", all_ok)


def sketch_input(c: str, dtype: str) -> Column:
    """A column in a form the HLL sketch accepts, equal values staying equal:
    floating-point numbers become their text (with -0.0 taken as 0.0)."""
    if dtype in ("double", "float"):
        return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).cast("string")
    if dtype == "string":
        # The sketch passes over empty text, so no value may be empty.
        return F.concat(F.lit("="), F.col(c))
    if dtype in ("bigint", "int", "binary"):
        return F.col(c)
    return F.col(c).cast("string")


def _sketch_profile(table: str, df: DataFrame, lg_k: int) -> DataFrame:
    cols = df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(count_where(F.col(c).isNull()).alias(f"__n{i}"))
        sketch = F.hll_sketch_agg(sketch_input(c, types[c]), lg_k)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"__d{i}"))
    a = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").cast("bigint").alias("null_count"),
            F.col(f"__d{i}").cast("bigint").alias("distinct"),
        )
        for i, c in enumerate(cols)
    ]
    return a.select("__rows", F.inline(F.array(*items))).select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("__rows").alias("row_count"),
        "null_count",
        F.coalesce(r(exact_pct("null_count", "__rows"), 1), F.lit(0.0)).alias("null_pct"),
        F.col("distinct").alias("approx_distinct"),
    )


def _exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of each value of each column, then sum up by column.

    The columns of one type are stacked, and each keeps the tasks that read it,
    so a task holds single values of one column, however wide its table is.
    """
    names, stacks = [], {}
    for table, df in tables.items():
        for c, dtype in df.dtypes:
            stacks.setdefault(dtype, []).append(df.select(F.lit(len(names)).alias("at"), F.col(c).alias("value")))
            names.append((table, c))
    # Columns of empty tables have no values, but a row in the profile.
    spark, none = next(iter(tables.values())).sparkSession, F.lit(0).cast("bigint")
    counts = [spark.range(len(names)).select(F.col("id").cast("int").alias("at"), none.alias("row_count"), none.alias("null_count"), none.alias("distinct_count"))]
    rows, missing = F.col("row_count"), F.col("value").isNull()
    for columns in stacks.values():
        values = reduce(DataFrame.union, columns).groupBy("at", "value").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(values.select("at", rows, F.when(missing, rows).otherwise(none), F.when(missing, none).otherwise(1)))
    totals = reduce(DataFrame.union, counts).groupBy("at").agg(*(F.sum(c).alias(c) for c in ("row_count", "null_count", "distinct_count")))
    table_name, column_name = (F.get(F.array(*map(F.lit, x)), F.col("at")) for x in zip(*names))
    return totals.orderBy("at").select(
        table_name.alias("table_name"), column_name.alias("column_name"), "row_count", "null_count",
        F.coalesce(r(exact_pct("null_count", "row_count"), 1), F.lit(0.0)).alias("null_pct"), "distinct_count")


def profile_columns(tables: Mapping[str, DataFrame], approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Per table and column: rows, NULL count and share, distinct non-NULL
    values (exact, or a HyperLogLog sketch estimate when ``approx``).

    The exact form reads each column on its own, as columnar files allow, and
    holds one column's values in a task; counting all columns of a table in one
    pass would hold every value of a row, and spill.  The approximate form takes
    one pass per table and keeps one mergeable sketch of 2^``lg_k`` buckets per
    column instead (relative standard error about 1.04 / 2^(lg_k/2), 0.8 % at
    the default, and exact while a column has few distinct values).
    """
    if not approx:
        return _exact_profile(tables)
    parts = [_sketch_profile(t, df, lg_k) for t, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return _rows(spark, parts, "table_name string, column_name string, row_count bigint, null_count bigint, null_pct double, approx_distinct bigint")


# The suite's rules over staged relations and marts.
SUITE_NOT_NULL = {
    "stg_orders": ("order_id", "customer_id", "order_status"),
    "stg_order_items": ("order_id", "product_id", "seller_id", "price"),
    "stg_customers": ("customer_id", "customer_unique_id", "customer_state"),
    "stg_events": ("visitor_id", "event_type", "item_id"),
    "stg_marketing": ("campaign_month", "channel", "spend", "roas"),
    "fact_orders": ("order_id", "customer_unique_id", "order_date", "total_order_value"),
    "dim_customer": ("customer_key",),
    "dim_product": ("product_key",),
    "fact_events": ("event_date",),
    "fact_rfm": ("customer_unique_id", "recency_days", "frequency", "monetary", "segment"),
    "fact_order_item": ("order_item_key", "order_id", "order_item_id", "product_id", "seller_id",
                        "price", "freight_value", "item_total_value"),
}
SUITE_UNIQUE = (
    ("stg_orders", ("order_id",)), ("stg_customers", ("customer_id",)), ("fact_orders", ("order_id",)),
    ("dim_customer", ("customer_key",)), ("dim_product", ("product_key",)), ("fact_events", ("event_date",)),
    ("fact_rfm", ("customer_unique_id",)), ("fact_order_item", ("order_item_key",)),
)
# Smallest row counts, and pairs of relations that must have equally many rows.
SUITE_LEAST_ROWS = {"stg_orders": 1, "stg_customers": 1, "stg_events": 1, "stg_marketing": 1, "fact_orders": 1}
SUITE_SAME_ROWS = (("fact_orders", "stg_orders"), ("fact_order_item", "stg_order_items"), ("fact_marketing", "stg_marketing"))


def _suite_row_rules(today=None):
    accepted = [
        ("stg_orders", "order_status", F.col("order_status"), ORDER_STATUSES, None),
        ("stg_events", "event_type", F.col("event_type"), EVENT_TYPES, None),
        ("stg_marketing", "channel", F.col("channel"), CHANNELS, None),
        ("dim_customer", "customer_segment", F.col("customer_segment"), ("high_value", "mid_value", "low_value"), None),
        ("fact_rfm", "segment", F.col("segment"), ("Champions", "Loyal", "Potential", "At Risk", "Lost"), None),
    ]
    ranges = [
        ("fact_orders", "total_order_value", F.col("total_order_value"), 0, None, True, True),
        ("fact_orders", "review_score", F.col("review_score"), 1, 5, True, True),
        ("fact_orders", "order_year", F.col("order_year"), 2016, 2019, True, True),
        ("fact_events", "overall_conversion_rate", F.col("overall_conversion_rate"), 0, None, True, True),
        ("fact_marketing", "roas", F.col("roas"), 0, None, False, True),
        ("fact_marketing", "spend", F.col("spend"), 0, None, False, True),
    ]
    run_date = F.current_date() if today is None else F.lit(dt.date.fromisoformat(str(today)))
    return not_null_rules(SUITE_NOT_NULL) + accepted_values_rules(accepted) + range_rules(ranges) + [
        ("fact_events", "row_rule", "transactions_exceed_views", F.col("total_transactions") > F.col("total_views")),
        ("fact_orders", "row_rule", "future_order_date", F.col("order_date") > run_date),
    ]


def _row_count_checks(tables: Mapping[str, DataFrame], least: Mapping[str, int], same) -> DataFrame:
    """Row counts against minimums, and the difference in rows of each pair."""
    counts = None
    for name in dict.fromkeys([*least, *(t for pair in same for t in pair)]):
        n = tables[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        counts = n if counts is None else counts.unionByName(n)
    # One row, with the rows of each table by its name.
    n = counts.agg(F.map_from_entries(F.collect_list(F.struct("t", "n"))).alias("n"))

    def check(table, name, column, observed, passed):
        return F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), F.lit(column).alias("column_name"),
                        observed.alias("observed"), passed.alias("passed"))

    rows = [check(t, "row_count", "", F.col("n")[t], F.col("n")[t] >= low) for t, low in least.items()]
    rows += [check(a, "same_row_count", b, F.abs(F.col("n")[a] - F.col("n")[b]), F.col("n")[a] == F.col("n")[b]) for a, b in same]
    return n.select(F.inline(F.array(*rows)))


def warehouse_quality_suite(tables: Mapping[str, DataFrame], today=None, least_rows: Mapping[str, int] = SUITE_LEAST_ROWS) -> DataFrame:
    """Every data test over the staged relations and marts, one row per check:
    filled and unique keys, allowed values, bounds, rules across columns, row
    counts and relationships.  Row-level rules on one relation share one pass."""
    links = check_relationships(tables).select(
        F.col("child_table").alias("table_name"), F.lit("relationship").alias("check_name"), F.col("child_column").alias("column_name"),
        F.col("orphan_rows").alias("observed"), "passed")
    parts = [
        count_violations(tables, _suite_row_rules(today)), check_unique(tables, SUITE_UNIQUE),
        _row_count_checks(tables, least_rows, SUITE_SAME_ROWS), links,
    ]
    return _rows(links.sparkSession, parts, CHECK_COLUMNS)
