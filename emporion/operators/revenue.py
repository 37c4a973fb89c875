"""Revenue analyses over the order and item facts.

Inputs are order-grain DataFrames as built by
:class:`emporion.plans.warehouse.Warehouse` (``orders_valued`` /
``orders_reviewed``: staged orders with exact decimal ``order_value``, buyer
place, late flag and mean review) plus staged items and products.

*Valid orders* are delivered orders with a positive value.  Money is summed
as exact decimals and rounded half away from zero only at the end.  Windows
without a partition run only over per-month, per-status or per-category
results, whose size does not grow with the order count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporion.functions.columns import (
    as_double,
    count_where,
    exact,
    exact_pct,
    exact_ratio,
    label_rules,
    money,
    mean,
    month_start,
    pct,
    r,
    ratio,
)
from emporion.functions.ranking import materialize

# First and last purchase day (inclusive) of the reporting calendar.
DEFAULT_CALENDAR = ("2016-09-01", "2018-10-01")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders worth more than zero."""
    return orders.filter((F.col("order_status") == "delivered") & (F.col("order_value") > 0))


def delivered_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_status") == "delivered")


# ---------------------------------------------------------------------------
# KPI summary


def _kpi_sums():
    return [
        F.sum("__orders").alias("total_orders"),
        F.sum("__rev").alias("__revenue"),
        F.sum("__rs").alias("__rs"),
        F.sum("__rn").alias("__rn"),
        F.sum("__late").alias("__late"),
    ]


def _kpi_columns():
    rev, cust, orders = F.col("__revenue"), exact("unique_customers"), exact("total_orders")
    return [
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("unique_customers").cast("bigint").alias("unique_customers"),
        r(rev, 2).alias("total_revenue"),
        r(exact_ratio(rev, orders), 2).alias("avg_order_value"),
        r(exact_ratio(rev, cust), 2).alias("revenue_per_customer"),
        r(exact_ratio(orders, cust), 2).alias("avg_order_frequency"),
        r(exact_ratio("__rs", "__rn"), 2).alias("avg_review_score"),
        r(exact_pct(exact("__late"), orders), 2).alias("late_delivery_pct"),
    ]


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Headline figures over valid orders: an ``Overall`` row, then one
    ``YYYY-MM`` row per purchase month with the previous month's rounded
    revenue and the growth over it.

    Valid orders are rolled up once to (month, person); the monthly rows and
    the overall row (which first merges each person's months, so a person
    counts once) are both built from that roll-up, so the joins beneath it
    run once and no distinct aggregate is needed.
    """
    v = valid_orders(orders)
    mp = v.groupBy(
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("time_period"), "customer_unique_id"
    ).agg(
        F.count(F.lit(1)).alias("__orders"),
        F.sum("order_value").alias("__rev"),
        F.sum("review_score").alias("__rs"),
        F.count("review_score").alias("__rn"),
        count_where(F.col("is_late_delivery")).alias("__late"),
    )
    monthly = mp.groupBy("time_period").agg(
        *_kpi_sums(), F.count("customer_unique_id").alias("unique_customers")
    ).select("time_period", *_kpi_columns())
    people = mp.groupBy("customer_unique_id").agg(*[F.sum(c).alias(c) for c in ("__orders", "__rev", "__rs", "__rn", "__late")])
    overall = people.agg(*_kpi_sums(), F.count("customer_unique_id").alias("unique_customers")).select(
        F.lit("Overall").alias("time_period"), *_kpi_columns()
    )
    w = Window.orderBy("time_period")
    monthly = (
        monthly.withColumn("__revenue_r", F.col("total_revenue").cast("decimal(30,2)"))
        .withColumn("__prev", F.lag("__revenue_r").over(w))
        .select(
            *[c for c in monthly.columns],
            as_double("__prev").alias("prev_month_revenue"),
            r(exact_pct(F.col("__revenue_r") - F.col("__prev"), F.col("__prev")), 2).alias("revenue_growth_pct"),
        )
    )
    overall = overall.withColumns({
        "prev_month_revenue": F.lit(None).cast("double"),
        "revenue_growth_pct": F.lit(None).cast("double"),
    })
    return overall.unionByName(monthly)


# ---------------------------------------------------------------------------
# Categories


def category_items(
    orders: DataFrame,
    items_stg: DataFrame,
    products_stg: DataFrame,
    calendar=DEFAULT_CALENDAR,
    valid_only: bool = True,
) -> DataFrame:
    """Item lines of valid orders purchased within ``calendar`` (inclusive),
    whose product exists, with the English category, line revenue and the
    order's month, review and late flag."""
    start, end = (dt.date.fromisoformat(str(d)) for d in calendar)
    o = valid_orders(orders) if valid_only else orders
    o = o.select(
        "order_id",
        F.to_date("order_purchase_timestamp").alias("__day"),
        "review_score",
        "is_late_delivery",
    ).filter(F.col("__day").between(F.lit(start), F.lit(end)))
    p = products_stg.select("product_id", F.col("product_category_name_en").alias("category_english"))
    i = items_stg.select("order_id", "product_id", "price", "freight_value").join(p, "product_id", "inner")
    return i.join(o, "order_id", "inner").select(
        "order_id",
        "category_english",
        F.trunc("__day", "month").alias("month_start"),
        "price",
        (money("price") + money("freight_value")).alias("line_revenue"),
        "review_score",
        "is_late_delivery",
    )


def category_revenue(lines: DataFrame) -> DataFrame:
    """Per category: orders, items, revenue with freight, prices, item-weighted
    review and lateness, and a rank on unrounded revenue."""
    c = lines.groupBy("category_english").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items"),
        F.sum("line_revenue").alias("__revenue"),
        mean(money("price")).alias("__avg_price"),
        F.avg("review_score").alias("__review"),
        count_where(F.col("is_late_delivery")).alias("__late"),
    )
    return c.select(
        "category_english",
        "total_orders",
        "total_items",
        r("__revenue", 2).alias("total_revenue"),
        r("__avg_price", 2).alias("avg_item_price"),
        r(exact_ratio("__revenue", exact("total_orders")), 2).alias("revenue_per_order"),
        r("__review", 2).alias("avg_review_score"),
        r(exact_pct(exact("__late"), exact("total_items")), 2).alias("late_delivery_pct"),
        F.rank().over(Window.orderBy(F.desc("__revenue"))).cast("int").alias("revenue_rank"),
    )


def _category_months(lines: DataFrame) -> DataFrame:
    m = lines.groupBy("month_start", "category_english").agg(
        F.sum("line_revenue").alias("__rev"),
        F.count_distinct("order_id").alias("monthly_orders"),
        F.count(F.lit(1)).alias("monthly_items"),
    )
    return m.withColumn("__rev_r", F.round("__rev", 2))


def category_monthly_growth(lines: DataFrame) -> DataFrame:
    """Per month and category: revenue, orders, items, the category's previous
    present month's revenue and month-over-month growth."""
    m = _category_months(lines)
    prev = F.lag("__rev_r").over(Window.partitionBy("category_english").orderBy("month_start"))
    m = m.withColumn("__prev", prev)
    return m.select(
        "month_start",
        "category_english",
        as_double("__rev_r").alias("monthly_revenue"),
        "monthly_orders",
        "monthly_items",
        as_double("__prev").alias("prev_month_revenue"),
        r(exact_pct(F.col("__rev_r") - F.col("__prev"), F.col("__prev")), 2).alias("mom_growth_pct"),
    )


def category_monthly_share(lines: DataFrame) -> DataFrame:
    """Each category's share of each month's (rounded) revenue."""
    m = _category_months(lines)
    total = F.sum("__rev_r").over(Window.partitionBy("month_start"))
    return m.select(
        "month_start",
        "category_english",
        as_double("__rev_r").alias("monthly_revenue"),
        r(exact_pct("__rev_r", total), 2).alias("revenue_share_pct"),
    )


def top_category_trend(lines: DataFrame, k: int = 5) -> DataFrame:
    """Monthly revenue, share and growth for categories ranked <= k by total
    revenue (ties can give more than k); shares are taken before the cut.

    Everything comes from one per-(month, category) roll-up of the lines: a
    category's total is the exact sum of its monthly sums, and the ranking
    runs over one row per category.
    """
    m = _category_months(lines)
    totals = m.groupBy("category_english").agg(F.sum("__rev").alias("__total"))
    top = totals.withColumn("__rank", F.rank().over(Window.orderBy(F.desc("__total")))).filter(
        F.col("__rank") <= k
    ).select("category_english")
    prev = F.lag("__rev_r").over(Window.partitionBy("category_english").orderBy("month_start"))
    month_total = F.sum("__rev_r").over(Window.partitionBy("month_start"))
    g = m.withColumns({"__prev": prev, "__share": exact_pct("__rev_r", month_total)})
    # ``top`` is k category names plus ties; AQE broadcasts it once measured.
    t = g.join(top, "category_english", "inner")
    return t.select(
        "month_start",
        "category_english",
        as_double("__rev_r").alias("monthly_revenue"),
        r("__share", 2).alias("revenue_share_pct"),
        as_double("__prev").alias("prev_month_revenue"),
        r(exact_pct(F.col("__rev_r") - F.col("__prev"), F.col("__prev")), 2).alias("mom_growth_pct"),
    )


def category_delivery_risk(
    orders: DataFrame, items_stg: DataFrame, products_stg: DataFrame, min_orders: int = 50, k: int = 20
) -> DataFrame:
    """Categories with the worst order-weighted late rates among those with at
    least ``min_orders`` orders, with delay, weight, revenue and a risk tier.

    Lines are first rolled up per category and order, so distinct order
    counts need no distinct aggregate (and no row expansion).
    """
    o = orders.select("order_id", "is_late_delivery", "delivery_delay_days")
    p = products_stg.select(
        "product_id", F.col("product_category_name_en").alias("category_english"), "product_weight_g"
    )
    lines = items_stg.select("order_id", "product_id", "price").join(p, "product_id", "inner").join(
        o, "order_id", "inner"
    )
    late = F.col("is_late_delivery")
    per_order = lines.groupBy("category_english", "order_id").agg(
        F.max(late.cast("int")).alias("__late"),
        F.sum(F.when(late, F.col("delivery_delay_days"))).alias("__delay_sum"),
        count_where(late & F.col("delivery_delay_days").isNotNull()).alias("__delay_n"),
        F.sum("product_weight_g").alias("__w_sum"),
        F.count("product_weight_g").alias("__w_n"),
        F.sum(money("price")).alias("__price"),
    )
    c = per_order.groupBy("category_english").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("__late").cast("bigint").alias("late_orders"),
        F.sum("__delay_sum").alias("__delay_sum"),
        F.sum("__delay_n").alias("__delay_n"),
        F.sum("__w_sum").alias("__w_sum"),
        F.sum("__w_n").alias("__w_n"),
        F.sum("__price").alias("__price"),
    ).filter(F.col("total_orders") >= min_orders)
    rate = F.round(exact_pct(exact("late_orders"), exact("total_orders")), 1)
    c = c.withColumn("__rate", rate)
    out = c.select(
        "category_english",
        "total_orders",
        "late_orders",
        as_double("__rate").alias("late_delivery_rate_pct"),
        r(exact_ratio(exact("__delay_sum"), exact("__delay_n")), 1).alias("avg_delay_days"),
        r(exact_ratio(exact("__w_sum"), exact("__w_n")), 0).alias("avg_weight_g"),
        r("__price", 2).alias("total_revenue_brl"),
        F.rank().over(Window.orderBy(F.desc("__rate"))).cast("int").alias("late_rate_rank"),
        label_rules(
            [(F.col("__rate") > 20, "Critical"), (F.col("__rate") > 10, "Elevated")], "Normal"
        ).alias("delivery_risk_tier"),
    )
    return out.orderBy("late_rate_rank", "category_english").limit(k)


def state_revenue(orders: DataFrame) -> DataFrame:
    """Per buyer state over valid orders: orders, revenue, average value,
    late percentage and a rank on unrounded revenue."""
    v = valid_orders(orders).filter(F.col("customer_state").isNotNull())
    s = v.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_value").alias("__rev"),
        mean("order_value").alias("__aov"),
        count_where(F.col("is_late_delivery")).alias("__late"),
    )
    return s.select(
        "customer_state",
        "total_orders",
        r("__rev", 2).alias("total_revenue"),
        r("__aov", 2).alias("avg_order_value"),
        r(exact_pct(exact("__late"), exact("total_orders")), 2).alias("late_delivery_pct"),
        F.rank().over(Window.orderBy(F.desc("__rev"))).cast("int").alias("revenue_rank"),
    )


def top_states(orders: DataFrame, k: int = 15) -> DataFrame:
    """The k buyer states with the highest delivered revenue (ties by state)."""
    d = delivered_orders(orders).filter(F.col("customer_state").isNotNull())
    s = d.groupBy("customer_state").agg(F.sum("order_value").alias("__rev"))
    return (
        s.orderBy(F.desc("__rev"), F.asc("customer_state"))
        .limit(k)
        .select("customer_state", as_double("__rev").alias("total_revenue"))
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Unrounded delivered revenue per purchase month (zero-value orders count)."""
    d = delivered_orders(orders)
    return d.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        as_double(F.sum("order_value")).alias("total_revenue")
    )


def revenue_seasonality(orders: DataFrame) -> DataFrame:
    """Each month's delivered revenue and its deviation from the mean month."""
    m = delivered_orders(orders).groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.sum("order_value").alias("__rev")
    )
    rev = F.col("__rev").cast("double")
    avg_month = F.avg(rev).over(Window.partitionBy())
    return m.select(
        "month",
        rev.alias("total_revenue"),
        pct(rev - avg_month, avg_month).alias("deviation_pct"),
    )


def order_value_distribution(orders: DataFrame, cap: float = 1000, bins: int = 50) -> DataFrame:
    """Equal-width histogram of delivered order values below ``cap`` (empty
    bins included, the maximum in the last bin) and their exact median.

    Values are whole cents below the cap, so the orders are counted per value
    first; that small table gives the bins, the range and the median.
    """
    spark = orders.sparkSession
    v = materialize(
        delivered_orders(orders)
        .filter(F.col("order_value") < F.lit(cap))
        .groupBy(F.col("order_value").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    )
    stats = v.agg(F.sum("n").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"] or 0
    if n == 0:
        return spark.createDataFrame(
            [], "bin int, bin_start double, bin_end double, order_count bigint, median_order_value double"
        )
    upto = F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = v.withColumn("upto", upto)
    ends = ranked.agg(*(F.min(F.when(F.col("upto") > i, F.col("v"))) for i in ((n - 1) // 2, n // 2))).first()
    median = (ends[0] + ends[1]) / 2
    lo, hi = stats["lo"], stats["hi"]
    w = (hi - lo) / bins
    raw_bin = F.floor((F.col("v") - F.lit(lo)) / F.lit(w)) + 1 if w > 0 else F.lit(1)
    b = F.least(raw_bin, F.lit(bins)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.sum("n").alias("order_count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    # ``counts`` has at most ``bins`` rows.
    g = grid.join(F.broadcast(counts), "bin", "left")
    return g.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.lit(float(median)).alias("median_order_value"),
    )


def approx_order_value_quantiles(orders: DataFrame, levels=(0.25, 0.5, 0.75, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Quantiles of all delivered order values from mergeable sketches
    (rank error about 1 / ``accuracy``), with the exact order count."""
    d = delivered_orders(orders).select(F.col("order_value").cast("double").alias("v"))
    q = d.agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("v", list(levels), accuracy).alias("__q"),
    )
    lv = F.array(*[F.lit(float(x)) for x in levels])
    return q.select(
        "orders", F.inline(F.arrays_zip(lv.alias("quantile_level"), F.col("__q").alias("value")))
    ).select("quantile_level", "orders", "value")


def executive_kpis(orders: DataFrame, statuses=None) -> DataFrame:
    """One-row headline card over staged orders (optionally only ``statuses``)."""
    o = orders if statuses is None else orders.filter(F.col("order_status").isin(list(statuses)))
    a = o.agg(
        F.sum("order_value").alias("__rev"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("total_customers"),
        count_where(F.col("is_late_delivery")).alias("__late"),
        F.avg("review_score").alias("avg_review_score"),
    )
    return a.select(
        as_double(F.coalesce("__rev", F.lit(0).cast("decimal(38,2)"))).alias("total_revenue"),
        "total_orders",
        "total_customers",
        ratio(as_double("__rev"), "total_orders").alias("avg_order_value"),
        pct("__late", "total_orders").alias("late_delivery_pct"),
        "avg_review_score",
    )


def order_status_mix(orders_stg: DataFrame) -> DataFrame:
    """Staged orders and their share per status."""
    s = orders_stg.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = orders_stg.select(F.count(F.lit(1))).scalar()
    return s.select("order_status", "orders", pct("orders", total).alias("share_pct"))


def review_score_trend(orders: DataFrame) -> DataFrame:
    """Per purchase month: reviewed orders and their mean review score."""
    return orders.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count("review_score").alias("reviewed_orders"),
        F.avg("review_score").alias("avg_review_score"),
    )


def review_by_lateness(orders: DataFrame) -> DataFrame:
    """Delivered orders and mean review score, late against on time."""
    return delivered_orders(orders).groupBy("is_late_delivery").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_review_score"),
    )


def negative_order_values(orders: DataFrame) -> DataFrame:
    """Staged orders whose value is negative (normally none)."""
    return orders.filter(F.col("order_value") < 0).select(
        "order_id", as_double("order_value").alias("total_order_value")
    )


def item_categories(items_stg: DataFrame, products_stg: DataFrame) -> DataFrame:
    """All item lines whose product exists, with the English category."""
    p = products_stg.select("product_id", F.col("product_category_name_en").alias("category_english"))
    return items_stg.join(p, "product_id", "inner")


def _category_sums(items_stg: DataFrame, products_stg: DataFrame, value) -> DataFrame:
    """Exact sum of ``value`` per English category over all item lines whose
    product exists.

    Lines are summed per product first, so the join sees one row per sold
    product and a best-seller holding a large share of all lines is
    collapsed map-side before any shuffle.
    """
    per_product = items_stg.groupBy("product_id").agg(F.sum(value).alias("__v"))
    p = products_stg.select("product_id", F.col("product_category_name_en").alias("category_english"))
    return per_product.join(p, "product_id", "inner").groupBy("category_english").agg(
        F.sum("__v").alias("__v")
    )


def top_categories_by_price(items_stg: DataFrame, products_stg: DataFrame, k: int = 15) -> DataFrame:
    """The k categories with the highest summed price over all lines."""
    c = _category_sums(items_stg, products_stg, money("price")).withColumnRenamed("__v", "__p")
    return (
        c.orderBy(F.desc("__p"), F.asc("category_english"))
        .limit(k)
        .select("category_english", as_double("__p").alias("total_price"))
    )


def category_concentration(items_stg: DataFrame, products_stg: DataFrame, k: int = 3) -> DataFrame:
    """How revenue concentrates in categories: count, top category, top-k share."""
    c = _category_sums(items_stg, products_stg, money("price") + money("freight_value")).withColumnRenamed(
        "__v", "__rev"
    )
    ranked = c.withColumn(
        "__rn", F.row_number().over(Window.orderBy(F.desc("__rev"), F.asc("category_english")))
    )
    a = ranked.agg(
        F.count(F.lit(1)).alias("category_count"),
        F.min_by("category_english", "__rn").alias("top_category"),
        F.min_by("__rev", "__rn").alias("__top"),
        F.sum(F.when(F.col("__rn") <= k, F.col("__rev"))).alias("__topk"),
        F.sum("__rev").alias("__all"),
    )
    return a.select(
        "category_count",
        "top_category",
        as_double("__top").alias("top_category_revenue"),
        pct(as_double("__topk"), as_double("__all")).alias("top_k_share_pct"),
    )


def category_review_scores(
    orders: DataFrame, items_stg: DataFrame, products_stg: DataFrame, min_orders: int = 100, k: int = 20
) -> DataFrame:
    """Best item-weighted review scores among categories with more than
    ``min_orders`` delivered, reviewed orders."""
    o = delivered_orders(orders).filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
    lines = item_categories(items_stg, products_stg).join(o, "order_id", "inner")
    c = lines.groupBy("category_english").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.avg("review_score").alias("__score"),
    ).filter(F.col("total_orders") > min_orders)
    return (
        c.select("category_english", "total_orders", r("__score", 2).alias("avg_review_score"))
        .orderBy(F.desc("avg_review_score"), F.asc("category_english"))
        .limit(k)
    )


def order_review_text_profile(reviews: DataFrame) -> DataFrame:
    """Reviews with and without a comment: their share, mean score and comment lengths.

    A comment holds some character other than white space. Lengths count
    characters of the whole message; a percentile is the smallest length that
    so many comments do not exceed.
    """
    rows = reviews.select(
        F.coalesce(F.col("review_comment_message").rlike(r"[^\s\x{85}\p{Z}]"), F.lit(False)).alias("has_comment"),
        "review_score", F.length("review_comment_message").cast("bigint").alias("length"),
    )
    total = rows.select(F.count(F.lit(1)))
    length = F.when(F.col("has_comment"), F.col("length")).alias("length")
    # One row for each length, so that percentiles work on few rows.
    sizes = rows.groupBy("has_comment", length).agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score"), F.count("review_score").alias("scored"))
    upto = F.sum("n").over(Window.partitionBy("has_comment").orderBy("length"))
    all_ = F.sum("n").over(Window.partitionBy("has_comment"))
    at = {x: F.min(F.when(F.col("upto") * 100 >= F.col("all") * x, F.col("length"))) for x in (25, 50, 75, 95)}
    n = F.sum("n")
    return sizes.withColumns({"upto": upto, "all": all_}).groupBy("has_comment").agg(
        n.alias("reviews"), (n * 100 / total.scalar()).alias("review_share_pct"),
        (F.sum("score") / F.sum("scored")).alias("avg_review_score"),
        (F.sum(F.col("length") * F.col("n")) / F.sum(F.when(F.col("length").isNotNull(), F.col("n")))).alias("avg_length"),
        F.min("length").alias("min_length"), at[25].alias("p25_length"), at[50].alias("median_length"),
        at[75].alias("p75_length"), at[95].alias("p95_length"), F.max("length").alias("max_length"),
    )
