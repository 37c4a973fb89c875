"""Star schema: order, item, RFM, event and marketing facts; customer,
product and date dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporion.functions.columns import as_double, label_rules, mean, money, pct, r
from emporion.functions.ranking import exact_ntiles
from emporion.operators.intermediate import customer_history, order_value

FACT_ORDERS_COLUMNS = (
    "order_id", "customer_unique_id", "seller_id", "order_date", "order_year", "order_month",
    "order_status", "customer_state", "item_count", "total_product_value", "total_freight_value",
    "total_order_value", "primary_payment_type", "max_installments", "is_split_payment",
    "delivery_delay_days", "is_late_delivery", "review_score", "review_sentiment",
)


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score over its review rows, repeats counted."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def order_facts(enriched: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """Enriched orders with dates, first seller, mean review and sentiment,
    keeping the internal columns (exact ``order_value``, zip, timestamps).

    Pass ``reviews`` only when ``enriched`` has no ``review_score`` yet; it is
    better joined inside :func:`enriched_orders`, before the buyer join."""
    f = enriched if reviews is None else enriched.join(order_review_scores(reviews), "order_id", "left")
    score = F.col("review_score")
    return f.withColumns({
        "seller_id": F.col("first_seller_id"),
        "order_date": F.to_date("order_purchase_timestamp"),
        "order_year": F.year("order_purchase_timestamp"),
        "order_month": F.month("order_purchase_timestamp"),
        # An order without a review, or with a mean like 3.5, reads as negative.
        "review_sentiment": label_rules([(score >= 4, "positive"), (score == 3, "neutral")], "negative"),
    })


def fact_orders(enriched: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """One row per staged order with person, seller, dates, totals, payment,
    delivery and review measures."""
    return order_facts(enriched, reviews).select(*FACT_ORDERS_COLUMNS)


def fact_order_item(items_stg: DataFrame, products_stg: DataFrame) -> DataFrame:
    """Every item line, canceled orders included, with its product's
    categories, weight and photos (NULL when the product is unknown).

    The product side is joined by key; AQE broadcasts it when its measured
    size is small and otherwise splits hot products in a skew-aware
    sort-merge join.
    """
    p = products_stg.select(
        "product_id",
        F.col("product_category_name_en").alias("category_english"),
        F.col("product_category_name_pt").alias("category_portuguese"),
        "product_weight_g",
        "product_photos_qty",
    )
    i = items_stg.join(p, "product_id", "left")
    return i.select(
        F.concat_ws("-", "order_id", F.col("order_item_id").cast("string")).alias("order_item_key"),
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "item_total_value", "category_english", "category_portuguese",
        "product_weight_g", "product_photos_qty",
    )


def dim_product(products_stg: DataFrame, items_stg: DataFrame) -> DataFrame:
    """Whole catalogue with categories, photos, weight, distinct orders and mean price
    (both 0 for unsold products)."""
    sold = items_stg.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("__orders"),
        mean(money("price")).alias("__avg_price"),
    )
    d = products_stg.join(sold, "product_id", "left")
    return d.select(
        F.col("product_id").alias("product_key"),
        F.col("product_category_name_en").alias("category_english"),
        F.col("product_category_name_pt").alias("category_portuguese"),
        "product_photos_qty",
        "product_weight_g",
        F.coalesce("__orders", F.lit(0)).cast("bigint").alias("times_ordered"),
        F.coalesce(as_double("__avg_price"), F.lit(0.0)).alias("avg_price"),
    )


# Lifetime value at or above which a person is high value, then mid value.
DEFAULT_VALUE_TIERS = (1000, 300)


def dim_customer(
    enriched: DataFrame, geolocation_stg: DataFrame, tiers=DEFAULT_VALUE_TIERS
) -> DataFrame:
    """One row per person: home place of the latest order, its zip's centroid,
    order history and a lifetime-value segment."""
    high, mid = tiers
    h = customer_history(enriched)
    g = geolocation_stg.withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix")
    d = h.join(g, "customer_zip_code_prefix", "left")
    ltv = F.col("lifetime_value")
    return d.select(
        F.col("customer_unique_id").alias("customer_key"),
        "customer_city", "customer_state", "latitude", "longitude", "total_orders",
        "lifetime_value", "avg_order_value", "first_order_date", "last_order_date",
        "customer_lifespan_days", "is_repeat_customer",
        label_rules([(ltv >= high, "high_value"), (ltv >= mid, "mid_value")], "low_value")
        .alias("customer_segment"),
    )


def dim_date(spark: SparkSession, start="2016-09-01", end="2018-10-01") -> DataFrame:
    """Inclusive calendar with names in English and Sunday as day 0."""
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    days = (e - s).days + 1
    d = spark.range(0, max(days, 0)).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day")
    )
    dow = F.dayofweek("date_day") - 1
    return d.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month_num"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.quarter("date_day").alias("quarter"),
        dow.alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        F.trunc("date_day", "month").alias("month_start"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def fact_events(funnel: DataFrame) -> DataFrame:
    """Per day: visitors, stage totals and conversion percentages (r2, NULL on
    a zero denominator; they compare event counts, so they may exceed 100)."""
    d = funnel.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("unique_visitors"),
        F.sum("view_count").alias("total_views"),
        F.sum("addtocart_count").alias("total_addtocarts"),
        F.sum("transaction_count").alias("total_transactions"),
    )
    return d.select(
        "event_date", "unique_visitors", "total_views", "total_addtocarts", "total_transactions",
        r(pct("total_addtocarts", "total_views"), 2).alias("view_to_cart_rate"),
        r(pct("total_transactions", "total_addtocarts"), 2).alias("cart_to_purchase_rate"),
        r(pct("total_transactions", "total_views"), 2).alias("overall_conversion_rate"),
    )


# ROAS at or above which a campaign row is high, then mid performance.
DEFAULT_ROAS_TIERS = (4.0, 2.5)


def performance_tier(roas="roas", tiers=DEFAULT_ROAS_TIERS):
    high, mid = tiers
    c = F.col(roas)
    return label_rules([(c >= high, "high_performance"), (c >= mid, "mid_performance")], "low_performance")


def fact_marketing(marketing_stg: DataFrame, tiers=DEFAULT_ROAS_TIERS) -> DataFrame:
    """Typed campaign rows with ROAS, CPA, CTR and a performance tier by ROAS."""
    return marketing_stg.withColumn("performance_tier", performance_tier("roas", tiers))


# ---------------------------------------------------------------------------
# RFM scoring


def rfm_base(orders: DataFrame, items: DataFrame, buyers: DataFrame, statuses=("delivered",),
             positive_only: bool = False) -> DataFrame:
    """Per person over orders of the given statuses: last purchase date,
    distinct orders and exact spend (``__monetary``, a decimal).

    ``orders``, ``items`` and ``buyers`` are raw tables; only the columns used
    here are read.
    """
    o = orders.filter(F.col("order_status").isin(list(statuses))).select(
        "order_id", "customer_id",
        F.to_date(F.col("order_purchase_timestamp").try_cast("timestamp_ntz")).alias("order_date"),
    )
    v = order_value(items)
    o = o.join(v, "order_id", "left").withColumn(
        "order_value", F.coalesce("order_value", F.lit(0).cast("decimal(29,2)"))
    )
    if positive_only:
        o = o.filter(F.col("order_value") > 0)
    b = buyers.select("customer_id", "customer_unique_id").filter(
        F.col("customer_unique_id").isNotNull()
    )
    return spend_per_person(o.join(b, "customer_id", "inner"))


def spend_per_person(orders: DataFrame) -> DataFrame:
    """Per person: last purchase date, orders and exact spend; ``orders`` has one row per order."""
    return orders.groupBy("customer_unique_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_value").alias("__monetary"),
    )


RFM_TILE_ORDERS = {
    "r_score": [("recency_days", False), ("customer_unique_id", True)],
    "f_score": [("frequency", True), ("customer_unique_id", True)],
    "m_score": [("__monetary", True), ("customer_unique_id", True)],
}


def score_rfm(base: DataFrame, tiles: int = 5) -> DataFrame:
    """Add exact quintile scores and ``rfm_score`` to a per-person table with
    ``recency_days``, ``frequency`` and ``__monetary``."""
    s = exact_ntiles(base, RFM_TILE_ORDERS, tiles=tiles)
    return s.withColumn(
        "rfm_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ),
    )


# RFM segment rules: (label, bounds) tried in order, first match wins; bounds
# map a score ("r", "f", "m") to an inclusive (low, high) range, None = open.
FIVE_SEGMENT_RULES = (
    ("Champions", {"r": (4, None), "m": (4, None)}),
    ("At Risk", {"r": (None, 2), "m": (4, None)}),
    ("Loyal", {"r": (4, None), "m": (3, None)}),
    ("Potential", {"r": (3, None), "m": (2, None)}),
)
FIVE_SEGMENT_DEFAULT = "Lost"


def segment_by_rules(rules, default: str, scores=("r_score", "f_score", "m_score")):
    """Label each scored row by the first rule whose score bounds hold."""
    cols = dict(zip("rfm", (F.col(s) for s in scores)))
    conditions = []
    for label, bounds in rules:
        cond = F.lit(True)
        for score, (low, high) in bounds.items():
            if low is not None:
                cond = cond & (cols[score] >= low)
            if high is not None:
                cond = cond & (cols[score] <= high)
        conditions.append((cond, label))
    return label_rules(conditions, default)


# Order of the five mart segments, best first.
FIVE_SEGMENT_ORDER = ("Champions", "Loyal", "Potential", "At Risk", "Lost")

# Day recency is measured to in the RFM mart.
DEFAULT_RFM_AS_OF = "2018-10-01"


def fact_rfm(orders: DataFrame, items: DataFrame, buyers: DataFrame, as_of=DEFAULT_RFM_AS_OF,
             tiles: int = 5, segments=FIVE_SEGMENT_RULES, default_segment: str = FIVE_SEGMENT_DEFAULT) -> DataFrame:
    """Recency, frequency and monetary quintiles per person over delivered
    orders (zero-value ones included), with a five-way segment.

    Ties in a measure are broken by ``customer_unique_id``, so equal values can
    score differently, as with SQL ``NTILE``.
    """
    return scored_people(rfm_base(orders, items, buyers), as_of, tiles, segments, default_segment)


def scored_people(spend: DataFrame, as_of=DEFAULT_RFM_AS_OF, tiles: int = 5, segments=FIVE_SEGMENT_RULES,
                  default_segment: str = FIVE_SEGMENT_DEFAULT) -> DataFrame:
    """The RFM mart from the result of :func:`spend_per_person`."""
    base = spend.withColumn(
        "recency_days",
        F.datediff(F.lit(dt.date.fromisoformat(str(as_of))), F.col("last_order_date")).cast("bigint"),
    )
    s = score_rfm(base, tiles)
    return s.select(
        "customer_unique_id", "last_order_date", "recency_days", "frequency",
        r("__monetary", 2).alias("monetary"),
        "r_score", "f_score", "m_score", "rfm_score",
        segment_by_rules(segments, default_segment).alias("segment"),
    )
