"""Intermediate roll-ups: payments per order, enriched orders, customer history,
visitor-day funnel.

Every child table is aggregated to the order grain *before* it is joined, so
an order with two items and two payments never doubles a total.  The item and
payment aggregates come out hash-partitioned by ``order_id``, which the
following joins on ``order_id`` reuse without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.columns import MONEY, as_double, money


INT_ORDERS_ENRICHED_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_state", "customer_city",
    "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "delivery_delay_days", "is_late_delivery", "item_count",
    "total_product_value", "total_freight_value", "total_order_value", "total_payment_value",
    "primary_payment_type", "max_installments", "is_split_payment",
)

# Per person: order history and the place of the latest order by purchase time
# (ties to the highest order id).  Every order is one row, so rows are orders.
CUSTOMER_HISTORY = """(
        SELECT customer_unique_id,
          max_by(struct(customer_state, customer_city, customer_zip_code_prefix), struct(order_purchase_timestamp, order_id)) AS home,
          count(*) AS total_orders, CAST(sum(order_value) AS DOUBLE) AS lifetime_value,
          try_divide(CAST(sum(order_value) AS DOUBLE), CAST(count(order_value) AS DOUBLE)) AS avg_order_value,
          min(order_purchase_timestamp) AS first_order_date, max(order_purchase_timestamp) AS last_order_date,
          CAST(datediff(max(order_purchase_timestamp), min(order_purchase_timestamp)) AS BIGINT) AS customer_lifespan_days,
          count(*) > 1 AS is_repeat_customer
        FROM {orders} WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id)"""

#: SELECT of each intermediate relation; the names in braces are staged relations,
#: and ``orders`` is the order table of :func:`enriched_orders`.
INTERMEDIATE = {
    "int_order_payments": f"""
        SELECT order_id, CAST(sum(CAST(payment_value AS {MONEY})) AS DOUBLE) AS total_payment_value,
          count(DISTINCT payment_sequential) AS payment_method_count, max(payment_installments) AS max_installments,
          mode(payment_type, true) AS primary_payment_type, count(DISTINCT payment_sequential) > 1 AS is_split_payment
        FROM {{stg_order_payments}} GROUP BY order_id""",
    "int_orders_enriched": f"SELECT {', '.join(INT_ORDERS_ENRICHED_COLUMNS)} FROM {{orders}}",
    "int_customer_orders": """
        SELECT customer_unique_id, home.customer_state, home.customer_city, total_orders, lifetime_value, avg_order_value,
          first_order_date, last_order_date, customer_lifespan_days, is_repeat_customer
        FROM """ + CUSTOMER_HISTORY,
    "int_funnel_events": """
        SELECT visitor_id, event_date, count_if(event_type = 'view') AS view_count,
          count_if(event_type = 'addtocart') AS addtocart_count, count_if(event_type = 'transaction') AS transaction_count,
          max(CASE event_type WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 ELSE 0 END) AS max_funnel_stage
        FROM {stg_events} GROUP BY visitor_id, event_date""",
}


def int_order_payments(payments_stg: DataFrame) -> DataFrame:
    """Per order: total paid, distinct payment sequences, most installments,
    most frequent type (ties to the alphabetically first) and a split flag."""
    return payments_stg.sparkSession.sql(INTERMEDIATE["int_order_payments"], stg_order_payments=payments_stg)


def order_item_totals(items_stg: DataFrame) -> DataFrame:
    """Per order: line count, exact product, freight and order value, and the
    seller of the lowest line number (``first_seller_id``)."""
    return items_stg.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(money("price")).alias("__product"),
        F.sum(money("freight_value")).alias("__freight"),
        F.min_by("seller_id", "order_item_id").alias("first_seller_id"),
    )


def order_value(items: DataFrame) -> DataFrame:
    """Per order with lines: ``order_value`` (exact decimal sum of price + freight)."""
    return items.groupBy("order_id").agg(
        F.sum(money("price") + money("freight_value")).alias("order_value")
    )


def enriched_orders(
    orders_stg: DataFrame,
    items_stg: DataFrame,
    customers_stg: DataFrame | None,
    payments_int: DataFrame | None,
    review_scores: DataFrame | None = None,
) -> DataFrame:
    """Staged orders with item totals and, when given, payment summary, mean
    review score and buyer, plus the internal columns later marts need (exact
    ``order_value``, ``first_seller_id``, buyer zip).  Orders without lines
    get zero totals.

    All joins on ``order_id`` come first, so they share one partitioning of
    the orders; the buyer join on ``customer_id`` comes last.  Parts an
    analysis does not need are passed as None and their joins are skipped.
    """
    totals = order_item_totals(items_stg)
    o = orders_stg.join(totals, "order_id", "left")
    if payments_int is not None:
        o = o.join(payments_int, "order_id", "left")
    if review_scores is not None:
        o = o.join(review_scores, "order_id", "left")
    if customers_stg is not None:
        o = o.join(customers_stg, "customer_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    product = F.coalesce(F.col("__product"), zero)
    freight = F.coalesce(F.col("__freight"), zero)
    return o.withColumns({
        "item_count": F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint"),
        "total_product_value": as_double(product),
        "total_freight_value": as_double(freight),
        "order_value": product + freight,
        "total_order_value": as_double(product + freight),
    }).drop("__product", "__freight")


def int_orders_enriched(
    orders_stg: DataFrame, items_stg: DataFrame, customers_stg: DataFrame, payments_int: DataFrame
) -> DataFrame:
    """One row per staged order joined to its buyer, item totals and payments."""
    e = enriched_orders(orders_stg, items_stg, customers_stg, payments_int)
    return e.select(*INT_ORDERS_ENRICHED_COLUMNS)


def customer_history(orders: DataFrame) -> DataFrame:
    """Per person: order history plus the place and buyer zip of their latest order.
    Orders without a person are left out."""
    return orders.sparkSession.sql(f"SELECT home.*, * EXCEPT (home) FROM {CUSTOMER_HISTORY}", orders=orders)


def int_customer_orders(orders: DataFrame) -> DataFrame:
    """Per person order history with a home place (latest order's state and city)."""
    return orders.sparkSession.sql(INTERMEDIATE["int_customer_orders"], orders=orders)


def int_funnel_events(events_stg: DataFrame) -> DataFrame:
    """Per visitor and day: views, cart adds, purchases and the deepest stage.

    Partial aggregation on the map side collapses a crawler's millions of rows
    per day before the shuffle, so a hot visitor does not load one task.
    """
    return events_stg.sparkSession.sql(INTERMEDIATE["int_funnel_events"], stg_events=events_stg)
