"""Staging: one cleaned, typed relation per raw table.

Each relation is one SELECT.  The function of its name runs it over DataFrames
and the warehouse build publishes the same text as a view over the raw tables.
Both are lazy, so Catalyst prunes unused columns at the Parquet scan and pushes
filters to the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.columns import COORD, MONEY, WHITESPACE, without_accents

# Order statuses left out of the staged orders.
EXCLUDED_STATUSES = ("canceled", "unavailable")
# Placeholder for a missing or untranslated product category.
UNCATEGORIZED = "uncategorized"


def _trimmed(column: str) -> str:
    return f"btrim({column}, '{''.join(f'\\u{ord(c):04x}' for c in WHITESPACE)}')"


def _padded_zip(column: str) -> str:
    return f"lpad({column}, greatest(5, length({column})), '0')"


def _rounded(value: str, digits: int) -> str:
    """Half away from zero, after fixing 12 decimals."""
    return f"CAST(round(CAST({value} AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


def _day(column: str) -> str:
    return f"CAST(try_cast({column} AS TIMESTAMP_NTZ) AS DATE)"


_EVENT_TIME = "timestampadd(MILLISECOND, `timestamp`, TIMESTAMP_NTZ'1970-01-01 00:00:00')"

CAMPAIGN_METRICS = f"""
    SELECT *,
      {_rounded(f"try_divide(CAST(revenue_attributed AS {MONEY}), CAST(spend AS {MONEY}))", 2)} AS roas,
      {_rounded(f"try_divide(CAST(spend AS {MONEY}), CAST(greatest(conversions, 1) AS DECIMAL(20,0)))", 2)} AS cpa,
      {_rounded("try_divide(CAST(clicks AS DECIMAL(20,0)) * 100, CAST(impressions AS DECIMAL(20,0)))", 2)} AS ctr
    FROM {{campaigns}}"""

#: SELECT of each staged relation; the names in braces are raw tables.
STAGED = {
    "stg_orders": f"""
        SELECT order_id, customer_id, order_status,
          try_cast(order_purchase_timestamp AS TIMESTAMP_NTZ) AS order_purchase_timestamp,
          try_cast(order_approved_at AS TIMESTAMP_NTZ) AS order_approved_at,
          try_cast(order_delivered_carrier_date AS TIMESTAMP_NTZ) AS order_delivered_carrier_date,
          try_cast(order_delivered_customer_date AS TIMESTAMP_NTZ) AS order_delivered_customer_date,
          try_cast(order_estimated_delivery_date AS TIMESTAMP_NTZ) AS order_estimated_delivery_date,
          CAST(datediff({_day("order_delivered_customer_date")}, {_day("order_estimated_delivery_date")}) AS BIGINT) AS delivery_delay_days,
          coalesce({_day("order_delivered_customer_date")} > {_day("order_estimated_delivery_date")}, false) AS is_late_delivery
        FROM {{shop_orders}} WHERE order_status NOT IN {EXCLUDED_STATUSES}""",
    "stg_order_items": f"""
        SELECT order_id, order_item_id, product_id, seller_id,
          try_cast(shipping_limit_date AS TIMESTAMP_NTZ) AS shipping_limit_date, price, freight_value,
          CAST(CAST(price AS {MONEY}) + CAST(freight_value AS {MONEY}) AS DOUBLE) AS item_total_value
        FROM {{order_items}}""",
    "stg_customers": f"""
        SELECT customer_id, customer_unique_id,
          {_padded_zip("CAST(customer_zip_code_prefix AS STRING)")} AS customer_zip_code_prefix,
          lower({_trimmed("customer_city")}) AS customer_city, upper({_trimmed("customer_state")}) AS customer_state
        FROM {{buyers}}""",
    "stg_sellers": f"""
        SELECT seller_id,
          {_padded_zip("CAST(seller_zip_code_prefix AS STRING)")} AS seller_zip_code_prefix,
          lower({_trimmed("seller_city")}) AS seller_city, upper({_trimmed("seller_state")}) AS seller_state
        FROM {{sellers}}""",
    "stg_products": f"""
        SELECT product_id,
          coalesce(p.product_category_name, '{UNCATEGORIZED}') AS product_category_name_pt,
          coalesce(t.product_category_name_english, '{UNCATEGORIZED}') AS product_category_name_en,
          product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
          product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
        FROM {{products}} p LEFT JOIN {{category_translation}} t ON p.product_category_name = t.product_category_name""",
    "stg_order_payments": """
        SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
        FROM {order_payments} WHERE payment_type <> 'not_defined'""",
    "stg_order_reviews": """
        SELECT review_id, order_id, review_score, review_comment_message,
          try_cast(review_answer_timestamp AS TIMESTAMP_NTZ) AS review_answer_timestamp
        FROM {order_reviews}""",
    "stg_geolocation": f"""
        SELECT {_padded_zip("CAST(geolocation_zip_code_prefix AS STRING)")} AS zip_code_prefix,
          {_rounded("lat", 6)} AS latitude, {_rounded("lng", 6)} AS longitude
        FROM (SELECT geolocation_zip_code_prefix, avg(CAST(geolocation_lat AS {COORD})) AS lat, avg(CAST(geolocation_lng AS {COORD})) AS lng
          FROM {{geolocation}} GROUP BY geolocation_zip_code_prefix)""",
    "stg_events": f"""
        SELECT visitorid AS visitor_id, lower({_trimmed("event")}) AS event_type, itemid AS item_id,
          {_EVENT_TIME} AS event_datetime, CAST({_EVENT_TIME} AS DATE) AS event_date
        FROM {{web_events}}""",
    "stg_marketing": f"""
        SELECT try_cast(campaign_month AS DATE) AS campaign_month, channel, spend, impressions, clicks, conversions,
          revenue_attributed, roas, cpa, ctr
        FROM ({CAMPAIGN_METRICS})""",
}


def is_staged(status_col="order_status", exclude=EXCLUDED_STATUSES):
    s = F.col(status_col)
    return s.isNotNull() & ~s.isin(list(exclude))


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with a known, kept status, typed times, signed delay and late flag.

    The delay compares calendar dates, so delivery at 23:59 on the estimated
    day is on time; undelivered orders have a NULL delay and are not late.
    """
    return orders.sparkSession.sql(STAGED["stg_orders"], shop_orders=orders)


def stg_order_items(items: DataFrame) -> DataFrame:
    """Typed item lines with ``item_total_value`` = price + freight."""
    return items.sparkSession.sql(STAGED["stg_order_items"], order_items=items)


def stg_customers(buyers: DataFrame, fold_accents: bool = False) -> DataFrame:
    """Buyer records with a padded zip, trimmed lower-case city and upper-case state."""
    c = buyers.sparkSession.sql(STAGED["stg_customers"], buyers=buyers)
    return c.withColumn("customer_city", without_accents("customer_city")) if fold_accents else c


def stg_sellers(sellers: DataFrame, fold_accents: bool = False) -> DataFrame:
    """Sellers cleaned like buyers."""
    s = sellers.sparkSession.sql(STAGED["stg_sellers"], sellers=sellers)
    return s.withColumn("seller_city", without_accents("seller_city")) if fold_accents else s


def stg_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with local and English category names, each defaulting on its own.

    The translation table is a short list of category keys; Spark's size
    check broadcasts it, so the product table is not shuffled for the lookup.
    """
    return products.sparkSession.sql(STAGED["stg_products"], products=products, category_translation=translation)


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payments whose type is known (not NULL, not ``not_defined``)."""
    return payments.sparkSession.sql(STAGED["stg_order_payments"], order_payments=payments)


def stg_order_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows without title and creation date; repeats are kept."""
    return reviews.sparkSession.sql(STAGED["stg_order_reviews"], order_reviews=reviews)


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """One centroid per zip prefix, every recorded point counted.

    Coordinates are averaged as 15-decimal numbers so the 6-decimal result is
    independent of how the points are partitioned.
    """
    return geolocation.sparkSession.sql(STAGED["stg_geolocation"], geolocation=geolocation)


def stg_events(events: DataFrame) -> DataFrame:
    """Typed clickstream rows: visitor, standardised type, item, time and day."""
    return events.sparkSession.sql(STAGED["stg_events"], web_events=events)


def campaign_metrics(campaigns: DataFrame) -> DataFrame:
    """Campaign rows plus ROAS, CPA and CTR, each rounded to cents.

    ``roas`` is NULL without spend, ``cpa`` divides by at least one
    conversion, ``ctr`` is a percentage and NULL without impressions.
    """
    return campaigns.sparkSession.sql(CAMPAIGN_METRICS, campaigns=campaigns)


def stg_marketing(campaigns: DataFrame) -> DataFrame:
    """Typed campaign rows (month as a date) with ROAS, CPA and CTR."""
    return campaigns.sparkSession.sql(STAGED["stg_marketing"], campaigns=campaigns)
