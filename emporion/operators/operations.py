"""Operations analyses: order lifecycle lead times, seller performance and the
payment mix.

Inputs are staged relations; every result is grouped per month, seller or
payment type, with map-side partial aggregation, so large sellers and busy
months never load one task with raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporion.functions.columns import count_where, exact, exact_pct, exact_ratio, money, month_start, r
from emporion.functions.ranking import materialize


def _seconds_between(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def delivery_lead_times(orders_stg: DataFrame) -> DataFrame:
    """Per purchase month over delivered orders: how long approval, hand-over
    to the carrier and delivery took, the mean signed delay against the
    estimate and the late percentage.

    Durations are exact second differences between the recorded times,
    averaged over the orders that have both times and shown in hours
    (approval) or days (the rest), rounded to cents.
    """
    d = orders_stg.filter(F.col("order_status") == "delivered")
    spans = {
        "approval": _seconds_between("order_purchase_timestamp", "order_approved_at"),
        "carrier": _seconds_between("order_purchase_timestamp", "order_delivered_carrier_date"),
        "customer": _seconds_between("order_purchase_timestamp", "order_delivered_customer_date"),
    }
    aggs = [F.count(F.lit(1)).alias("delivered_orders")]
    for name, secs in spans.items():
        aggs += [F.sum(secs).alias(f"__{name}_s"), F.count(secs).alias(f"__{name}_n")]
    aggs += [
        F.sum("delivery_delay_days").alias("__delay_s"),
        F.count("delivery_delay_days").alias("__delay_n"),
        count_where(F.col("is_late_delivery")).alias("__late"),
    ]
    m = d.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(*aggs)
    return m.select(
        "month",
        "delivered_orders",
        r(exact_ratio(exact("__approval_s"), exact("__approval_n") * 3600), 2).alias("avg_approval_hours"),
        r(exact_ratio(exact("__carrier_s"), exact("__carrier_n") * 86400), 2).alias("avg_days_to_carrier"),
        r(exact_ratio(exact("__customer_s"), exact("__customer_n") * 86400), 2).alias("avg_days_to_customer"),
        r(exact_ratio("__delay_s", "__delay_n"), 2).alias("avg_delay_days"),
        r(exact_pct("__late", "delivered_orders"), 2).alias("late_delivery_pct"),
    )


def seller_performance(orders: DataFrame, items_stg: DataFrame, sellers_stg: DataFrame) -> DataFrame:
    """Per seller over item lines of staged orders: orders, lines, revenue
    with freight, the share of its orders delivered late and the mean review
    score of its reviewed orders; with the seller's cleaned state.

    ``orders`` are staged orders with ``is_late_delivery`` and the order's
    mean ``review_score``.  Lines are first rolled up per (seller, order), so
    distinct orders need no distinct aggregate, and the three large sellers
    are combined map-side.
    """
    o = orders.select("order_id", "is_late_delivery", "review_score")
    lines = items_stg.select("order_id", "seller_id", (money("price") + money("freight_value")).alias("__v"))
    per_order = lines.join(o, "order_id", "inner").groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.sum("__v").alias("__v"),
        F.max(F.col("is_late_delivery").cast("int")).alias("__late"),
        F.max("review_score").alias("__score"),
    )
    s = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("__lines").alias("items"),
        F.sum("__v").alias("__rev"),
        F.sum("__late").alias("__late"),
        F.sum("__score").alias("__score_sum"),
        F.count("__score").alias("__score_n"),
    )
    places = sellers_stg.select("seller_id", "seller_state")
    s = s.join(places, "seller_id", "left")
    return s.select(
        "seller_id",
        "seller_state",
        "orders",
        F.col("items").cast("bigint").alias("items"),
        r("__rev", 2).alias("revenue"),
        r(exact_pct("__late", "orders"), 2).alias("late_orders_pct"),
        r(exact_ratio("__score_sum", "__score_n"), 2).alias("avg_review_score"),
    )


def payment_mix(payments_stg: DataFrame) -> DataFrame:
    """Per known payment type: payments, distinct orders, value, share of
    all value and mean installments."""
    p = payments_stg.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(money("payment_value")).alias("__v"),
        F.sum("payment_installments").alias("__inst"),
    )
    total = F.sum("__v").over(Window.partitionBy())
    return p.select(
        "payment_type",
        "payments",
        "orders",
        r("__v", 2).alias("total_value"),
        r(exact_pct("__v", total), 2).alias("value_share_pct"),
        r(exact_ratio("__inst", "payments"), 2).alias("avg_installments"),
    )


def half_chord_squared(a: str, b: str):
    """Square of half the straight line between two places on a unit sphere, from ``<a>_lat`` and so on in radians."""
    half = [F.sin((F.col(f"{a}_{x}") - F.col(f"{b}_{x}")) / 2) for x in ("lat", "lng")]
    return half[0] * half[0] + F.cos(f"{a}_lat") * F.cos(f"{b}_lat") * half[1] * half[1]


def great_circle_km(half_chord_squared, radius_km: float):
    """Great-circle distance."""
    return 2 * radius_km * F.asin(F.sqrt(F.least(half_chord_squared, F.lit(1.0))))


def delivery_by_distance(orders_stg: DataFrame, items_stg: DataFrame, customers_stg: DataFrame, sellers_stg: DataFrame,
                         geolocation_stg: DataFrame, band_km: int = 500, radius_km: float = 6371.0) -> DataFrame:
    """Per distance band between seller and buyer, over the lines of delivered
    orders: lines, mean freight, mean days to delivery and late share.  Lines
    with an unknown place form the band NULL.

    Lines are rolled up by buyer zip and seller before they meet the sellers
    and the places, so a large seller weighs no more than its buyers' zips.
    """
    delivered = orders_stg.filter((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    o = delivered.join(customers_stg.select("customer_id", "customer_zip_code_prefix"), "customer_id", "left").select(
        "order_id", F.col("customer_zip_code_prefix").alias("buyer_zip"), "is_late_delivery",
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")).alias("days"),
    )
    lines = items_stg.select("order_id", "seller_id", "freight_value").join(o, "order_id").groupBy("buyer_zip", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), count_where(F.col("is_late_delivery")).alias("late"),
        F.sum(money("freight_value")).alias("freight"), F.count("freight_value").alias("freights"),
        F.sum("days").alias("days"), F.count("days").alias("timed"),
    )
    lines = lines.join(sellers_stg.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")), "seller_id", "left")
    for side in ("buyer", "seller"):
        place = geolocation_stg.select(
            F.col("zip_code_prefix").alias(f"{side}_zip"),
            F.radians("latitude").alias(f"{side}_lat"), F.radians("longitude").alias(f"{side}_lng"))
        lines = lines.join(place, f"{side}_zip", "left")
    chord = half_chord_squared("seller", "buyer")
    km = great_circle_km(chord, radius_km)
    # least() skips NULL, so an unknown place must be told apart first.
    band = F.when(chord.isNotNull(), F.floor(km / band_km) * band_km)
    return lines.groupBy(band.cast("bigint").alias("band_start_km")).agg(
        F.sum("lines").alias("order_lines"),
        exact_ratio(F.sum("freight"), F.sum("freights")).alias("avg_freight_value"),
        exact_ratio(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
        exact_pct(F.sum("late"), F.sum("lines")).alias("late_delivery_pct"),
    )


def nearest_sellers(buyers: DataFrame, sellers: DataFrame, geolocation_stg: DataFrame, k: int = 5,
                    first_reach_km: float = 50.0, radius_km: float = 6371.0) -> DataFrame:
    """For every buyer zip with a known place, the ``k`` closest sellers, ties by seller_id.

    Places are looked up in a grid of cubes around the globe, which knows no
    poles or date line.  Whatever lies within one cube's side of a zip is in the
    27 cubes around it.  Zips with fewer than ``k`` sellers that near go on with
    a coarser grid, up to one that holds the whole globe.
    """
    lat, lng = F.radians("latitude"), F.radians("longitude")
    places = geolocation_stg.select(
        F.col("zip_code_prefix").cast("bigint").alias("zip"), lat.alias("lat"), lng.alias("lng"),
        F.array(F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)).alias("point"))
    # Of the sellers in one zip only the first k can matter.
    nth = F.row_number().over(Window.partitionBy("zip").orderBy("seller_id"))
    shops = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).withColumn("nth", nth).filter(F.col("nth") <= k)
    shops = materialize(shops.groupBy("zip").agg(F.collect_list("seller_id").alias("sellers")).join(places, "zip").select(
        "sellers", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"), "point"))
    open_zips = materialize(buyers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(places, "zip").select(
        "zip", F.col("lat").alias("buyer_lat"), F.col("lng").alias("buyer_lng"), "point"))
    results, reach = [], first_reach_km / radius_km
    while True:
        everywhere = reach > 2

        def cube(shift=None):
            parts = [F.floor(F.col("point")[i] / reach) + (0 if shift is None else shift[i]) for i in range(3)]
            return F.struct(*(x.cast("bigint").alias(f"c{i}") for i, x in enumerate(parts)))

        around = F.array(*(cube((x, y, z)) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
        pairs = open_zips.withColumn("cube", F.explode(around)).drop("point").join(shops.withColumn("cube", cube()).drop("point"), "cube")
        pairs = pairs.withColumn("chord", half_chord_squared("seller", "buyer")).filter(F.lit(everywhere) | (F.sqrt("chord") * 2 <= reach * (1 - 1e-9)))
        near = pairs.select("zip", great_circle_km(F.col("chord"), radius_km).alias("distance_km"), F.explode("sellers").alias("seller_id"))
        rank = F.row_number().over(Window.partitionBy("zip").orderBy("distance_km", "seller_id"))
        near = near.withColumn("seller_rank", rank).filter(F.col("seller_rank") <= k)
        if not everywhere:
            near = near.withColumn("found", F.count(F.lit(1)).over(Window.partitionBy("zip"))).filter(F.col("found") == k).drop("found")
        results.append(materialize(near.select(F.col("zip").alias("zip_code_prefix"), "seller_rank", "seller_id", "distance_km")))
        open_zips = materialize(open_zips.join(results[-1].select(F.col("zip_code_prefix").alias("zip")).distinct(), "zip", "left_anti"))
        if everywhere or not open_zips.take(1):
            return reduce(DataFrame.union, results)
        reach *= 4
