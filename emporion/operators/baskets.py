"""Products that are bought together: frequent sets in the orders' baskets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.ranking import materialize


def products_bought_together(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Rules "who buys these products buys that one too", from item lines.

    An order's basket holds its distinct products.  Every set of two or more
    products that ``min_orders`` baskets contain gives one rule per product in
    it, with support (share of all baskets), confidence (share of the baskets
    with the other products) and lift (against the product's overall share).

    Products in too few baskets, and baskets that keep fewer than two, cannot
    form a set and are left out first; Spark's parallel FP-growth finds the sets.
    """
    baskets = items.select("order_id", "product_id").distinct()
    total = baskets.select("order_id").distinct().count()
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    shared = materialize(
        baskets.join(single, "product_id", "left_semi").groupBy("order_id").agg(F.collect_list("product_id").alias("items")).filter(F.size("items") > 1).select("items"))
    # Half an order less keeps the bound clear of rounding.
    support = (min_orders - 0.5) / max(shared.count(), min_orders)
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=0.0).fit(shared).freqItemsets
    sets = materialize(found.filter(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("order_count")))
    known = sets.select(F.array_join("items", ",").alias("if_products"), F.col("order_count").alias("if_count")).union(single.select("product_id", "n"))
    rules = sets.select(F.explode("items").alias("then_product"), "items", "order_count").withColumn(
        "if_products", F.array_join(F.array_remove("items", F.col("then_product")), ","))
    rules = rules.join(known, "if_products").join(single.select(F.col("product_id").alias("then_product"), F.col("n").alias("then_count")), "then_product")
    confidence = F.col("order_count") / F.col("if_count")
    return rules.select(
        "if_products", "then_product", "order_count", (F.col("order_count") / F.lit(total)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("then_count") / F.lit(total))).alias("lift"))
