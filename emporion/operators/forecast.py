"""Forecast of late deliveries from what is known when an order is placed.

A logistic regression learns from orders that have arrived.  Sellers, products'
categories and places enter as hashed names, so the model's size is fixed however
many there are, and a name with few orders stays close to the average.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.columns import count_where
from emporion.operators.operations import great_circle_km, half_chord_squared
from emporion.operators.staging import is_staged

#: What the model sees of an order. Numbers are scaled to a spread of about one, and 0 is usual.
NUMBERS = ["promised", "distance", "lines", "weight"]
NAMES = ["category", "seller", "seller_state", "buyer_state", "weekday"]
WIDTH = 1 << 16
#: Standard deviation expected of the model's weights before any order is seen.
SPREAD = 0.5
#: Orders that one task learns from.
ROWS_PER_TASK = 1_000_000


def _one_per_key(table: DataFrame, key: str, *columns: str) -> DataFrame:
    return table.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")


def orders_at_purchase(orders: DataFrame, items_stg: DataFrame, products: DataFrame, customers_stg: DataFrame, sellers_stg: DataFrame,
                       geolocation_stg: DataFrame, radius_km: float = 6371.0) -> DataFrame:
    """Per raw order: what was known at purchase, when it was bought and delivered, and ``was_late``.

    The dearest line stands for an order of several.  Traits of an order without
    lines, buyer or place are NULL.  ``was_late`` compares calendar dates and is
    NULL without a delivery time.
    """
    bought, delivered, estimated = (F.col(x).try_cast("timestamp_ntz") for x in (
        "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"))
    o = orders.select(
        "order_id", "customer_id", is_staged().alias("staged"), bought.alias("bought"), delivered.alias("delivered"),
        (F.to_date(delivered) > F.to_date(estimated)).alias("was_late"),
        (F.timestamp_diff("HOUR", bought, estimated) / (7 * 24) - 3.5).alias("promised"),
        F.date_format(bought, "E").alias("weekday"))
    main = F.max(F.struct("price", "product_id", "seller_id")).alias("main")
    lines = items_stg.groupBy("order_id").agg(F.log(F.count(F.lit(1))).alias("lines"), main).select(
        "order_id", "lines", "main.product_id", F.col("main.seller_id").alias("seller"))
    grams = F.coalesce(F.col("product_weight_g").cast("double"), F.lit(1000.0))
    goods = products.select("product_id", F.col("product_category_name").alias("category"), (F.log1p(grams) / 2 - 3.5).alias("weight"))
    buyers = customers_stg.select("customer_id", F.col("customer_state").alias("buyer_state"), F.col("customer_zip_code_prefix").alias("buyer_zip"))
    shops = sellers_stg.select(F.col("seller_id").alias("seller"), "seller_state", F.col("seller_zip_code_prefix").alias("seller_zip"))
    o = o.join(lines, "order_id", "left")
    for key, table in (("product_id", goods), ("customer_id", buyers), ("seller", shops)):
        o = o.join(_one_per_key(table, key, *(x for x in table.columns if x != key)), key, "left")
    for side in ("buyer", "seller"):
        o = o.join(geolocation_stg.select(
            F.col("zip_code_prefix").alias(f"{side}_zip"), F.radians("latitude").alias(f"{side}_lat"), F.radians("longitude").alias(f"{side}_lng")),
            f"{side}_zip", "left")
    chord = half_chord_squared("seller", "buyer")
    distance = F.when(chord.isNotNull(), great_circle_km(chord, radius_km) / 1000 - 1)
    return o.withColumn("distance", distance).select("order_id", "staged", "bought", "delivered", "was_late", *NUMBERS, *NAMES)


def learn_lateness(traits: DataFrame, cutoff: str, settle_days: int = 60, usual_share: float = 0.05) -> PipelineModel:
    """A model of ``was_late``, from orders delivered before ``cutoff``.

    Of orders bought in the last ``settle_days`` only the quick ones have arrived,
    which would make deliveries look better than they are, so these teach nothing.
    One imagined order that is late by ``usual_share`` gives a model without any
    orders, or without late ones, a sensible answer.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    settled = F.col("bought") < end - F.make_dt_interval(F.lit(settle_days))
    known = traits.where((F.col("delivered") < end) & settled & F.col("was_late").isNotNull()).select(
        "order_id", F.col("was_late").cast("double").alias("late"), F.lit(1.0).alias("weight_of_row"), *NUMBERS, *NAMES)
    n = known.count()
    usual = known.sparkSession.createDataFrame([(1.0, usual_share), (0.0, 1 - usual_share)], "late double, weight_of_row double")
    # A fixed order of rows, so that the same orders always give the same model.
    rows = known.unionByName(usual, allowMissingColumns=True).repartition(n // ROWS_PER_TASK + 1, "order_id").sortWithinPartitions(
        "order_id", "late", *NUMBERS, *NAMES)
    return Pipeline(stages=[
        FeatureHasher(inputCols=NUMBERS + NAMES, outputCol="features", numFeatures=WIDTH),
        LogisticRegression(labelCol="late", weightCol="weight_of_row", regParam=1 / ((n + 1) * SPREAD**2), standardization=False, tol=1e-9),
    ]).fit(rows)


def forecast_lateness(traits: DataFrame, model: PipelineModel, cutoff: str) -> DataFrame:
    """Per staged order bought at or after ``cutoff``: its probability to arrive late, and whether it did."""
    new = traits.where(F.col("staged") & (F.col("bought") >= F.lit(cutoff).cast("timestamp_ntz")))
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("late_probability"), "was_late")


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row on the orders whose outcome is known.

    ``ranked_right`` is the share of pairs of a late and a timely order in which the
    late one had the higher probability, ties counting half; NULL without such pairs.
    """
    known = forecast.where("was_late IS NOT NULL").select("late_probability", F.col("was_late").cast("double").alias("label"))
    total = known.agg(
        F.count(F.lit(1)).alias("orders"), count_where(F.col("label") == 1).cast("bigint").alias("late_orders"),
        F.avg("label").alias("late_share"), F.avg("late_probability").alias("mean_probability"))
    counts = total.first()
    ranked = None
    if counts.late_orders and counts.late_orders < counts.orders:
        ranked = BinaryClassificationEvaluator(rawPredictionCol="late_probability", numBins=0).evaluate(known)
    return known.sparkSession.createDataFrame([(*counts, ranked)], "orders bigint, late_orders bigint, late_share double, mean_probability double, ranked_right double")
