"""Names of places: spellings that mean the same city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.columns import strip, without_marks


def city_name_variants(places: list[DataFrame], max_edits: int = 1) -> DataFrame:
    """Spellings of cities with a more common variant in their state, and the most common one.

    ``places`` are tables of state and city.  Spellings are variants if at most
    ``max_edits`` letters added, dropped or replaced turn one into the other, accents
    aside.  Such spellings share a form with at most that many letters dropped, so
    only spellings that meet in one are compared.
    """
    named = reduce(DataFrame.union, places).toDF("state", "city").select(F.upper(strip("state")).alias("state"), F.lower(strip("city")).alias("city"))
    cities = named.filter("state IS NOT NULL AND city IS NOT NULL").groupBy("state", "city").agg(F.count(F.lit(1)).alias("city_rows"))
    cities = cities.withColumn("bare", without_marks("city"))
    forms = F.array("bare")
    for _ in range(max_edits):
        forms = F.array_distinct(F.flatten(F.transform(forms, lambda x: F.array_append(
            F.transform(F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))), lambda i: F.concat(F.left(x, i - 1), F.substring(x, i + 1, F.length(x)))), x))))
    keyed = cities.withColumn("form", F.explode(forms))
    other = keyed.select("state", "form", *(F.col(x).alias(f"common_{x}") for x in ("city", "city_rows", "bare")))
    more_common = (F.col("common_city_rows") > F.col("city_rows")) | ((F.col("common_city_rows") == F.col("city_rows")) & (F.col("common_city") < F.col("city")))
    edits = F.levenshtein("bare", "common_bare")
    best = F.min(F.struct((-F.col("common_city_rows")).alias("rank"), F.col("common_city").alias("city"), edits.alias("edits"))).alias("best")
    return keyed.join(other, ["state", "form"]).filter(more_common & (edits <= max_edits)).groupBy("state", "city", "city_rows").agg(best).select(
        "state", "city", "city_rows", F.col("best.city").alias("common_city"), (-F.col("best.rank")).alias("common_rows"), "best.edits")
