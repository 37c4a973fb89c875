"""Customer analyses: RFM scoring and segments, cohort retention, health card.

People are ``customer_unique_id`` (a buyer record is made per order).  RFM
quintiles use :func:`emporion.functions.ranking.exact_ntiles`, which matches
SQL ``NTILE`` over a global order without sending every person to one task.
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
    mean,
    money,
    month_start,
    pct,
    r,
)
from emporion.operators.marts import FIVE_SEGMENT_ORDER, fact_rfm, rfm_base, score_rfm, segment_by_rules

# The analysis's eight-way rules, in the format of FIVE_SEGMENT_RULES.
EIGHT_SEGMENT_RULES = (
    ("Champions", {"r": (4, None), "f": (4, None), "m": (4, None)}),
    ("Loyal Customers", {"r": (3, None), "f": (4, None)}),
    ("New Customers", {"r": (4, None), "f": (1, 1)}),
    ("Potential Loyalists", {"r": (3, None), "f": (2, 3), "m": (3, None)}),
    ("Cannot Lose Them", {"r": (None, 2), "f": (4, None), "m": (4, None)}),
    ("At Risk", {"r": (None, 2), "f": (3, None)}),
    ("Lost", {"r": (None, 2), "f": (None, 2)}),
)
EIGHT_SEGMENT_DEFAULT = "Needs Attention"


def rfm_customers(orders_raw: DataFrame, items_raw: DataFrame, buyers_raw: DataFrame,
                  anchor=None, tiles: int = 5, segments=EIGHT_SEGMENT_RULES,
                  default_segment: str = EIGHT_SEGMENT_DEFAULT) -> DataFrame:
    """Eight-segment RFM over valid orders of known people.

    Recency counts days to ``anchor``; by default the latest purchase date of
    any staged order, evaluated as a scalar subquery inside the same plan.
    Monetary is rounded to cents before scoring.
    """
    base = rfm_base(orders_raw, items_raw, buyers_raw, positive_only=True)
    if anchor is None:
        staged = orders_raw.filter(
            F.col("order_status").isNotNull() & ~F.col("order_status").isin("canceled", "unavailable")
        )
        anchor_col = staged.select(
            F.max(F.to_date(F.col("order_purchase_timestamp").try_cast("timestamp_ntz")))
        ).scalar()
    else:
        anchor_col = F.lit(dt.date.fromisoformat(str(anchor)))
    base = base.withColumns({
        "recency_days": F.datediff(anchor_col, F.col("last_order_date")).cast("bigint"),
        "__monetary": F.round("__monetary", 2),
    })
    s = score_rfm(base, tiles)
    return s.select(
        "customer_unique_id", "recency_days", "frequency",
        as_double("__monetary").alias("monetary"),
        "r_score", "f_score", "m_score", "rfm_score",
        segment_by_rules(segments, default_segment).alias("customer_segment"),
    )


def rfm_segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment: size, shares of people and revenue, mean recency,
    frequency and spend; highest revenue first."""
    money_ = F.col("monetary").cast("decimal(18,2)")
    s = scored.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency_days").alias("__rec"),
        F.avg(exact("frequency")).alias("__freq"),
        mean(money_).alias("__mon"),
        F.sum(money_).alias("__rev"),
    )
    everyone = Window.partitionBy()
    return s.select(
        "customer_segment",
        "customer_count",
        r(exact_pct(exact("customer_count"), exact(F.sum("customer_count").over(everyone))), 2).alias("customer_pct"),
        r("__rec", 1).alias("avg_recency_days"),
        r("__freq", 2).alias("avg_frequency"),
        r("__mon", 2).alias("avg_monetary_value"),
        r("__rev", 2).alias("total_segment_revenue"),
        r(exact_pct("__rev", F.sum("__rev").over(everyone)), 2).alias("revenue_pct"),
    ).orderBy(F.desc("total_segment_revenue"))


def _segment_position(seg="segment"):
    return F.array_position(F.array(*[F.lit(s) for s in FIVE_SEGMENT_ORDER]), F.col(seg)).cast("int")


def rfm_segment_points(rfm: DataFrame) -> DataFrame:
    """Per scored person with a segment: the measures, score and segment
    position, for a scatter plot."""
    return rfm.filter(F.col("segment").isNotNull()).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "rfm_score", "segment",
        _segment_position().alias("segment_position"),
    )


def rfm_segment_profile(rfm: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary per segment, each min-max scaled
    across the segments present (NULL when all segments are equal)."""
    s = rfm.groupBy("segment").agg(
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        mean(F.col("monetary").cast("decimal(18,2)")).alias("avg_monetary"),
    )
    everyone = Window.partitionBy()
    scaled = {}
    for src, dst in (("avg_recency_days", "scaled_recency"), ("avg_frequency", "scaled_frequency"),
                     ("avg_monetary", "scaled_monetary")):
        lo, hi = F.min(src).over(everyone), F.max(src).over(everyone)
        scaled[dst] = F.when(hi != lo, (F.col(src) - lo) / (hi - lo))
    return s.select("segment", "avg_recency_days", "avg_frequency", "avg_monetary",
                    *[v.alias(k) for k, v in scaled.items()])


def rfm_revenue_concentration(rfm: DataFrame) -> DataFrame:
    """Per segment in segment order: people and revenue with their shares."""
    m = F.col("monetary").cast("decimal(18,2)")
    s = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.sum(m).alias("__rev"))
    everyone = Window.partitionBy()
    return s.select(
        "segment",
        _segment_position().alias("segment_position"),
        "customers",
        r(exact_pct(exact("customers"), exact(F.sum("customers").over(everyone))), 1).alias("customer_share_pct"),
        as_double("__rev").alias("revenue"),
        r(exact_pct("__rev", F.sum("__rev").over(everyone)), 1).alias("revenue_share_pct"),
    ).orderBy("segment_position")


def cohort_retention(orders: DataFrame, periods: int = 12) -> DataFrame:
    """Per first-purchase month and months since: active people, cohort size
    and retention percentage (offset 0 is always 100).

    Orders are shuffled once, by person: each person's set of active months
    (at most one entry per calendar month, de-duplicated map-side) gives both
    the cohort (its earliest month) and the active offsets.
    """
    p = orders.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.collect_set(month_start("order_purchase_timestamp")).alias("__months")
    )
    o = p.select(F.array_min("__months").alias("cohort_month"), F.explode("__months").alias("__m"))
    o = o.withColumn(
        "months_since_first",
        ((F.year("__m") - F.year("cohort_month")) * 12 + F.month("__m") - F.month("cohort_month")).cast("int"),
    ).filter(F.col("months_since_first").between(0, periods - 1))
    a = o.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    a = a.withColumn("cohort_size", size)
    return a.select(
        "cohort_month", "months_since_first", "active_customers", "cohort_size",
        r(exact_pct(exact("active_customers"), exact("cohort_size")), 1).alias("retention_pct"),
    )


def cohort_matrix(retention: DataFrame, periods: int = 12) -> DataFrame:
    """One row per cohort: its size and ``Month 0`` .. ``Month n-1`` retention
    (NULL for a month without activity)."""
    p = retention.groupBy("cohort_month").pivot("months_since_first", list(range(periods))).agg(
        F.max("retention_pct")
    )
    sizes = retention.groupBy("cohort_month").agg(F.max("cohort_size").alias("cohort_size"))
    p = p.join(sizes, "cohort_month")
    return p.select(
        "cohort_month", "cohort_size",
        *[F.col(str(i)).alias(f"Month {i}") for i in range(periods)],
    )


def customer_health(orders: DataFrame, inactive_days: int = 90) -> DataFrame:
    """One row: people, repeat rate, mean lifetime value and churn-risk share
    (last purchase at least ``inactive_days`` before the latest purchase)."""
    anchor = orders.select(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    p = orders.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("order_value").alias("__ltv"),
        F.max(F.to_date("order_purchase_timestamp")).alias("__last"),
    )
    a = p.agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("__n") > 1).alias("__repeat"),
        mean("__ltv").alias("__avg_ltv"),
        count_where(F.datediff(anchor, F.col("__last")) >= inactive_days).alias("__churn"),
    )
    return a.select(
        "customers",
        pct("__repeat", "customers").alias("repeat_rate_pct"),
        F.col("__avg_ltv").alias("avg_lifetime_value"),
        pct("__churn", "customers").alias("churn_risk_pct"),
    )


__all__ = [
    "cohort_matrix", "cohort_retention", "customer_health",
    "fact_rfm", "rfm_customers", "rfm_revenue_concentration", "rfm_segment_points",
    "rfm_segment_profile", "rfm_segment_summary",
]


def repeat_purchase_survival(orders_stg: DataFrame, buyers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of people without a second order n days after their first.

    People without a second order are counted as waiting until the latest
    purchase date of any staged order.  One row per wait after which someone
    returned; the windows see one row per number of days.
    """
    latest = orders_stg.select(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    o = orders_stg.join(buyers.select("customer_id", "customer_unique_id"), "customer_id").filter(F.col("customer_unique_id").isNotNull())
    nth = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp"))
    # Spark drops later orders before the shuffle already.
    firsts = o.select("customer_unique_id", F.to_date("order_purchase_timestamp").alias("day"), nth.alias("nth")).filter("nth <= 2")
    waits = firsts.groupBy("customer_unique_id").agg(
        F.min("day").alias("first"), F.max(F.when(F.col("nth") == 2, F.col("day"))).alias("second")
    ).select(F.datediff(F.coalesce("second", latest), F.col("first")).cast("bigint").alias("days_since_first"), F.col("second").isNotNull().alias("back"))
    days = waits.groupBy("days_since_first").agg(F.count(F.lit(1)).alias("people"), count_where(F.col("back")).alias("returned"))
    longest_first, shortest_first = Window.orderBy(F.desc("days_since_first")), Window.orderBy("days_since_first")
    days = days.withColumn("at_risk", F.sum("people").over(longest_first))
    stay = 1 - F.col("returned") / F.col("at_risk")
    return days.withColumn("not_returned_share", F.product(stay).over(shortest_first)).filter("returned > 0").select(
        "days_since_first", "at_risk", "returned", "not_returned_share")


def customer_place_history(orders: DataFrame, buyers: DataFrame, items: DataFrame) -> DataFrame:
    """Periods during which each person ordered from one place, with their orders and value.

    A period begins with a person's first order and with each order whose zip
    differs from that of the order before, so a return to an old place is a new
    period.  ``valid_to`` is the start of the next one.  Orders of any status
    with a known person count.
    """
    value = items.groupBy("order_id").agg(F.sum(money("price") + money("freight_value")).alias("value"))
    o = orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").try_cast("timestamp_ntz").alias("at")).join(
        buyers.filter(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")),
        "customer_id").join(value, "order_id", "left")
    in_order = Window.partitionBy("customer_unique_id").orderBy("at", "order_id")
    moved = F.coalesce(~F.col("zip_code_prefix").eqNullSafe(F.lag("zip_code_prefix").over(in_order)) | (F.row_number().over(in_order) == 1), F.lit(True))
    periods = o.withColumn("moved", moved.cast("int")).withColumn("period_no", F.sum("moved").over(in_order)).groupBy("customer_unique_id", "period_no").agg(
        F.first("zip_code_prefix").alias("zip_code_prefix"), F.min("at").alias("valid_from"),
        F.count(F.lit(1)).alias("orders"), as_double(F.coalesce(F.sum("value"), F.lit(0))).alias("order_value"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("period_no"))
    last = F.lead("period_no").over(Window.partitionBy("customer_unique_id").orderBy("period_no")).isNull()
    return periods.select("customer_unique_id", "period_no", "zip_code_prefix", "valid_from", following.alias("valid_to"), last.alias("is_current"), "orders", "order_value")
