"""Marketing analyses over campaign rows (one per month and channel).

Inputs carry the per-row ratios of :func:`emporion.operators.staging.campaign_metrics`
(``roas``, ``cpa``, ``ctr``, each already rounded to cents).  Per-channel
results are small; windows over channels or months are bounded by the number
of channels and months, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporion.functions.columns import as_double, exact, exact_pct, exact_ratio, mean, money, r, ratio
from emporion.operators.marts import performance_tier


def _channel_sums(campaigns: DataFrame) -> DataFrame:
    return campaigns.groupBy("channel").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(money("spend")).alias("__spend"),
        F.sum(money("revenue_attributed")).alias("__rev"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        mean(F.col("roas").cast("decimal(20,2)")).alias("__avg_roas"),
        mean(F.col("ctr").cast("decimal(20,2)")).alias("__avg_ctr"),
        mean(F.col("cpa").cast("decimal(20,2)")).alias("__avg_cpa"),
        F.sum(F.col("roas").cast("decimal(20,2)")).alias("__sum_roas"),
        F.min("cpa").alias("__min_cpa"),
        F.max("cpa").alias("__max_cpa"),
    )


def _blended():
    """Blended ROAS and CPA: ratios of the channel sums."""
    roas = exact_ratio("__rev", "__spend")
    cpa = exact_ratio("__spend", exact("total_conversions"))
    return roas, cpa


def channel_performance(campaigns: DataFrame) -> DataFrame:
    """Per channel: spend, revenue, blended and mean ROAS, blended CPA, mean
    CTR, volume totals and a rank on unrounded blended ROAS."""
    s = _channel_sums(campaigns)
    roas, cpa = _blended()
    s = s.withColumn("__broas", roas)
    return s.select(
        "channel",
        F.col("__rows").alias("months_active"),
        r("__spend", 2).alias("total_spend"),
        r("__rev", 2).alias("total_revenue"),
        r("__broas", 2).alias("blended_roas"),
        r(cpa, 2).alias("blended_cpa"),
        r("__avg_roas", 2).alias("avg_monthly_roas"),
        r("__avg_ctr", 3).alias("avg_ctr"),
        "total_impressions",
        "total_clicks",
        "total_conversions",
        F.rank().over(Window.orderBy(F.desc_nulls_last("__broas"))).cast("int").alias("efficiency_rank"),
    )


def channel_monthly_trend(campaigns: DataFrame) -> DataFrame:
    """Per channel and month: ROAS, change from the channel's previous month,
    running spend and the ROAS rank within the month."""
    m = campaigns.select(
        F.col("campaign_month").try_cast("date").alias("campaign_month"),
        "channel", "spend", "revenue_attributed", "roas", "cpa", "conversions",
        performance_tier("roas").alias("performance_tier"),
    )
    by_channel = Window.partitionBy("channel").orderBy("campaign_month")
    prev = F.lag("roas").over(by_channel)
    running = F.sum(money("spend")).over(by_channel.rowsBetween(Window.unboundedPreceding, 0))
    rank = F.rank().over(Window.partitionBy("campaign_month").orderBy(F.desc_nulls_last("roas")))
    m = m.withColumns({"prev_month_roas": prev, "__cum": running, "monthly_roas_rank": rank.cast("int")})
    return m.select(
        "campaign_month", "channel", "spend", "revenue_attributed", "roas", "cpa", "conversions",
        "performance_tier", "prev_month_roas",
        r(F.col("roas").cast("decimal(20,2)") - F.col("prev_month_roas").cast("decimal(20,2)"), 2).alias("roas_change"),
        as_double("__cum").alias("cumulative_spend"),
        "monthly_roas_rank",
    )


def budget_allocation(campaigns: DataFrame) -> DataFrame:
    """Each channel's share of spend against its share of attributed revenue."""
    s = _channel_sums(campaigns)
    roas, cpa = _blended()
    everyone = Window.partitionBy()
    s = s.withColumns({
        "__broas": roas,
        "__bshare": exact_pct("__spend", F.sum("__spend").over(everyone)),
        "__rshare": exact_pct("__rev", F.sum("__rev").over(everyone)),
    })
    return s.select(
        "channel",
        r("__spend", 2).alias("total_spend"),
        r("__rev", 2).alias("total_revenue"),
        r("__broas", 2).alias("blended_roas"),
        r(cpa, 2).alias("blended_cpa"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("__broas"))).cast("int").alias("efficiency_rank"),
        r("__bshare", 1).alias("budget_share_pct"),
        r("__rshare", 1).alias("revenue_share_pct"),
        r(F.col("__rshare") - F.col("__bshare"), 1).alias("efficiency_delta"),
    )


def channel_roas_totals(campaigns: DataFrame) -> DataFrame:
    """Per channel: revenue, the plain sum of monthly ROAS and row count."""
    s = _channel_sums(campaigns)
    return s.select(
        "channel",
        r("__rev", 2).alias("total_revenue"),
        r("__sum_roas", 2).alias("total_roas"),
        F.col("__rows").alias("records"),
    ).orderBy(F.desc("total_roas"))


def channel_roas_rank(campaigns: DataFrame) -> DataFrame:
    """Per channel: revenue, mean ROAS, CPA and CTR, ranked by mean ROAS."""
    s = _channel_sums(campaigns)
    return s.select(
        "channel",
        r("__rev", 2).alias("total_revenue"),
        r("__avg_roas", 2).alias("avg_roas"),
        r("__avg_cpa", 2).alias("avg_cpa"),
        r("__avg_ctr", 4).alias("avg_ctr"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("__avg_roas"))).cast("int").alias("roas_rank"),
    )


def channel_cpa_range(campaigns: DataFrame) -> DataFrame:
    """Per channel: mean, lowest and highest CPA and the number of rows."""
    s = _channel_sums(campaigns)
    return s.select(
        "channel",
        r("__avg_cpa", 2).alias("avg_cpa"),
        r("__min_cpa", 2).alias("min_cpa"),
        r("__max_cpa", 2).alias("max_cpa"),
        F.col("__rows").alias("campaigns"),
    ).orderBy("avg_cpa")


def channel_roas_series(campaigns: DataFrame) -> DataFrame:
    """Monthly ROAS per channel with a break-even flag (ROAS above 1)."""
    return campaigns.select(
        F.col("campaign_month").try_cast("date").alias("campaign_month"),
        "channel",
        "roas",
        (F.col("roas") > 1.0).alias("above_break_even"),
    ).orderBy("campaign_month", "channel")


def channel_spend_vs_revenue(campaigns: DataFrame) -> DataFrame:
    """Per channel: unrounded total spend, revenue and conversions."""
    s = _channel_sums(campaigns)
    return s.select(
        "channel",
        as_double("__spend").alias("total_spend"),
        as_double("__rev").alias("total_revenue"),
        "total_conversions",
    )


def marketing_blended(campaigns: DataFrame) -> DataFrame:
    """One row over all channels: spend, revenue, conversions, blended ROAS and CPA."""
    a = campaigns.agg(
        F.sum(money("spend")).alias("__spend"),
        F.sum(money("revenue_attributed")).alias("__rev"),
        F.sum("conversions").alias("total_conversions"),
    )
    return a.select(
        as_double("__spend").alias("total_spend"),
        as_double("__rev").alias("total_revenue"),
        "total_conversions",
        ratio(as_double("__rev"), as_double("__spend")).alias("blended_roas"),
        ratio(as_double("__spend"), as_double("total_conversions")).alias("blended_cpa"),
    )


def campaign_extremes(campaigns: DataFrame, k: int = 5) -> DataFrame:
    """The k best and k worst campaign rows by ROAS, labelled channel — month.

    Both ends come from one ordering (ROAS descending, label ascending); the
    worst k are its last k, position 1 being the lowest.
    """
    c = campaigns.filter(F.col("roas").isNotNull()).select(
        "campaign_month", "channel", "roas",
        F.concat_ws(" — ", "channel", "campaign_month").alias("campaign_label"),
    )
    best = c.orderBy(F.desc("roas"), F.asc("campaign_label")).limit(k).withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("roas"), F.asc("campaign_label")))
    ).withColumn("extreme", F.lit("best"))
    worst = c.orderBy(F.asc("roas"), F.desc("campaign_label")).limit(k).withColumn(
        "position", F.row_number().over(Window.orderBy(F.asc("roas"), F.desc("campaign_label")))
    ).withColumn("extreme", F.lit("worst"))
    cols = ["extreme", F.col("position").cast("int").alias("position"), "campaign_month", "channel", "roas",
            "campaign_label"]
    return best.select(*cols).unionByName(worst.select(*cols))
