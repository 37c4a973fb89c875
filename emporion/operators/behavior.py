"""Clickstream analyses: funnels, A/B test, item and time-of-day views.

Inputs are the staged events (``stg_events``) or the daily event fact.  All
per-visitor work is a grouped aggregation with map-side combining, so the
crawler that makes a tenth of all events collapses to one partial row per
task before any shuffle.  Unpartitioned windows run only over per-day rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporion.functions.columns import (
    FUNNEL_STAGES,
    count_where,
    epoch_ms_to_ntz,
    event_label,
    exact,
    exact_pct,
    funnel_stage,
    pct,
    r,
    window_mean,
)

EVENTS_PER_TASK = 250_000

# Weekday labels of the activity grid, Monday first.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def stage_totals(events_stg: DataFrame) -> DataFrame:
    """One row: V, A, T = rows of type view, addtocart, transaction."""
    t = F.col("event_type")
    return events_stg.agg(
        count_where(t == "view").alias("V"),
        count_where(t == "addtocart").alias("A"),
        count_where(t == "transaction").alias("T"),
    )


def funnel_stages(events_stg: DataFrame) -> DataFrame:
    """Three rows (View, Add to Cart, Transaction): count, share of views and
    drop-off from the previous stage, r2."""
    s = stage_totals(events_stg)
    V, A, T = exact("V"), exact("A"), exact("T")

    def row(order, name, count, share, drop):
        return F.struct(
            F.lit(order).cast("int").alias("stage_order"),
            F.lit(name).alias("stage_name"),
            F.col(count).alias("stage_event_count"),
            share.alias("pct_of_total_views"),
            drop.alias("drop_off_from_previous_stage"),
        )

    rows = F.array(
        row(1, "View", "V", r(F.when(V != 0, F.lit(100.0)), 2), F.lit(None).cast("double")),
        row(2, "Add to Cart", "A", r(exact_pct(A, V), 2), r(exact_pct(V - A, V), 2)),
        row(3, "Transaction", "T", r(exact_pct(T, V), 2), r(exact_pct(A - T, A), 2)),
    )
    return s.select(F.inline(rows))


def funnel_totals(events_stg: DataFrame) -> DataFrame:
    """One-row funnel card with unrounded ratios of sums."""
    s = stage_totals(events_stg)
    V, A, T = exact("V"), exact("A"), exact("T")
    return s.select(
        F.col("V").alias("total_views"),
        F.col("A").alias("total_addtocarts"),
        F.col("T").alias("total_transactions"),
        pct("A", "V").alias("view_to_cart_rate"),
        pct("T", "A").alias("cart_to_purchase_rate"),
        pct("T", "V").alias("overall_conversion_rate"),
        pct(F.col("V") - F.col("A"), "V").alias("view_to_cart_drop_off_pct"),
    )


def funnel_daily_trend(fact_events: DataFrame, rows: int = 7) -> DataFrame:
    """The daily event fact plus the mean of the rounded overall conversion
    rate over this day and the ``rows - 1`` days present before it, r3."""
    w = Window.orderBy("event_date").rowsBetween(-(rows - 1), 0)
    return fact_events.withColumn(
        "rolling_7d_conversion",
        r(window_mean(F.col("overall_conversion_rate").cast("decimal(10,2)"), w), 3),
    )


def daily_event_volume(fact_events: DataFrame, view_scale: float = 50) -> DataFrame:
    """Daily stage totals with views scaled down by ``view_scale`` for plotting."""
    return fact_events.select(
        "event_date", "total_views", "total_addtocarts", "total_transactions",
        (F.col("total_views") / F.lit(float(view_scale))).alias("views_scaled"),
    )


def visitor_groups(events_stg: DataFrame) -> DataFrame:
    """One row per visitor: parity group (even ids are A) and whether any of
    their rows is a purchase."""
    v = events_stg.filter(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.max((F.col("event_type") == "transaction").cast("int")).alias("converted")
    )
    return v.withColumn("test_group", F.when(F.pmod("visitor_id", F.lit(2)) == 0, "A").otherwise("B"))


def ab_group_stats(events_stg: DataFrame) -> DataFrame:
    """Per parity group: visitors, converting visitors and conversion rate."""
    g = visitor_groups(events_stg).groupBy("test_group").agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.sum("converted").cast("bigint").alias("conversions"),
    )
    rate = F.col("conversions") / F.col("sample_size")
    return g.select(
        "test_group", "sample_size", "conversions",
        r(exact_pct(exact("conversions"), exact("sample_size")), 3).alias("conversion_rate_pct"),
        rate.alias("conversion_rate"),
    )


# Two-sided critical values of the standard normal and their confidence labels.
Z_LEVELS = ((2.576, "99%"), (1.960, "95%"), (1.645, "90%"))
NOT_SIGNIFICANT = "Not statistically significant — could be random variation"


def ab_ztest(events_stg: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test between the parity groups."""
    g = visitor_groups(events_stg).agg(
        count_where(F.col("test_group") == "A").alias("nA"),
        count_where(F.col("test_group") == "B").alias("nB"),
        F.sum(F.when(F.col("test_group") == "A", F.col("converted"))).alias("cA"),
        F.sum(F.when(F.col("test_group") == "B", F.col("converted"))).alias("cB"),
    )
    nA, nB = F.col("nA").cast("double"), F.col("nB").cast("double")
    cA, cB = F.coalesce("cA", F.lit(0)).cast("double"), F.coalesce("cB", F.lit(0)).cast("double")
    pA, pB = F.try_divide(cA, nA), F.try_divide(cB, nB)
    p = F.try_divide(cA + cB, nA + nB)
    se = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), nA) + F.try_divide(F.lit(1.0), nB)))
    z = F.when(se > 0, (pA - pB) / se)
    g = g.select(
        F.col("nA").alias("group_a_size"), F.col("nB").alias("group_b_size"),
        pA.alias("pA"), pB.alias("pB"), z.alias("z"),
    )
    zr = r("z", 3)
    conclusion = None
    for crit, level in Z_LEVELS:
        cond = F.abs(zr) >= crit
        label = f"Statistically significant at {level} confidence"
        conclusion = F.when(cond, label) if conclusion is None else conclusion.when(cond, label)
    return g.select(
        r(F.col("pA") * 100, 3).alias("group_a_conversion_pct"),
        r(F.col("pB") * 100, 3).alias("group_b_conversion_pct"),
        "group_a_size",
        "group_b_size",
        r((F.col("pA") - F.col("pB")) * 100, 3).alias("difference_pct_points"),
        zr.alias("z_score"),
        F.abs(zr).alias("abs_z_score"),
        F.when(F.col("z") > 0, "Group A converts better")
        .when(F.col("z") < 0, "Group B converts better")
        .otherwise("No difference")
        .alias("winning_group"),
        conclusion.otherwise(NOT_SIGNIFICANT).alias("significance_conclusion"),
    )


def item_views_vs_purchases(events_stg: DataFrame, min_views: int = 500, k: int = 10) -> DataFrame:
    """Top k items by purchases among those viewed more than ``min_views`` times."""
    t = F.col("event_type")
    i = events_stg.groupBy("item_id").agg(
        count_where(t == "view").alias("views"),
        count_where(t == "transaction").alias("purchases"),
    ).filter(F.col("views") > min_views)
    return i.orderBy(F.desc("purchases"), F.asc("item_id")).limit(k)


def visitor_stage_reach(events_stg: DataFrame) -> DataFrame:
    """Distinct visitors per funnel event type (independent sets), as a share
    of the first stage present.

    Visitors are de-duplicated per (type, visitor) by a grouped aggregate
    rather than a distinct count, so there is no row expansion.
    """
    stages = F.array(*[F.lit(s) for s in FUNNEL_STAGES])
    e = events_stg.filter(F.col("event_type").isin(*FUNNEL_STAGES)).select("event_type", "visitor_id")
    pairs = e.groupBy("event_type", "visitor_id").agg(F.count(F.lit(1)).alias("__n"))
    s = pairs.groupBy("event_type").agg(F.count("visitor_id").alias("visitors"))
    s = s.withColumn("stage_order", F.array_position(stages, F.col("event_type")).cast("int"))
    first = F.first("visitors").over(
        Window.orderBy("stage_order").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return s.select(
        "stage_order", "event_type", "visitors",
        r(exact_pct(exact("visitors"), exact(first)), 1).alias("pct_of_views"),
    )


def activity_heatmap(events_stg: DataFrame) -> DataFrame:
    """Event counts by weekday (rows, Mon..Sun) and hour (columns 0..23)."""
    e = events_stg.select(
        ((F.dayofweek("event_datetime") + 5) % 7 + 1).cast("int").alias("weekday_order"),
        F.hour("event_datetime").alias("__h"),
    )
    p = e.groupBy("weekday_order").pivot("__h", list(range(24))).count()
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return p.select(
        F.element_at(names, F.col("weekday_order")).alias("weekday"),
        "weekday_order",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(str(h)) for h in range(24)],
    )


def event_mix(events_stg: DataFrame) -> DataFrame:
    """Rows and share of rows per standardised event label.

    The total is a scalar subquery (one partial count per task), so however
    many distinct labels dirty data holds, no window gathers them in one task.
    """
    s = events_stg.groupBy(F.col("event_type").alias("event")).agg(F.count(F.lit(1)).alias("events"))
    total = events_stg.select(F.count(F.lit(1))).scalar()
    return s.select("event", "events", pct("events", total).alias("share_pct"))


def approx_daily_unique_visitors(events_stg: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: exact event count and a HyperLogLog sketch estimate of
    distinct visitors (2^``lg_k`` buckets, about 0.8 % relative standard
    error at the default).  Sketches merge across partitions, so a day's
    visitors are never gathered in one task, and repeated rows cannot change
    the estimate."""
    return events_stg.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", lg_k)).alias("approx_unique_visitors"),
    )


def task_count(events: DataFrame) -> int:
    """Tasks for work by visitor that holds about a row per event: they grow in number, not in size."""
    return max(events.sparkSession.sparkContext.defaultParallelism, events.count() // EVENTS_PER_TASK + 1)


def visitor_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each visitor, from raw events: a pause of more than ``gap_minutes`` ends one.

    Events that share a slot of that length always belong to one session, so
    they are rolled up first.  The window then sees at most one row per visitor
    and slot, whatever the number of events a crawler sends.  Such a row moves with
    its first time and its length, mostly 0, as a second time would hardly compress.
    """
    gap, tasks = gap_minutes * 60_000, task_count(events)
    t = F.col("type")
    slots = events.select(
        F.col("visitorid").alias("visitor_id"), F.col("timestamp").alias("at"), event_label("event").alias("type"),
    ).withColumn("slot", F.col("at") - F.pmod("at", F.lit(gap))).repartition(tasks, "visitor_id", "slot").groupBy("visitor_id", "slot").agg(
        F.min("at").alias("first"), (F.max("at") - F.min("at")).alias("length"), F.count(F.lit(1)).alias("event_count"),
        count_where(t == "view").alias("view_count"),
        count_where(t == "addtocart").alias("addtocart_count"),
        count_where(t == "transaction").alias("transaction_count"),
        F.max(funnel_stage(t)).alias("max_funnel_stage"),
    ).drop("slot").repartition(tasks, "visitor_id")
    in_order, last = Window.partitionBy("visitor_id").orderBy("first"), F.col("first") + F.col("length")
    opens = F.col("first") - F.lag(last).over(in_order) > gap
    slots = slots.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int"))
    sessions = slots.withColumn("session", F.sum("opens").over(in_order)).groupBy("visitor_id", "session").agg(
        epoch_ms_to_ntz(F.min("first")).alias("session_start"), epoch_ms_to_ntz(F.max(last)).alias("session_end"),
        *(F.sum(c).alias(c) for c in ("event_count", "view_count", "addtocart_count", "transaction_count")),
        F.max("max_funnel_stage").alias("max_funnel_stage"),
    )
    return sessions.drop("session")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Items that a visitor put in the cart and did not buy at that time or later, from raw events."""
    e = events.select(
        F.col("visitorid").alias("visitor_id"), F.col("itemid").alias("item_id"),
        F.col("timestamp").alias("at"), event_label("event").alias("type"),
    )
    bought = e.filter(F.col("type") == "transaction").groupBy("visitor_id", "item_id").agg(F.max("at").alias("bought_at"))
    added = e.filter(F.col("type") == "addtocart").alias("a")
    b = bought.alias("b")
    same = (F.col("a.visitor_id") == F.col("b.visitor_id")) & (F.col("a.item_id") == F.col("b.item_id"))
    still_open = added.join(b, same & (F.col("b.bought_at") >= F.col("a.at")), "left_anti")
    return still_open.groupBy("visitor_id", "item_id").agg(
        F.count(F.lit(1)).alias("open_adds"),
        epoch_ms_to_ntz(F.min("at")).alias("first_added_at"), epoch_ms_to_ntz(F.max("at")).alias("last_added_at"),
    )


def ordered_item_funnel(events: DataFrame, limit_days: int = 7) -> DataFrame:
    """Per item: visitors who viewed it, then put it in the cart, then bought it, from raw events.

    A visitor counts if some view, a later cart add and a later purchase of the
    item lie within ``limit_days`` of that view; equal times count as in order.
    Going through a visitor's events of an item in time, it is enough to carry
    the latest view so far, and at each cart add the view that it can build on.
    Only items that a visitor put in the cart are ordered in time at all, so the
    many views without one cost a single roll-up.
    """
    limit = limit_days * 86_400_000
    e = events.select(
        F.col("visitorid").alias("visitor_id"), F.col("itemid").alias("item_id"), F.col("timestamp").alias("at"), event_label("event").alias("type"),
    ).filter(F.col("type").isin("view", "addtocart", "transaction"))
    pair = ["visitor_id", "item_id"]
    viewers = e.filter("type = 'view'").select(*pair).distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"))
    carted = e.filter("type = 'addtocart'").select(*pair).distinct()
    # Equal times share a frame, as the order of rows among them means nothing.
    so_far = Window.partitionBy(*pair).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    chains = e.join(carted, pair, "left_semi").distinct().withColumn("viewed", F.max(F.when(F.col("type") == "view", F.col("at"))).over(so_far))
    chains = chains.withColumn("began", F.max(F.when(F.col("type") == "addtocart", F.col("viewed"))).over(so_far))
    in_time = F.col("at") - F.col("began") <= limit
    per_visitor = chains.groupBy(*pair).agg(
        F.max(in_time & (F.col("type") == "addtocart")).alias("carted"), F.max(in_time & (F.col("type") == "transaction")).alias("bought"))
    steps = per_visitor.groupBy("item_id").agg(count_where(F.col("carted")).alias("carters"), count_where(F.col("bought")).alias("buyers"))
    return viewers.join(steps, "item_id", "left").fillna(0, ["carters", "buyers"]).select(
        "item_id", "viewers", "carters", "buyers",
        exact_pct("carters", "viewers").alias("view_to_cart_pct"), exact_pct("buyers", "carters").alias("cart_to_purchase_pct"))


#: Visitors that a daily summary tracks: its counts are off by at most 3.5 events in so many.
SKETCH_ITEMS = 98_000


def daily_visitor_sketches(events: DataFrame, items: int = SKETCH_ITEMS) -> DataFrame:
    """One row per day with its events and a sketch of its most frequent visitors, from raw events.

    A sketch keeps its size however many visitors a day has, and sketches can be merged.
    """
    day = epoch_ms_to_ntz("timestamp").cast("date").alias("event_date")
    return events.groupBy(day).agg(F.count(F.lit(1)).alias("events"), F.call_function("approx_top_k_accumulate", F.col("visitorid"), F.lit(items)).alias("sketch"))


def busiest_visitors(sketches: DataFrame, min_share: float = 0.001, items: int = SKETCH_ITEMS) -> DataFrame:
    """Visitors with at least ``min_share`` of all events, from merged daily summaries.

    An estimate is never below the true count and exceeds it by less than 0.003 % of
    all events, so nobody above the share is missed.
    """
    merged = sketches.agg(F.sum("events").alias("events"), F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(items)).alias("sketch"))
    most = int(2 / min_share)
    top = merged.select("events", F.explode(F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(most))).alias("x"))
    return top.filter(F.col("x.count") >= F.col("events") * min_share).select(F.col("x.item").alias("visitor_id"), F.col("x.count").alias("approx_events"))


def ab_bootstrap_interval(events: DataFrame, resamples: int = 1000, confidence: float = 0.95) -> DataFrame:
    """Size of the parity groups, their difference in conversion and its bootstrap interval, from raw events.

    In a Poisson bootstrap every visitor enters a resample a Poisson(1) number of times.
    Visitors of one group that converted are alike, as are those that did not, so only
    their sum is drawn: one Poisson number for each of four counts.  Draws come from
    hashes, so the same events give the same interval.
    """
    group, bought = F.col("visitorid") % 2 == 0, F.max(event_label("event") == "transaction")
    v = events.groupBy("visitorid").agg(F.coalesce(bought, F.lit(False)).alias("converted"))
    cells = {"a1": group & F.col("converted"), "a0": group & ~F.col("converted"), "b1": ~group & F.col("converted"), "b0": ~group & ~F.col("converted")}
    n = v.agg(*(count_where(c).alias(name) for name, c in cells.items()))

    def uniform(*seed):
        return (F.pmod(F.xxhash64(*seed), F.lit(1 << 52)) + 0.5) / (1 << 52)

    def poisson(name: str, i: int):
        """Of mean ``name``: a sum of single draws while that is short, then the normal limit."""
        below = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462, 0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253]
        single = F.aggregate(F.sequence(F.lit(1), F.least(F.greatest(F.col(name), F.lit(1)), F.lit(200))), F.lit(0), lambda total, j: total + reduce(
            lambda x, y: x + y, ((uniform("resample", F.lit(i), j) > p).cast("int") for p in below)))
        normal = F.sqrt(-2 * F.log(uniform("resample", F.lit(i), F.lit(-1)))) * F.cos(2 * math.pi * uniform("resample", F.lit(i), F.lit(-2)))
        return F.when(F.col(name) == 0, 0).when(F.col(name) <= 200, single).otherwise(F.greatest(F.round(F.col(name) + F.sqrt(name) * normal), F.lit(0)))

    draws = n.select("*", F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample")).select(
        *cells, *(poisson(name, i).cast("double").alias(f"{name}_drawn") for i, name in enumerate(cells)))

    def difference(suffix: str):
        a, b = (exact_pct(F.col(f"{g}1{suffix}"), F.col(f"{g}1{suffix}") + F.col(f"{g}0{suffix}")) for g in "ab")
        return a - b

    tail = (1 - confidence) / 2
    bounds = F.percentile(difference("_drawn"), F.array(F.lit(tail), F.lit(1 - tail)))
    return draws.groupBy(*cells).agg(bounds.alias("bounds")).select(
        (F.col("a1") + F.col("a0")).alias("group_a_size"), (F.col("b1") + F.col("b0")).alias("group_b_size"),
        difference("").alias("difference_pct_points"), F.col("bounds")[0].alias("lower_pct_points"), F.col("bounds")[1].alias("upper_pct_points"))
