"""Ready-made jobs: one function per published query, each taking a Spark
session and the folder of raw Parquet tables and returning a lazy DataFrame.

These compose the operators in :mod:`emporion.operators` with their default
parameters; call the operators directly to change thresholds, dates or rule
lists.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from emporion.operators import baskets as BK
from emporion.operators import behavior as B
from emporion.operators import customers as C
from emporion.operators import demand as DM
from emporion.operators import marketing as MK
from emporion.operators import operations as OP
from emporion.operators import places as PL
from emporion.operators import quality as Q
from emporion.operators import revenue as R
from emporion.operators import staging as S
from emporion.operators.marts import fact_rfm as _fact_rfm
from emporion.plans.warehouse import Warehouse
from emporion.sources.schemas import RAW_TABLES
from emporion.sources.store import TableStore


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


# staging ---------------------------------------------------------------------

def stg_orders(spark, data_dir):
    """Orders with a kept status, typed milestone times, signed delivery delay and late flag."""
    return _wh(spark, data_dir).stg_orders


def stg_order_items(spark, data_dir):
    """Typed item lines with the line total of price plus freight."""
    return _wh(spark, data_dir).stg_order_items


def stg_customers(spark, data_dir):
    """Buyer records with padded zip, trimmed lower-case city and upper-case state."""
    return _wh(spark, data_dir).stg_customers


def stg_sellers(spark, data_dir):
    """Sellers cleaned like buyers."""
    return _wh(spark, data_dir).stg_sellers


def stg_products(spark, data_dir):
    """Products with local and English category names and corrected measure names."""
    return _wh(spark, data_dir).stg_products


def stg_order_payments(spark, data_dir):
    """Payments of a known type."""
    return _wh(spark, data_dir).stg_order_payments


def stg_order_reviews(spark, data_dir):
    """Typed review rows; repeats kept."""
    return _wh(spark, data_dir).stg_order_reviews


def stg_geolocation(spark, data_dir):
    """One centroid per zip prefix."""
    return _wh(spark, data_dir).stg_geolocation


def stg_events(spark, data_dir):
    """Typed clickstream rows with a standard event type, time and day."""
    return _wh(spark, data_dir).stg_events


def stg_marketing(spark, data_dir):
    """Typed campaign rows with ROAS, CPA and CTR."""
    return _wh(spark, data_dir).stg_marketing


def campaign_metrics(spark, data_dir):
    """Campaign rows as given plus ROAS, CPA and CTR."""
    return S.campaign_metrics(_wh(spark, data_dir).raw.campaigns)


# intermediate and marts ----------------------------------------------------------

def int_order_payments(spark, data_dir):
    """Per order: amount paid, payment sequences, most installments, main type, split flag."""
    return _wh(spark, data_dir).int_order_payments


def int_orders_enriched(spark, data_dir):
    """Staged orders with buyer, item totals and payment summary."""
    return _wh(spark, data_dir).int_orders_enriched


def int_customer_orders(spark, data_dir):
    """Per person: order history, lifetime value and home place."""
    return _wh(spark, data_dir).int_customer_orders


def int_funnel_events(spark, data_dir):
    """Per visitor and day: stage counts and deepest stage reached."""
    return _wh(spark, data_dir).int_funnel_events


def fact_orders(spark, data_dir):
    """Order fact: one row per staged order."""
    return _wh(spark, data_dir).fact_orders


def fact_order_item(spark, data_dir):
    """Item fact: every item line with its product's categories."""
    return _wh(spark, data_dir).fact_order_item


def fact_rfm(spark, data_dir):
    """RFM quintile scores and five-way segment per person over delivered orders."""
    return _wh(spark, data_dir).fact_rfm()


def fact_events(spark, data_dir):
    """Daily clickstream fact with conversion percentages."""
    return _wh(spark, data_dir).fact_events


def fact_marketing(spark, data_dir):
    """Campaign fact with ratios and a performance tier."""
    return _wh(spark, data_dir).fact_marketing


def dim_customer(spark, data_dir):
    """Customer dimension: place, coordinates, history and value segment per person."""
    return _wh(spark, data_dir).dim_customer


def dim_product(spark, data_dir):
    """Product dimension: whole catalogue with orders and mean price."""
    return _wh(spark, data_dir).dim_product


# revenue ---------------------------------------------------------------------------

def kpi_summary(spark, data_dir):
    """Revenue, customer, review and lateness KPIs, overall and per month with growth."""
    return R.kpi_summary(_wh(spark, data_dir).orders_reviewed)


def _category_lines(spark, data_dir):
    wh = _wh(spark, data_dir)
    return R.category_items(wh.orders_core, wh.stg_order_items, wh.stg_products)


def category_revenue(spark, data_dir):
    """Per category over valid orders in the calendar: orders, items, revenue, prices, review, lateness, rank."""
    return R.category_revenue(_category_lines(spark, data_dir))


def category_monthly_growth(spark, data_dir):
    """Per month and category: revenue, orders, items and month-over-month growth."""
    return R.category_monthly_growth(_category_lines(spark, data_dir))


def category_monthly_share(spark, data_dir):
    """Each category's share of each month's revenue."""
    return R.category_monthly_share(_category_lines(spark, data_dir))


def top_category_trend(spark, data_dir):
    """Monthly revenue, share and growth of the top categories by revenue."""
    return R.top_category_trend(_category_lines(spark, data_dir))


def state_revenue(spark, data_dir):
    """Per buyer state over valid orders: orders, revenue, order value, lateness, rank."""
    return R.state_revenue(_wh(spark, data_dir).orders_valued)


def category_delivery_risk(spark, data_dir):
    """Categories with the worst late-delivery rates, with delay, weight, revenue and risk tier."""
    wh = _wh(spark, data_dir)
    return R.category_delivery_risk(wh.stg_orders, wh.stg_order_items, wh.stg_products)


def monthly_revenue(spark, data_dir):
    """Delivered revenue per purchase month."""
    return R.monthly_revenue(_wh(spark, data_dir).orders_core)


def revenue_seasonality(spark, data_dir):
    """Each month's delivered revenue against the average month."""
    return R.revenue_seasonality(_wh(spark, data_dir).orders_core)


def top_states(spark, data_dir):
    """The states with the highest delivered revenue."""
    return R.top_states(_wh(spark, data_dir).orders_valued)


def order_value_distribution(spark, data_dir):
    """Histogram of delivered order values below a cap, with the exact median."""
    return R.order_value_distribution(_wh(spark, data_dir).orders_core)


def approx_order_value_quantiles(spark, data_dir):
    """Approximate quantiles of all delivered order values."""
    return R.approx_order_value_quantiles(_wh(spark, data_dir).orders_core)


def executive_kpis(spark, data_dir):
    """One-row headline card over staged orders."""
    return R.executive_kpis(_wh(spark, data_dir).orders_reviewed)


def order_status_mix(spark, data_dir):
    """Orders and share per status."""
    return R.order_status_mix(_wh(spark, data_dir).stg_orders)


def review_score_trend(spark, data_dir):
    """Mean order review score per purchase month."""
    wh = _wh(spark, data_dir)
    return R.review_score_trend(wh.stg_orders.join(wh.review_scores, "order_id", "left"))


def review_by_lateness(spark, data_dir):
    """Orders and mean review for late and on-time deliveries."""
    wh = _wh(spark, data_dir)
    return R.review_by_lateness(wh.stg_orders.join(wh.review_scores, "order_id", "left"))


def negative_order_values(spark, data_dir):
    """Staged orders with a negative value (normally none)."""
    return R.negative_order_values(_wh(spark, data_dir).orders_core)


def top_categories_by_price(spark, data_dir):
    """Categories with the highest summed item price."""
    wh = _wh(spark, data_dir)
    return R.top_categories_by_price(wh.stg_order_items, wh.stg_products)


def category_concentration(spark, data_dir):
    """How revenue concentrates in categories: count, top category, top-k share."""
    wh = _wh(spark, data_dir)
    return R.category_concentration(wh.stg_order_items, wh.stg_products)


def category_review_scores(spark, data_dir):
    """Best-reviewed categories among those with enough delivered, reviewed orders."""
    wh = _wh(spark, data_dir)
    o = wh.stg_orders.join(wh.review_scores, "order_id", "inner")
    return R.category_review_scores(o, wh.stg_order_items, wh.stg_products)


# customers -----------------------------------------------------------------------------

def rfm_customers(spark, data_dir):
    """Eight-segment RFM scoring over valid orders."""
    raw = _wh(spark, data_dir).raw
    return C.rfm_customers(raw.shop_orders, raw.order_items, raw.buyers)


def rfm_segment_summary(spark, data_dir):
    """Per eight-way segment: size, shares and mean recency, frequency and spend."""
    return C.rfm_segment_summary(rfm_customers(spark, data_dir))


def _rfm(spark, data_dir):
    raw = _wh(spark, data_dir).raw
    return _fact_rfm(raw.shop_orders, raw.order_items, raw.buyers)


def rfm_segment_points(spark, data_dir):
    """Per scored person: measures, score and segment position, for a scatter plot."""
    return C.rfm_segment_points(_rfm(spark, data_dir))


def rfm_segment_profile(spark, data_dir):
    """Mean RFM measures per segment, min-max scaled."""
    return C.rfm_segment_profile(_rfm(spark, data_dir))


def rfm_revenue_concentration(spark, data_dir):
    """Per segment: people and revenue with their shares."""
    return C.rfm_revenue_concentration(_rfm(spark, data_dir))


def cohort_retention(spark, data_dir):
    """Monthly cohort retention by months since first purchase."""
    wh = _wh(spark, data_dir)
    people = wh.stg_customers.select("customer_id", "customer_unique_id")
    return C.cohort_retention(wh.stg_orders.join(people, "customer_id", "left"))


def cohort_matrix(spark, data_dir):
    """Cohort retention pivoted: one row per cohort, one column per month offset."""
    return C.cohort_matrix(cohort_retention(spark, data_dir))


def customer_health(spark, data_dir):
    """One-row customer card: people, repeat rate, lifetime value, churn risk."""
    return C.customer_health(_wh(spark, data_dir).orders_valued)


# clickstream ------------------------------------------------------------------------------

def funnel_stages(spark, data_dir):
    """Whole-period funnel: events per stage, share of views and drop-off."""
    return B.funnel_stages(_wh(spark, data_dir).stg_events)


def funnel_totals(spark, data_dir):
    """One-row funnel card with conversion rates as ratios of sums."""
    return B.funnel_totals(_wh(spark, data_dir).stg_events)


def funnel_daily_trend(spark, data_dir):
    """Daily funnel with a seven-row rolling conversion rate."""
    return B.funnel_daily_trend(_wh(spark, data_dir).fact_events)


def daily_event_volume(spark, data_dir):
    """Daily stage totals with views scaled for plotting."""
    return B.daily_event_volume(_wh(spark, data_dir).fact_events)


def ab_group_stats(spark, data_dir):
    """Per parity group: visitors, converters and conversion rate."""
    return B.ab_group_stats(_wh(spark, data_dir).stg_events)


def ab_ztest(spark, data_dir):
    """Pooled two-proportion z-test between the parity groups."""
    return B.ab_ztest(_wh(spark, data_dir).stg_events)


def item_views_vs_purchases(spark, data_dir):
    """Top items by purchases among frequently viewed items."""
    return B.item_views_vs_purchases(_wh(spark, data_dir).stg_events)


def visitor_stage_reach(spark, data_dir):
    """Distinct visitors per funnel event type as a share of viewers."""
    return B.visitor_stage_reach(_wh(spark, data_dir).stg_events)


def activity_heatmap(spark, data_dir):
    """Event counts by weekday and hour."""
    return B.activity_heatmap(_wh(spark, data_dir).stg_events)


def event_mix(spark, data_dir):
    """Rows and share per standard event label."""
    return B.event_mix(_wh(spark, data_dir).stg_events)


def approx_daily_unique_visitors(spark, data_dir):
    """Sketch-estimated distinct visitors per day."""
    return B.approx_daily_unique_visitors(_wh(spark, data_dir).stg_events)


def visitor_sessions(spark, data_dir):
    """Visits of each visitor, split by 30 minutes without an event, with stage counts."""
    return B.visitor_sessions(_wh(spark, data_dir).raw.web_events)


def abandoned_carts(spark, data_dir):
    """Items put in the cart and not bought afterwards, per visitor."""
    return B.abandoned_carts(_wh(spark, data_dir).raw.web_events)


# marketing ----------------------------------------------------------------------------------

def _campaigns(spark, data_dir):
    return S.campaign_metrics(_wh(spark, data_dir).raw.campaigns)


def channel_performance(spark, data_dir):
    """Per channel: spend, revenue, ROAS, CPA, CTR, volumes and efficiency rank."""
    return MK.channel_performance(_campaigns(spark, data_dir))


def channel_monthly_trend(spark, data_dir):
    """Per channel and month: ROAS change, running spend and rank in the month."""
    return MK.channel_monthly_trend(_campaigns(spark, data_dir))


def budget_allocation(spark, data_dir):
    """Each channel's share of spend against its share of revenue."""
    return MK.budget_allocation(_campaigns(spark, data_dir))


def channel_roas_totals(spark, data_dir):
    """Per channel: revenue, plain sum of monthly ROAS and row count."""
    return MK.channel_roas_totals(_campaigns(spark, data_dir))


def channel_roas_rank(spark, data_dir):
    """Per channel: revenue, mean ROAS, CPA, CTR and ROAS rank."""
    return MK.channel_roas_rank(_campaigns(spark, data_dir))


def channel_cpa_range(spark, data_dir):
    """Per channel: mean, lowest and highest CPA."""
    return MK.channel_cpa_range(_campaigns(spark, data_dir))


def channel_roas_series(spark, data_dir):
    """Monthly ROAS per channel with a break-even flag."""
    return MK.channel_roas_series(_campaigns(spark, data_dir))


def channel_spend_vs_revenue(spark, data_dir):
    """Per channel: total spend, revenue and conversions."""
    return MK.channel_spend_vs_revenue(_campaigns(spark, data_dir))


def marketing_blended(spark, data_dir):
    """One-row marketing card over all channels."""
    return MK.marketing_blended(_campaigns(spark, data_dir))


def campaign_extremes(spark, data_dir):
    """The best and worst campaign rows by ROAS."""
    return MK.campaign_extremes(_campaigns(spark, data_dir))


# quality ------------------------------------------------------------------------------------

def _raw(spark, data_dir):
    return _wh(spark, data_dir).raw.all()


def check_not_null(spark, data_dir):
    """NULL counts in the columns that must be filled."""
    return Q.check_not_null(_raw(spark, data_dir))


def check_unique(spark, data_dir):
    """Repeated key values per key."""
    return Q.check_unique(_raw(spark, data_dir))


def check_accepted_values(spark, data_dir):
    """Values outside the allowed sets."""
    return Q.check_accepted_values(_raw(spark, data_dir))


def check_range(spark, data_dir):
    """Values outside numeric or date bounds."""
    return Q.check_range(_raw(spark, data_dir))


def check_row_rule(spark, data_dir):
    """Cross-column rule breaks: purchases above views, future orders."""
    raw = _wh(spark, data_dir).raw
    return Q.check_row_rule(raw.web_events, raw.shop_orders)


def check_relationships(spark, data_dir):
    """Keys of the star schema that lack a row in the table they point to."""
    wh = _wh(spark, data_dir)
    # Four of the marts come from the joined orders, and only keys are compared.
    wh.store_orders(TableStore(spark))
    return Q.check_relationships({
        "fact_orders": wh.fact_orders, "fact_order_item": wh.fact_order_item, "fact_rfm": wh.spend_per_person(), "fact_events": wh.fact_events,
        "dim_customer": wh.dim_customer, "dim_product": wh.dim_product, "dim_date": wh.dim_date()})


def check_row_count(spark, data_dir, rules=None):
    """By default every raw table must hold at least one row."""
    rules = rules or [(t, 1, None) for t in RAW_TABLES]
    return Q.check_row_count(_raw(spark, data_dir), rules)


def raw_profile(spark, data_dir):
    """Per table and column: rows, NULLs and exact distinct values."""
    return Q.profile_columns(_raw(spark, data_dir))


def approx_column_profile(spark, data_dir):
    """Per table and column: rows, NULLs and sketch-estimated distinct values."""
    return Q.profile_columns(_raw(spark, data_dir), approx=True)


# operations ---------------------------------------------------------------------------------

def delivery_lead_times(spark, data_dir):
    """Per purchase month: approval, carrier and delivery lead times, delay and lateness."""
    return OP.delivery_lead_times(_wh(spark, data_dir).stg_orders)


def seller_performance(spark, data_dir):
    """Per seller: orders, lines, revenue, late share and mean review."""
    wh = _wh(spark, data_dir)
    orders = wh.stg_orders.join(wh.review_scores, "order_id", "left")
    return OP.seller_performance(orders, wh.stg_order_items, wh.stg_sellers)


def payment_mix(spark, data_dir):
    """Per payment type: payments, orders, value share and installments."""
    return OP.payment_mix(_wh(spark, data_dir).stg_order_payments)


def delivery_by_distance(spark, data_dir):
    """Freight, delivery time and lateness per band of distance between seller and buyer."""
    wh = _wh(spark, data_dir)
    return OP.delivery_by_distance(wh.stg_orders, wh.stg_order_items, wh.stg_customers, wh.stg_sellers, wh.stg_geolocation)


def order_review_text_profile(spark, data_dir):
    """Share, mean score and length distribution of review comments."""
    return R.order_review_text_profile(_wh(spark, data_dir).raw.order_reviews)


def nearest_sellers(spark, data_dir):
    """For every buyer zip, the closest sellers with their distance."""
    wh = _wh(spark, data_dir)
    return OP.nearest_sellers(wh.raw.buyers, wh.raw.sellers, wh.stg_geolocation)


def products_bought_together(spark, data_dir):
    """Products bought together in one order, as rules with support, confidence and lift."""
    return BK.products_bought_together(_wh(spark, data_dir).raw.order_items)


def ordered_item_funnel(spark, data_dir):
    """Per item, the visitors who viewed it, then put it in the cart, then bought it."""
    return B.ordered_item_funnel(_wh(spark, data_dir).raw.web_events)


def repeat_purchase_survival(spark, data_dir):
    """Share of people without a second order n days after their first."""
    wh = _wh(spark, data_dir)
    return C.repeat_purchase_survival(wh.stg_orders, wh.raw.buyers)


def customer_place_history(spark, data_dir):
    """Periods during which each person lived at a place, with their orders."""
    raw = _wh(spark, data_dir).raw
    return C.customer_place_history(raw.shop_orders, raw.buyers, raw.order_items)


def city_name_variants(spark, data_dir):
    """Spellings of one city within a state, each with the common spelling it should become."""
    raw = _wh(spark, data_dir).raw
    return PL.city_name_variants([
        raw.buyers.select("customer_state", "customer_city"), raw.sellers.select("seller_state", "seller_city"),
        raw.geolocation.select("geolocation_state", "geolocation_city")])


def busiest_visitors(spark, data_dir):
    """Visitors that make a conspicuous share of all events, from stored daily summaries."""
    store = TableStore(spark)
    path, _ = store.write(B.daily_visitor_sketches(_wh(spark, data_dir).raw.web_events), "summaries", "visitors")
    return B.busiest_visitors(spark.read.parquet(path))


def ab_bootstrap_interval(spark, data_dir):
    """Bootstrap interval for the difference in conversion between the parity groups."""
    return B.ab_bootstrap_interval(_wh(spark, data_dir).raw.web_events)


def item_demand_changes(spark, data_dir):
    """Each item's periods of steady demand, which show the days on which it shifted."""
    return DM.item_demand_changes(_wh(spark, data_dir).raw.web_events)
