"""Lazy wiring of raw tables into staged, intermediate and mart relations.

A :class:`Warehouse` holds no data: each property returns a DataFrame built
from the raw tables of one folder, so a query only scans the tables and
columns its plan needs.  Properties are cached per instance so one query plan
reuses the same DataFrame objects (and Spark can reuse identical exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporion.operators import intermediate as I
from emporion.operators import marts as M
from emporion.operators import staging as S
from emporion.sources.store import TableStore
from emporion.sources.tables import RawTables


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, raw: RawTables | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = raw or RawTables(spark, data_dir)

        self.orders_stored = False

    def store_orders(self, store: TableStore) -> str:
        """Write the joined order table once, derive the order marts from it
        and return its path.  Call this before using several of them."""
        path, _ = store.write(self.order_facts, "intermediate", "orders")
        self.order_facts = self.enriched = self.spark.read.schema(self.order_facts.schema).parquet(path)
        self.orders_stored = True
        return path

    # staging -----------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return S.stg_orders(self.raw.shop_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return S.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stg_customers(self.raw.buyers)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return S.stg_sellers(self.raw.sellers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return S.stg_products(self.raw.products, self.raw.category_translation)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return S.stg_order_payments(self.raw.order_payments)

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return S.stg_order_reviews(self.raw.order_reviews)

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return S.stg_geolocation(self.raw.geolocation)

    @cached_property
    def stg_events(self) -> DataFrame:
        return S.stg_events(self.raw.web_events)

    @cached_property
    def stg_marketing(self) -> DataFrame:
        return S.stg_marketing(self.raw.campaigns)

    # intermediate --------------------------------------------------------
    @cached_property
    def int_order_payments(self) -> DataFrame:
        return I.int_order_payments(self.stg_order_payments)

    @cached_property
    def review_scores(self) -> DataFrame:
        return M.order_review_scores(self.stg_order_reviews)

    @cached_property
    def enriched(self) -> DataFrame:
        """Enriched orders with internal columns (exact value, first seller, zip)."""
        return I.enriched_orders(
            self.stg_orders, self.stg_order_items, self.stg_customers, self.int_order_payments
        )

    @cached_property
    def orders_core(self) -> DataFrame:
        """Staged orders with item totals, mean review and dates; no buyer or
        payment join, for analyses that need neither."""
        return M.order_facts(I.enriched_orders(
            self.stg_orders, self.stg_order_items, None, None, self.review_scores))

    @cached_property
    def orders_valued(self) -> DataFrame:
        """Staged orders with buyer and item totals but no payment join."""
        return I.enriched_orders(self.stg_orders, self.stg_order_items, self.stg_customers, None)

    @cached_property
    def orders_reviewed(self) -> DataFrame:
        """:attr:`orders_valued` plus dates, first seller and mean review score."""
        return M.order_facts(I.enriched_orders(
            self.stg_orders, self.stg_order_items, self.stg_customers, None, self.review_scores))

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return self.enriched.select(*I.INT_ORDERS_ENRICHED_COLUMNS)

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return I.int_customer_orders(self.enriched)

    @cached_property
    def int_funnel_events(self) -> DataFrame:
        return I.int_funnel_events(self.stg_events)

    # marts ------------------------------------------------------------------
    @cached_property
    def order_facts(self) -> DataFrame:
        """Order fact with internal columns, for analyses."""
        return M.order_facts(I.enriched_orders(
            self.stg_orders, self.stg_order_items, self.stg_customers, self.int_order_payments,
            self.review_scores))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.order_facts.select(*M.FACT_ORDERS_COLUMNS)

    @cached_property
    def fact_order_item(self) -> DataFrame:
        return M.fact_order_item(self.stg_order_items, self.stg_products)

    @cached_property
    def dim_product(self) -> DataFrame:
        return M.dim_product(self.stg_products, self.stg_order_items)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return M.dim_customer(self.enriched, self.stg_geolocation)

    def dim_date(self, start=None, end=None) -> DataFrame:
        """Calendar; by default the span of staged purchase dates is not used,
        the fixed reporting calendar is."""
        kwargs = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
        return M.dim_date(self.spark, **kwargs)

    @cached_property
    def fact_events(self) -> DataFrame:
        return M.fact_events(self.int_funnel_events)

    @cached_property
    def fact_marketing(self) -> DataFrame:
        return M.fact_marketing(self.stg_marketing)

    def spend_per_person(self) -> DataFrame:
        """The people of the RFM mart before they are scored."""
        return M.spend_per_person(self.order_facts.filter("order_status = 'delivered' AND customer_unique_id IS NOT NULL"))

    def fact_rfm(self, as_of=M.DEFAULT_RFM_AS_OF) -> DataFrame:
        if self.orders_stored:
            return M.scored_people(self.spend_per_person(), as_of)
        return M.fact_rfm(self.raw.shop_orders, self.raw.order_items, self.raw.buyers, as_of=as_of)

    def marts(self) -> dict[str, DataFrame]:
        """The eight published marts."""
        return {
            "fact_orders": self.fact_orders,
            "fact_order_item": self.fact_order_item,
            "fact_rfm": self.fact_rfm(),
            "fact_events": self.fact_events,
            "fact_marketing": self.fact_marketing,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date(),
        }

    def staged(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self, name)
            for name in (
                "stg_orders", "stg_order_items", "stg_customers", "stg_sellers", "stg_products",
                "stg_order_payments", "stg_order_reviews", "stg_geolocation", "stg_events",
                "stg_marketing",
            )
        }

    def intermediate(self) -> dict[str, DataFrame]:
        return {
            name: getattr(self, name)
            for name in ("int_order_payments", "int_orders_enriched", "int_customer_orders", "int_funnel_events")
        }
