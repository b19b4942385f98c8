"""Warehouse models built from the raw tables in ``tables_dir``.

``Warehouse`` composes the models lazily: each property is one DataFrame whose
plan reaches back to the Parquet scans, so Catalyst prunes columns and pushes
filters all the way down. Jobs that reuse a model many times materialise it
first (see ``cartwheel.plans.build``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import customers as cust
from cartwheel.operators import metrics, orders, staging, trends
from cartwheel.session import fresh_dir, use_utc
from cartwheel.sources.store import VersionedTable, upsert, write_table
from cartwheel.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 1)


class Warehouse:
    """The nine warehouse models over one folder of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of

    def _keep(self, name: str, model: DataFrame) -> DataFrame:
        """What later models and readers of the model ``name`` get."""
        return model

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._keep("stg_customers", staging.stg_customers(self.raw("raw_customers")))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._keep("stg_orders", staging.stg_orders(self.raw("raw_orders")))

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._keep("stg_products", staging.stg_products(self.raw("raw_products")))

    @cached_property
    def derived_items(self) -> DataFrame:
        return staging.derive_order_items(self.stg_orders)

    @cached_property
    def customer_order_aggregates(self) -> DataFrame:
        return cust.customer_order_aggregates(self.stg_orders)

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return self._keep("int_customer_orders", cust.int_customer_orders(self.stg_customers, self.customer_order_aggregates, self.as_of))

    @cached_property
    def int_order_items(self) -> DataFrame:
        items = staging.derive_order_items(self.stg_orders, keep=("order_total", "payment_method"))
        return self._keep("int_order_items", orders.int_order_items(items, self.stg_products))

    @cached_property
    def int_order_items_real(self) -> DataFrame:
        return orders.int_order_items_real(self.raw("order_lines"), self.stg_orders, self.stg_products)

    @cached_property
    def order_item_totals(self) -> DataFrame:
        return orders.order_item_totals(self.int_order_items)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._keep("dim_customers", cust.dim_customers(self.int_customer_orders))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._keep("fct_orders", orders.fct_orders(self.stg_orders, self.dim_customers, self.order_item_totals))

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return self._keep("customer_lifetime_value", metrics.customer_lifetime_value(self.fct_orders, self.as_of))

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return self._keep("daily_revenue", metrics.daily_revenue(self.fct_orders))


#: Models that cost joins and aggregations and that others read more than once.
COSTLY_MODELS = frozenset({"dim_customers", "fct_orders"})


class WrittenWarehouse(Warehouse):
    """The same models, each written once (on first use) under ``folder`` and read back.

    Jobs that read the models many times (check suites, stored failures, the
    nightly build) use this so every model is computed once instead of once per
    reader. ``rows`` has the row count of each model written so far. With
    ``only``, other models stay queries: staging models are filters over one
    scan, so writing them would copy the raw tables for nothing.
    """

    def __init__(
        self, spark: SparkSession, tables_dir: str, folder: str, as_of: dt.date = DEFAULT_AS_OF, only: frozenset[str] | None = None
    ):
        super().__init__(spark, tables_dir, as_of)
        self.folder = folder.rstrip("/")
        self.only = only
        self.rows: dict[str, int] = {}

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def _keep(self, name: str, model: DataFrame) -> DataFrame:
        if self.only is not None and name not in self.only:
            return model
        version, self.rows[name] = self.table(name).commit(model)
        return self.table(name).read(version)


# Jobs over (spark, tables_dir) returning the model as a DataFrame.


def stg_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customers with a usable email and sign-up date."""
    return Warehouse(spark, tables_dir).stg_customers


def stg_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders with decoded payment method, subtotal and status flags."""
    return Warehouse(spark, tables_dir).stg_orders


def stg_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned products with margins and price band."""
    return Warehouse(spark, tables_dir).stg_products


def derive_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One synthetic line per completed order, from subtotal bands."""
    return Warehouse(spark, tables_dir).derived_items


def customer_order_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer order counts, completed revenue, dates and payment methods."""
    return Warehouse(spark, tables_dir).customer_order_aggregates


def int_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with order aggregates, value segment, status and return rate."""
    return Warehouse(spark, tables_dir).int_customer_orders


def int_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived order lines priced against staged products."""
    return Warehouse(spark, tables_dir).int_order_items


def int_order_items_real(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real order lines of completed orders priced against staged products."""
    return Warehouse(spark, tables_dir).int_order_items_real


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension, written as a rebuilt table and read back."""
    return write_table(Warehouse(spark, tables_dir).dim_customers, f"{fresh_dir(spark, 'dim_customers')}/dim_customers")


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact, written as a rebuilt table and read back."""
    return write_table(Warehouse(spark, tables_dir).fct_orders, f"{fresh_dir(spark, 'fct_orders')}/fct_orders")


def order_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-order totals of priced lines."""
    return Warehouse(spark, tables_dir).order_item_totals


def _keyed_table(spark: SparkSession, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Load ``df`` into a new table keyed by ``keys`` (a first, full load) and read it back."""
    return upsert(VersionedTable(spark, f"{fresh_dir(spark, name)}/{name}"), df, keys)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer lifetime value over completed orders of the fact, written as a table keyed by customer."""
    return _keyed_table(spark, "customer_lifetime_value", Warehouse(spark, tables_dir).customer_lifetime_value, ["customer_id"])


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day order counts and completed revenue with fixed breakdowns, written as a table keyed by day."""
    return _keyed_table(spark, "daily_revenue", Warehouse(spark, tables_dir).daily_revenue, ["date_day"])


def product_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, units, revenue, cost and profit per product, ranked within its category, written as a table."""
    w = Warehouse(spark, tables_dir)
    mart = orders.product_sales(w.raw("order_lines"), w.stg_orders, w.stg_products)
    return write_table(mart, f"{fresh_dir(spark, 'product_sales_mart')}/product_sales_mart")


def customer_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, lifetime value and orders per value segment and churn status."""
    return cust.segment_summary(Warehouse(spark, tables_dir).int_customer_orders)


def order_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly first-order cohorts and the share of each that orders again in later months."""
    return cust.order_cohort_retention(Warehouse(spark, tables_dir).stg_orders)


def revenue_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per day, one column per payment method."""
    return metrics.revenue_pivot(Warehouse(spark, tables_dir).fct_orders)


def revenue_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-based moving averages, lags and growth over daily revenue, newest first."""
    return trends.revenue_trends(Warehouse(spark, tables_dir).daily_revenue)


def revenue_trends_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-based trends over zero-filled daily revenue."""
    return trends.revenue_trends_calendar(Warehouse(spark, tables_dir).daily_revenue)


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7-row mean of completed daily revenue per payment method."""
    return trends.revenue_moving_average_by(Warehouse(spark, tables_dir).fct_orders, "payment_method", 7)


def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week (7-row) growth of daily revenue."""
    return trends.period_growth(Warehouse(spark, tables_dir).daily_revenue)
