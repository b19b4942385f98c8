"""Metric tables over the order fact: lifetime value, daily revenue and its pivot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.customers import decimal_mean

# Multiplier of the predicted lifetime value.
LTV_MULTIPLIER = 1.5

LTV_COLUMNS = [
    "customer_id", "total_revenue", "total_completed_orders", "avg_order_value", "last_purchase_date",
    "customer_lifetime_days", "predicted_ltv", "last_calculated_date",
]


def customer_lifetime_value(fct: DataFrame, as_of: dt.date | Column, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per customer, over completed orders: revenue, order dates, average and predicted value.

    ``total_completed_orders`` counts distinct completed order dates. The
    predicted value uses the exact mean (sum / rows), not the rounded one.
    ``extra_keys`` groups further (e.g. by run); ``as_of`` may then be one of them.
    """
    completed = F.col("is_completed")
    total = F.col("order_total")
    revenue = F.sum(F.when(completed, total))
    rows = F.count(F.when(completed, total))
    dates = F.count_distinct(F.when(completed, F.col("order_date")))
    first = F.min(F.when(completed, F.col("order_date")))
    last = F.max(F.when(completed, F.col("order_date")))
    agg = fct.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", *extra_keys).agg(
        revenue.alias("_revenue"), rows.alias("_rows"), dates.alias("_dates"), first.alias("_first"), last.alias("_last")
    )
    return _lifetime_value(agg, as_of, extra_keys)


def customer_days(fct: DataFrame) -> DataFrame:
    """Per customer and order date: completed orders, how many of them have an amount, and their revenue.

    Rows of several loads are combined with ``add_customer_days``. Customers without a completed order keep a row.
    """
    completed = F.col("is_completed")
    return fct.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.count_if(completed).alias("completed_orders"),
        F.count(F.when(completed, F.col("order_total"))).alias("amounts"),
        F.sum(F.when(completed, F.col("order_total"))).cast("decimal(28,2)").alias("revenue"),
    )


def add_customer_days(days: DataFrame) -> DataFrame:
    """One row per customer and date, in whatever parts and order its orders were loaded."""
    return days.groupBy("customer_id", "order_date").agg(
        F.sum("completed_orders").alias("completed_orders"),
        F.sum("amounts").alias("amounts"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def lifetime_value_of_days(days: DataFrame, as_of: dt.date) -> DataFrame:
    """``customer_lifetime_value`` from the totals per customer and date, without the orders."""
    sold = F.when(F.col("completed_orders") > 0, F.col("order_date"))
    agg = days.groupBy("customer_id").agg(
        F.sum("revenue").alias("_revenue"), F.sum("amounts").alias("_rows"), F.count(sold).alias("_dates"),
        F.min(sold).alias("_first"), F.max(sold).alias("_last"),
    )
    return _lifetime_value(agg, as_of)


def _lifetime_value(agg: DataFrame, as_of: dt.date | Column, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return agg.select(
        "customer_id",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.col("_dates").cast("bigint").alias("total_completed_orders"),
        decimal_mean(F.col("_revenue"), F.col("_rows")).alias("avg_order_value"),
        F.col("_last").alias("last_purchase_date"),
        F.datediff("_last", "_first").alias("customer_lifetime_days"),
        F.when(
            F.col("_rows") > 0,
            F.col("_revenue").cast("double") / F.col("_rows") * F.col("_dates") * F.lit(LTV_MULTIPLIER),
        ).alias("predicted_ltv"),
        (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("date").alias("last_calculated_date"),
        *extra_keys,
    )


# Fixed breakdowns of daily revenue: (output suffix, column, value).
DAILY_REVENUE_BREAKDOWNS = [
    ("credit_card", "payment_method", "credit_card"),
    ("paypal", "payment_method", "paypal"),
    ("debit_card", "payment_method", "debit_card"),
    ("premium", "customer_segment", "premium"),
    ("enterprise", "customer_segment", "enterprise"),
    ("standard", "customer_segment", "standard"),
    ("usa", "country_code", "USA"),
    ("uk", "country_code", "UK"),
]

DAILY_REVENUE_COLUMNS = [
    "date_day", "total_orders", "completed_orders", "total_revenue", "total_subtotal", "total_shipping",
    "avg_order_value", *[f"revenue_{s}" for s, _, _ in DAILY_REVENUE_BREAKDOWNS],
]


def daily_revenue(fct: DataFrame) -> DataFrame:
    """Per order date: order counts and completed revenue with fixed breakdowns.

    One scan, one aggregation: every measure is a conditional sum, combined
    partially before the shuffle on the date.
    """
    completed = F.col("is_completed")
    total = F.col("order_total")
    revenue = F.sum(F.when(completed, total))
    measures = [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(completed).alias("completed_orders"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.when(completed, F.col("order_subtotal"))), F.lit(0)).cast("decimal(21,2)").alias(
            "total_subtotal"
        ),
        F.coalesce(F.sum(F.when(completed, F.col("shipping_cost"))), F.lit(0)).cast("decimal(20,2)").alias(
            "total_shipping"
        ),
        decimal_mean(revenue, F.count(F.when(completed, total))).alias("avg_order_value"),
    ]
    for suffix, column, value in DAILY_REVENUE_BREAKDOWNS:
        measures.append(
            F.coalesce(F.sum(F.when(completed & (F.col(column) == value), total)), F.lit(0))
            .cast("decimal(20,2)")
            .alias(f"revenue_{suffix}")
        )
    return fct.groupBy(F.col("order_date").alias("date_day")).agg(*measures)


# Payment methods a staged order can carry; the pivot has one column for each.
PAYMENT_METHOD_VALUES = ["credit_card", "debit_card", "paypal", "bitcoin", "unknown"]


def revenue_pivot(fct: DataFrame, by: str = "payment_method", values: list[str] | None = None) -> DataFrame:
    """Completed revenue per day, one zero-filled column per listed value of ``by``."""
    values = list(values or PAYMENT_METHOD_VALUES)
    completed_total = F.when(F.col("is_completed"), F.col("order_total"))
    pivoted = (
        fct.groupBy(F.col("order_date").alias("date_day"))
        .pivot(by, values)
        .agg(F.sum(completed_total))
    )
    return pivoted.select(
        "date_day",
        *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("decimal(20,2)").alias(f"revenue_{v}") for v in values],
    )


def revenue_drift(full: DataFrame, loaded: DataFrame) -> DataFrame:
    """Days where an incrementally loaded daily table differs from a full recomputation.

    Back-dated orders that arrive after their day was loaded are not counted
    by the incremental load; this shows, per day, the revenue and orders it
    misses. Both inputs hold one row per day, so the join is small.
    """
    f = full.select("date_day", F.col("total_revenue").alias("full_revenue"), F.col("total_orders").alias("full_orders"))
    lo = loaded.select("date_day", F.col("total_revenue").alias("loaded_revenue"), F.col("total_orders").alias("loaded_orders"))
    joined = f.join(lo, "date_day", "full")
    zero = F.lit(0).cast("decimal(20,2)")
    out = joined.select(
        "date_day",
        F.coalesce("full_revenue", zero).alias("full_revenue"),
        F.coalesce("loaded_revenue", zero).alias("loaded_revenue"),
        (F.coalesce("full_revenue", zero) - F.coalesce("loaded_revenue", zero)).cast("decimal(21,2)").alias("missing_revenue"),
        (F.coalesce("full_orders", F.lit(0)) - F.coalesce("loaded_orders", F.lit(0))).cast("bigint").alias("missing_orders"),
    )
    return out.filter((F.col("missing_revenue") != 0) | (F.col("missing_orders") != 0))
