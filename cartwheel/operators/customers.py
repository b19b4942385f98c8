"""Customer-level models: order aggregates, the customer-orders model and the dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.keys import surrogate_key
from cartwheel.operators.staging import PAYMENT_METHODS, UNKNOWN_PAYMENT

# Lifetime value bands: at least 10,000 is high value, at least 1,000 medium.
HIGH_VALUE = 10000
MEDIUM_VALUE = 1000
# Days since the last order after which a customer is at risk, or declining.
AT_RISK_DAYS = 90
DECLINING_DAYS = 30
# Return rate above which a customer is a high-return customer.
HIGH_RETURN_RATE = 0.2


def decimal_mean(total: Column, count: Column, sum_type: str = "decimal(20,2)", out: str = "decimal(14,6)") -> Column:
    """Mean of a decimal from its exact sum and count, rounded like Spark's ``avg``."""
    return F.when(
        count > 0, (total.cast(sum_type) / count.cast("decimal(20,0)")).cast(out)
    ).otherwise(F.lit(None).cast(out))


def customer_order_aggregates(orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders by status, completed revenue, dates and payment methods.

    Aggregates in two steps, first per (customer, order) and then per customer,
    so distinct order counts need no row expansion and a customer with a huge
    share of orders is pre-aggregated map-side in both steps. Payment methods
    are those that staging decodes, one flag each, so no sets are gathered.
    """
    completed = F.col("is_completed")
    methods = sorted([*PAYMENT_METHODS.values(), UNKNOWN_PAYMENT])
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.bool_or("is_completed").alias("any_completed"),
        F.bool_or("is_cancelled").alias("any_cancelled"),
        F.bool_or("is_returned").alias("any_returned"),
        F.sum(F.when(completed, F.col("order_total"))).alias("revenue"),
        F.count(F.when(completed, F.col("order_total"))).alias("revenue_rows"),
        F.sum(F.when(completed, F.col("order_subtotal"))).alias("subtotal"),
        F.sum(F.when(completed, F.col("shipping_cost"))).alias("shipping"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        *[F.bool_or(F.col("payment_method") == m).alias(f"paid_{m}") for m in methods],
    )
    revenue = F.sum("revenue")
    first = F.min("first_date")
    last = F.max("last_date")
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if("any_completed").alias("completed_orders"),
        F.count_if("any_cancelled").alias("cancelled_orders"),
        F.count_if("any_returned").alias("returned_orders"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce(F.sum("subtotal"), F.lit(0)).cast("decimal(21,2)").alias("total_subtotal"),
        F.coalesce(F.sum("shipping"), F.lit(0)).cast("decimal(20,2)").alias("total_shipping"),
        decimal_mean(revenue, F.sum("revenue_rows")).alias("avg_order_value"),
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        F.datediff(last, first).alias("customer_lifetime_days"),
        F.concat_ws(", ", *[F.when(F.bool_or(f"paid_{m}"), F.lit(m)) for m in methods]).alias("payment_methods_used"),
    )


def value_segment(value: Column) -> Column:
    return (
        F.when(value >= HIGH_VALUE, F.lit("high_value"))
        .when(value >= MEDIUM_VALUE, F.lit("medium_value"))
        .otherwise(F.lit("low_value"))
    )


def customer_status(total_orders: Column, last_order: Column, as_of: dt.date) -> Column:
    days = F.datediff(F.lit(as_of), last_order)
    return (
        F.when(total_orders == 0, F.lit("never_ordered"))
        .when(days > AT_RISK_DAYS, F.lit("at_risk"))
        .when(days > DECLINING_DAYS, F.lit("declining"))
        .otherwise(F.lit("active"))
    )


INT_CUSTOMER_ORDERS_COLUMNS = [
    "customer_id", "full_name", "email", "signup_date", "country_code", "customer_segment", "total_orders",
    "completed_orders", "cancelled_orders", "returned_orders", "lifetime_value", "lifetime_subtotal",
    "lifetime_shipping", "avg_order_value", "first_order_date", "last_order_date", "payment_methods_used",
    "customer_lifetime_days", "value_segment", "customer_status", "return_rate",
]


def int_customer_orders(customers: DataFrame, aggregates: DataFrame, as_of: dt.date) -> DataFrame:
    """Every staged customer with its order aggregates (zero when absent) and classifications."""
    a = aggregates
    joined = customers.join(a, "customer_id", "left")

    def zero(name: str, dtype: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0).cast(dtype)).cast(dtype)

    completed = zero("completed_orders", "bigint")
    returned = zero("returned_orders", "bigint")
    total = zero("total_orders", "bigint")
    lifetime_value = zero("total_revenue", "decimal(20,2)")
    return joined.select(
        "customer_id", "full_name", "email", "signup_date", "country_code", "customer_segment",
        total.alias("total_orders"),
        completed.alias("completed_orders"),
        zero("cancelled_orders", "bigint").alias("cancelled_orders"),
        returned.alias("returned_orders"),
        lifetime_value.alias("lifetime_value"),
        zero("total_subtotal", "decimal(21,2)").alias("lifetime_subtotal"),
        zero("total_shipping", "decimal(20,2)").alias("lifetime_shipping"),
        zero("avg_order_value", "decimal(14,6)").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "payment_methods_used",
        zero("customer_lifetime_days", "int").alias("customer_lifetime_days"),
        value_segment(lifetime_value).alias("value_segment"),
        customer_status(total, F.col("last_order_date"), as_of).alias("customer_status"),
        F.when(completed > 0, returned.cast("double") / completed.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("return_rate"),
    )


DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "full_name", "email", "signup_date", "country_code", "customer_segment",
    "total_orders", "completed_orders", "cancelled_orders", "returned_orders", "lifetime_value",
    "avg_order_value", "first_order_date", "last_order_date", "customer_lifetime_days", "value_segment",
    "customer_status", "payment_methods_used", "return_rate", "is_high_value", "is_active",
    "is_high_return_customer",
]


def dim_customers(customer_orders: DataFrame) -> DataFrame:
    """The customer dimension: hashed key plus value, activity and return flags."""
    return customer_orders.select(
        surrogate_key("customer_id").alias("customer_key"),
        *[c for c in DIM_CUSTOMERS_COLUMNS[1:20]],
        F.coalesce(F.col("lifetime_value") >= HIGH_VALUE, F.lit(False)).alias("is_high_value"),
        F.coalesce(F.col("customer_status") == "active", F.lit(False)).alias("is_active"),
        F.coalesce(F.col("return_rate") > HIGH_RETURN_RATE, F.lit(False)).alias("is_high_return_customer"),
    )


def segment_summary(customer_orders: DataFrame) -> DataFrame:
    """Customers, lifetime value and orders per (value segment, churn status).

    Repeated customer rows are reduced to one per customer first, so a
    customer counts once; both steps combine partially before shuffling.
    """
    per_customer = customer_orders.groupBy("customer_id", "value_segment", "customer_status").agg(
        F.max("lifetime_value").alias("value"), F.max("total_orders").alias("orders")
    )
    return per_customer.groupBy("value_segment", "customer_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("value").cast("decimal(30,2)").alias("total_lifetime_value"),
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("avg_lifetime_value"),
        F.sum("orders").cast("bigint").alias("total_orders"),
    )


def order_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers per first-order month, and how many order again (completed) in each later month.

    The first month per customer is a partial aggregation; joining it back to
    the orders keys on one row per customer, so adaptive execution can split
    a customer with a huge share of orders. Active customers per (cohort,
    month) are made distinct before counting.
    """
    month = F.trunc("order_date", "month")
    first = orders.groupBy("customer_id").agg(F.min(month).alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        orders.filter(F.col("is_completed"))
        .select("customer_id", month.alias("order_month"))
        .distinct()
        .join(first, "customer_id")
        .withColumn("months_since_first_order", F.months_between("order_month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since_first_order")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # A cohort without any completed order keeps one row, with no month and no active customer.
    customers = F.coalesce("active_customers", F.lit(0))
    return sizes.join(active, "cohort_month", "left").select(
        "cohort_month", "months_since_first_order", "cohort_customers", customers.alias("active_customers"),
        (customers / F.col("cohort_customers")).alias("retention_rate"),
    )
