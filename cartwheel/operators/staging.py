"""Staging models: raw customers, orders and products cleaned into typed, normalised rows.

Staging only filters and projects, so every model here is a narrow stage and
its filters push down to the Parquet scan of the raw table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import clean, join_names, title_case

# Payment codes of raw orders and the method each one stands for.
PAYMENT_METHODS = {"cc": "credit_card", "db": "debit_card", "pp": "paypal", "bc": "bitcoin"}
UNKNOWN_PAYMENT = "unknown"

# Order statuses the staging checks accept.
ORDER_STATUSES = ["completed", "cancelled", "shipped", "returned", "pending"]

# Customer segments the staging checks accept.
CUSTOMER_SEGMENTS = ["standard", "premium", "enterprise"]

# Price bands of staged products: at least 500 is high value, at least 100 medium.
HIGH_PRICE = 500
MEDIUM_PRICE = 100

STG_CUSTOMERS_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "email", "signup_date", "country_code",
    "customer_segment",
]
STG_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "payment_method", "order_total",
    "shipping_cost", "order_subtotal", "is_completed", "is_cancelled", "is_returned",
]


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with a usable email and sign-up date; text trimmed and case-normalised."""
    first = title_case("first_name")
    last = title_case("last_name")
    return raw.filter(F.col("email").contains("@") & F.col("signup_date").isNotNull()).select(
        F.col("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        join_names(first, last).alias("full_name"),
        F.lower(clean("email")).alias("email"),
        F.col("signup_date"),
        F.upper(clean("country")).alias("country_code"),
        F.lower(clean("customer_segment")).alias("customer_segment"),
    )


def payment_method(code: Column) -> Column:
    """Decode a payment code; anything unknown, empty or NULL is 'unknown'."""
    normalised = F.lower(F.trim(code))
    expr = None
    for key, name in PAYMENT_METHODS.items():
        expr = (F.when(normalised == key, F.lit(name)) if expr is None else expr.when(normalised == key, F.lit(name)))
    return expr.otherwise(F.lit(UNKNOWN_PAYMENT))


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with ids, date and a non-negative total; decoded payment and status flags."""
    status = F.lower(clean("order_status"))
    return raw.filter(
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
        & (F.col("order_total") >= 0)
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        status.alias("order_status"),
        payment_method(F.col("payment_method")).alias("payment_method"),
        "order_total",
        "shipping_cost",
        (F.col("order_total") - F.col("shipping_cost")).alias("order_subtotal"),
        F.coalesce(status == "completed", F.lit(False)).alias("is_completed"),
        F.coalesce(status == "cancelled", F.lit(False)).alias("is_cancelled"),
        F.coalesce(status == "returned", F.lit(False)).alias("is_returned"),
    )


def price_category(price: Column) -> Column:
    return (
        F.when(price >= HIGH_PRICE, F.lit("high_value"))
        .when(price >= MEDIUM_PRICE, F.lit("medium_value"))
        .otherwise(F.lit("low_value"))
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with a name and a positive price, with margins and a price band.

    The margin percentage is rounded half away from zero to 2 places and is
    NULL when it does not fit decimal(5,2) (cost far above price).
    """
    price = F.col("unit_price")
    cost = F.col("cost")
    pct = F.round((price - cost) / price * 100, 2)
    return raw.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & (price > 0)).select(
        "product_id",
        clean("product_name").alias("product_name"),
        F.lower(clean("category")).alias("category"),
        clean("supplier").alias("supplier"),
        price.alias("unit_price"),
        cost.alias("cost_per_unit"),
        (price - cost).alias("profit_margin_amount"),
        F.when(F.abs(pct) <= F.lit(999.99), pct.cast("decimal(5,2)"))
        .otherwise(F.lit(None).cast("decimal(5,2)"))
        .alias("profit_margin_percentage"),
        price_category(price).alias("price_category"),
    )


# Subtotal bands that choose the product of a derived order line, highest first.
SUBTOTAL_PRODUCT_BANDS = [(1000, 101), (500, 108), (300, 109), (100, 107)]
DEFAULT_PRODUCT = 102
SINGLE_UNIT_SUBTOTAL = 500
UNIT_PRICE_STEP = 50


def product_for_subtotal(subtotal: Column) -> Column:
    expr = None
    for bound, product in SUBTOTAL_PRODUCT_BANDS:
        cond = subtotal >= bound
        expr = F.when(cond, F.lit(product)) if expr is None else expr.when(cond, F.lit(product))
    return expr.otherwise(F.lit(DEFAULT_PRODUCT)).cast("bigint")


def derive_order_items(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One synthetic line per completed staged order, product and quantity from subtotal bands.

    Quantity is 1 from a subtotal of 500 up, else subtotal / 50 rounded half to
    even, plus 1. ``keep`` carries extra order columns along.
    """
    subtotal = F.col("order_subtotal")
    quantity = F.when(subtotal >= SINGLE_UNIT_SUBTOTAL, F.lit(1)).otherwise(
        F.bround(subtotal / UNIT_PRICE_STEP, 0).cast("int") + 1
    )
    return orders.filter(F.col("is_completed")).select(
        "order_id",
        "customer_id",
        "order_date",
        product_for_subtotal(subtotal).alias("product_id"),
        quantity.cast("int").alias("quantity"),
        *keep,
    )


def stamp_lineage(df: DataFrame, as_of: dt.datetime, run_id: str) -> DataFrame:
    """Every row plus its load time and the id of the run that loaded it."""
    return df.withColumns(
        {"loaded_at": F.lit(as_of).cast("timestamp"), "invocation_id": F.lit(run_id).cast("string")}
    )
