"""Order-level models: priced order lines, per-order totals and the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.keys import surrogate_key
from cartwheel.operators.incremental import latest_per_key

PRODUCT_COLUMNS = ["product_name", "category", "price_category", "unit_price", "cost_per_unit"]


def _priced(lines: DataFrame) -> list:
    qty = F.col("quantity")
    return [
        (qty * F.col("unit_price")).alias("line_item_revenue"),
        (qty * F.col("cost_per_unit")).alias("line_item_cost"),
        (qty * (F.col("unit_price") - F.col("cost_per_unit"))).alias("line_item_profit"),
    ]


def int_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Derived order lines priced against staged products (inner join on product).

    ``items`` must carry ``order_total`` and ``payment_method`` of its order.
    The product catalogue is small; Spark broadcasts it by its measured size.
    """
    joined = items.join(products.select("product_id", *PRODUCT_COLUMNS), "product_id", "inner")
    return joined.select(
        "order_id", "customer_id", "order_date", "product_id", "product_name", "category", "price_category",
        "quantity", "unit_price", "cost_per_unit", *_priced(joined), "order_total", "payment_method",
    )


def int_order_items_real(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Real order lines of completed orders, priced against staged products.

    A semi join keeps each line once even when its order is staged twice.
    """
    completed = orders.filter(F.col("is_completed")).select("order_id")
    kept = lines.join(completed, "order_id", "left_semi")
    joined = kept.join(products.select("product_id", "unit_price", "cost_per_unit"), "product_id", "inner")
    return joined.select(
        "order_id", "line_number", "product_id", "quantity", "unit_price", "cost_per_unit", *_priced(joined)
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: line revenue, cost and profit totals and the number of distinct products."""
    return items.groupBy("order_id").agg(
        F.sum("line_item_revenue").alias("total_line_item_revenue"),
        F.sum("line_item_cost").alias("total_line_item_cost"),
        F.sum("line_item_profit").alias("total_line_item_profit"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


FCT_ORDERS_COLUMNS = [
    "order_key", "order_id", "customer_key", "customer_id", "order_date", "order_year", "order_month",
    "order_day", "order_day_of_week", "order_status", "payment_method", "customer_segment", "country_code",
    "order_total", "order_subtotal", "shipping_cost", "line_item_revenue", "line_item_cost", "line_item_profit",
    "shipping_to_subtotal_ratio", "distinct_products_count", "is_completed", "is_cancelled", "is_returned",
]


def fct_orders(orders: DataFrame, customers: DataFrame, item_totals: DataFrame) -> DataFrame:
    """The order fact: staged orders with customer attributes, date parts and line totals.

    Both joins are left joins; AQE splits a customer key holding a large share
    of orders and broadcasts a side only when its measured size allows.
    """
    dim = customers.select("customer_id", "customer_key", "customer_segment", "country_code")
    joined = orders.join(dim, "customer_id", "left").join(item_totals, "order_id", "left")
    subtotal = F.col("order_subtotal")
    return joined.select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        "customer_key",
        "customer_id",
        "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.dayofmonth("order_date").alias("order_day"),
        (F.dayofweek("order_date") - 1).alias("order_day_of_week"),
        "order_status",
        "payment_method",
        "customer_segment",
        "country_code",
        "order_total",
        "order_subtotal",
        "shipping_cost",
        F.coalesce("total_line_item_revenue", F.lit(0).cast("decimal(31,2)")).alias("line_item_revenue"),
        F.coalesce("total_line_item_cost", F.lit(0).cast("decimal(31,2)")).alias("line_item_cost"),
        F.coalesce("total_line_item_profit", F.lit(0).cast("decimal(32,2)")).alias("line_item_profit"),
        F.when(subtotal > 0, (F.col("shipping_cost") / subtotal).cast("double"))
        .otherwise(F.lit(0.0))
        .alias("shipping_to_subtotal_ratio"),
        F.coalesce("distinct_products", F.lit(0).cast("bigint")).alias("distinct_products_count"),
        "is_completed",
        "is_cancelled",
        "is_returned",
    )


PRODUCT_ORDER = ["unit_price", "cost_per_unit", "product_name", "category", "supplier"]


def product_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and product: completed orders, units, revenue, cost and profit, and the rank by revenue in its category.

    Repeated lines count once. A product listed more than once has the greatest of its rows. Amounts follow from a
    product's units, so lines are summed before they meet prices; products without a category are ranked together.
    """
    placed = orders.filter("is_completed").groupBy("order_id").agg(F.trunc(F.min("order_date"), "month").alias("order_month"))
    per_order = lines.distinct().groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    sold = per_order.join(placed, "order_id").groupBy("order_month", "product_id").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")
    )
    units, price, cost = F.col("units"), F.col("unit_price"), F.col("cost_per_unit")
    amounts = {"revenue": units * price, "cost": units * cost, "profit": units * (price - cost)}
    among = Window.partitionBy("order_month", "category").orderBy(F.desc("revenue"))
    return sold.join(latest_per_key(products, ["product_id"], PRODUCT_ORDER, []), "product_id").select(
        "order_month", "product_id", "product_name", "category", "orders", "units",
        *[F.coalesce(amount, F.lit(0)).alias(name) for name, amount in amounts.items()],
    ).withColumn("category_rank", F.rank().over(among).cast("long"))
