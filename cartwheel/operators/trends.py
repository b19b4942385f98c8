"""Trend views over daily series: moving averages, values some rows back and growth.

The daily series hold one row per day, so their unpartitioned windows see a
few thousand rows however large the order tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_mean(col: str, window) -> Column:
    """Mean of a decimal column over a frame, from its exact sum, as a double."""
    return F.sum(col).over(window).cast("double") / F.count(col).over(window)


def growth_rate(now: Column, then: Column) -> Column:
    """Percentage change from ``then`` to ``now``; NULL unless ``then`` > 0."""
    return F.when(then > 0, ((now - then) / then * 100).cast("double"))


def moving_average(col: str, order: str, n: int, partition_by: tuple[str, ...] = ()) -> Column:
    """Trailing mean over this row and up to ``n - 1`` preceding rows."""
    w = Window.partitionBy(*partition_by).orderBy(order).rowsBetween(1 - n, 0)
    return trailing_mean(col, w)


def rows_back(col: str, order: str, n: int, partition_by: tuple[str, ...] = ()) -> Column:
    return F.lag(col, n).over(Window.partitionBy(*partition_by).orderBy(order))


def revenue_trends(daily: DataFrame) -> DataFrame:
    """7- and 30-row moving averages, values 30 and 365 rows back and growth, newest first."""
    ago30 = rows_back("total_revenue", "date_day", 30)
    ago365 = rows_back("total_revenue", "date_day", 365)
    out = daily.select(
        "date_day",
        "total_revenue",
        "completed_orders",
        "avg_order_value",
        moving_average("total_revenue", "date_day", 7).alias("revenue_7day_ma"),
        moving_average("total_revenue", "date_day", 30).alias("revenue_30day_ma"),
        ago30.alias("revenue_30days_ago"),
        ago365.alias("revenue_1year_ago"),
    )
    return out.withColumns(
        {
            "mom_growth_rate": growth_rate(F.col("total_revenue"), F.col("revenue_30days_ago")),
            "yoy_growth_rate": growth_rate(F.col("total_revenue"), F.col("revenue_1year_ago")),
        }
    ).orderBy(F.desc("date_day"))


def date_spine(df: DataFrame, col: str) -> DataFrame:
    """Every calendar day from the earliest to the latest value of ``col``."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(col))


def revenue_trends_calendar(daily: DataFrame) -> DataFrame:
    """Trends on a zero-filled calendar: trailing 7- and 30-day means, values 30 and 365 days back."""
    spine = date_spine(daily, "date_day")
    filled = spine.join(daily.select("date_day", "total_revenue"), "date_day", "left").select(
        "date_day", F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")).alias("total_revenue")
    )
    out = filled.select(
        "date_day",
        "total_revenue",
        moving_average("total_revenue", "date_day", 7).alias("revenue_7day_ma"),
        moving_average("total_revenue", "date_day", 30).alias("revenue_30day_ma"),
        rows_back("total_revenue", "date_day", 30).alias("revenue_30days_ago"),
        rows_back("total_revenue", "date_day", 365).alias("revenue_1year_ago"),
    )
    return out.withColumns(
        {
            "mom_growth_rate": growth_rate(F.col("total_revenue"), F.col("revenue_30days_ago")),
            "yoy_growth_rate": growth_rate(F.col("total_revenue"), F.col("revenue_1year_ago")),
        }
    )


def revenue_moving_average_by(fct: DataFrame, by: str = "payment_method", n: int = 7) -> DataFrame:
    """Completed revenue per (``by``, order date) with its trailing ``n``-row mean per series."""
    series = (
        fct.filter(F.col("is_completed"))
        .groupBy(by, "order_date")
        .agg(F.sum("order_total").cast("decimal(20,2)").alias("revenue"))
    )
    return series.select(
        by,
        "order_date",
        "revenue",
        moving_average("revenue", "order_date", n, (by,)).alias(f"revenue_{n}row_ma"),
    )


def period_growth(daily: DataFrame, col: str = "total_revenue", order: str = "date_day", n: int = 7) -> DataFrame:
    """The value ``n`` rows back and the percentage change to it."""
    back = rows_back(col, order, n)
    out = daily.select(order, col, back.alias(f"revenue_{n}rows_ago"))
    return out.withColumn("growth_rate", growth_rate(F.col(col), F.col(f"revenue_{n}rows_ago")))
