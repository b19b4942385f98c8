"""Aggregations over valid events: per hour, per product and day, per session and per product.

Each is one grouping with partial (map-side) aggregation, so a hot session,
product or user is collapsed before the shuffle. First-seen attributes use
``min_by`` with an ordering key that is NULL where the value is NULL, so the
earliest non-NULL value wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DEFAULT_START = dt.datetime(2025, 5, 1, tzinfo=UTC)
DEFAULT_END = dt.datetime(2025, 6, 1, tzinfo=UTC)

HOURLY_COLUMNS = [
    "hour", "total_events", "unique_users", "page_views", "purchases", "total_revenue", "avg_session_duration",
]


def is_type(name: str) -> Column:
    return F.col("event_type") == name


def purchase_revenue() -> Column:
    """Revenue of a purchase: price x quantity, quantity 1 when NULL, NULL price adding 0."""
    amount = F.coalesce(F.col("price") * F.coalesce(F.col("quantity"), F.lit(1)), F.lit(0))
    return F.when(is_type("purchase"), amount)


def revenue_sum() -> Column:
    return F.coalesce(F.sum(purchase_revenue()), F.lit(0)).cast("decimal(20,2)")


def first_non_null(col: str) -> Column:
    """Value of ``col`` on the earliest row where it is set, ties by smallest event_id."""
    c = F.col(col)
    order = F.when(c.isNotNull(), F.struct(F.col("timestamp"), F.col("event_id")))
    return F.min_by(c, order)


def in_range(start: dt.datetime, end: dt.datetime) -> Column:
    ts = F.col("timestamp")
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def _seconds(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def hourly_aggregates(events: DataFrame) -> DataFrame:
    """Per hour with events: counts, distinct users, revenue and mean session span in the hour.

    One scan feeds one pipeline with no collected lists or sets: events are
    combined per (hour, session, user); a window over each session-hour (its
    buffer spills to disk) gives the session's span and marks one row per
    session; a single per-hour aggregation then sums the counts, averages the
    spans once per session and counts users distinctly.
    """
    per_user = (
        events.withColumn("hour", F.date_trunc("hour", "timestamp"))
        .groupBy("hour", "session_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_type("page_view")).alias("views"),
            F.count_if(is_type("purchase")).alias("buys"),
            F.sum(purchase_revenue()).alias("revenue"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    session = Window.partitionBy("hour", "session_id")
    spans = per_user.select(
        "hour", "session_id", "user_id", "n", "views", "buys", "revenue",
        _seconds(F.min("first_ts").over(session), F.max("last_ts").over(session)).alias("span"),
        (F.row_number().over(session.orderBy("user_id")) == 1).alias("lead_row"),
    )
    once = F.col("lead_row") & F.col("session_id").isNotNull()
    return spans.groupBy("hour").agg(
        F.sum("n").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("views").alias("page_views"),
        F.sum("buys").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.avg(F.when(once, F.col("span"))).alias("avg_session_duration"),
    )


def hour_spine(spark, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every hour in [start, end)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.lit(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour")
    )


def hourly_metrics(
    events: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END, fill_gaps: bool = True
) -> DataFrame:
    """Hourly metrics over [start, end); with ``fill_gaps`` every hour gets a row (zeros)."""
    agg = hourly_aggregates(events.filter(in_range(start, end)))
    if not fill_gaps:
        return agg
    spine = hour_spine(events.sparkSession, start, end)
    joined = spine.join(agg, "hour", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "hour",
        F.coalesce("total_events", zero).alias("total_events"),
        F.coalesce("unique_users", zero).alias("unique_users"),
        F.coalesce("page_views", zero).alias("page_views"),
        F.coalesce("purchases", zero).alias("purchases"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(20,2)")).alias("total_revenue"),
        "avg_session_duration",
    )


def product_metrics(events: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Per product and UTC day: first category, views, cart adds, purchases, revenue and conversion."""
    rows = events.filter(F.col("product_id").isNotNull() & in_range(start, end))
    views = F.count_if(is_type("page_view"))
    purchases = F.count_if(is_type("purchase"))
    agg = rows.groupBy("product_id", F.to_date("timestamp").alias("event_date")).agg(
        first_non_null("category").alias("category"),
        views.alias("views"),
        F.count_if(is_type("add_to_cart")).alias("cart_adds"),
        purchases.alias("purchases"),
        revenue_sum().alias("revenue"),
    )
    return agg.withColumn(
        "conversion_rate",
        F.when(F.col("views") > 0, F.col("purchases") / F.col("views")).otherwise(F.lit(0.0)),
    )


def user_sessions(events: DataFrame) -> DataFrame:
    """Per given session id: size, purchases, revenue, span and first known user, device and country."""
    start = F.min("timestamp")
    end = F.max("timestamp")
    agg = events.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(is_type("purchase")).alias("purchases"),
        revenue_sum().alias("total_revenue"),
        start.alias("session_start"),
        end.alias("session_end"),
        first_non_null("user_id").alias("user_id"),
        first_non_null("device_type").alias("device_type"),
        first_non_null("country").alias("country"),
    )
    return agg.select(
        "session_id", "event_count", "purchases", "total_revenue", "session_start", "session_end",
        _seconds(F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
        "user_id", "device_type", "country",
    )


def product_interactions(events: DataFrame) -> DataFrame:
    """Per product: views, cart adds, purchases and distinct users over all event types."""
    return events.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_if(is_type("page_view")).alias("views"),
        F.count_if(is_type("add_to_cart")).alias("cart_adds"),
        F.count_if(is_type("purchase")).alias("purchases"),
        F.count_distinct("user_id").alias("unique_users"),
    )


ALL_TYPES = "all"


def event_stats(events: DataFrame) -> DataFrame:
    """Event count per type plus an 'all' row, in one rollup aggregation."""
    agg = events.rollup("event_type").agg(F.count(F.lit(1)).alias("event_count"), F.grouping("event_type").alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit(ALL_TYPES)).otherwise(F.col("event_type")).alias("event_type"),
        "event_count",
    )


LATEST_COLUMNS = ["event_id", "event_type", "timestamp", "session_id", "user_id", "product_id", "price", "created_at"]


def latest_events(events: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most recent events (a distributed top-k, not a full sort)."""
    return (
        events.select(*LATEST_COLUMNS)
        .orderBy(F.desc("timestamp"), F.asc("event_id"), F.desc("created_at"))
        .limit(limit)
    )


def approx_hourly_unique_users(
    events: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END, sketch_bits: int = 14
) -> DataFrame:
    """Per hour with events: exact event count and an estimate of distinct users.

    The HyperLogLog sketch has 2**sketch_bits registers and is exact for hours with few users.
    """
    return (
        events.filter(in_range(start, end))
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)), F.lit(0)).alias(
                "approx_unique_users"
            ),
        )
    )


def conversion_funnel(enriched: DataFrame, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Per UTC day and device category: sessions, and sessions that viewed, then added to cart, then purchased.

    A session counts for a step only if it also did the steps before it, so no rate exceeds 1.

    Sessions are reduced to flags per (day, device, session) first, so a long
    session is combined map-side before the per-day counts.
    """
    per_session = (
        enriched.filter(in_range(start, end) & F.col("session_id").isNotNull())
        .groupBy("event_date", "device_category", "session_id")
        .agg(
            F.bool_or(is_type("page_view")).alias("viewed"),
            F.bool_or(is_type("add_to_cart")).alias("carted"),
            F.bool_or(is_type("purchase")).alias("purchased"),
        )
    )
    counts = per_session.groupBy("event_date", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewing_sessions"),
        F.count_if(F.col("viewed") & F.col("carted")).alias("cart_sessions"),
        F.count_if(F.col("viewed") & F.col("carted") & F.col("purchased")).alias("purchase_sessions"),
    )
    return counts.withColumns(
        {
            "view_to_cart_rate": F.try_divide(F.col("cart_sessions").cast("double"), F.col("viewing_sessions")),
            "cart_to_purchase_rate": F.try_divide(F.col("purchase_sessions").cast("double"), F.col("cart_sessions")),
        }
    )


ACTIVE_DAYS = {"active_users": 1, "active_users_7d": 7, "active_users_30d": 30}


def rolling_active_users(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day, the distinct users active on it and in the 7 and 30 days up to it, and users never seen before.

    A user counts from an active day until the next one, or until the window has passed it. Users are therefore
    reduced to counts by day and days until their next visit, and only these few rows are spread over the calendar.
    """
    longest, day = max(ACTIVE_DAYS.values()), F.col("event_date")
    visits = events.filter(F.col("user_id").isNotNull()).select("user_id", F.to_date("timestamp").alias("event_date")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    pause = F.least(F.coalesce(F.date_diff(F.lead(day).over(by_user), day), F.lit(longest)), F.lit(longest))
    is_new = F.lag(day).over(by_user).isNull()
    pauses = visits.select(day, pause.alias("pause"), is_new.alias("is_new")).groupBy("event_date", "pause", "is_new").agg(
        F.count("*").alias("users")
    )
    spread = pauses.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1)))
    users, age = F.col("users"), F.col("age")
    daily = spread.groupBy(F.date_add(day, age).alias("event_date")).agg(
        *[F.sum(F.when(age < days, users)).alias(name) for name, days in ACTIVE_DAYS.items()],
        F.sum(F.when((age == 0) & F.col("is_new"), users)).alias("new_users"),
    )
    calendar = events.sparkSession.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("event_date")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in (*ACTIVE_DAYS, "new_users")]
    return calendar.join(daily, "event_date", "left").select("event_date", *counts).withColumn(
        "stickiness", F.try_divide("active_users", "active_users_30d")
    )
