"""Small input tables built by the tests, with values invented for them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cartwheel.sources.tables import RAW_SCHEMAS

UTC = dt.timezone.utc


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def event(**kw) -> tuple:
    """A complete, valid page view; keyword arguments replace fields."""
    base = dict(
        event_id="123e4567-e89b-12d3-a456-426614174000",
        event_type="page_view",
        timestamp=ts("2025-05-10 10:00:00"),
        session_id="sess_1",
        user_id="user_1",
        page_url="/products/chair-101",
        device_type="mobile",
        country="US",
        ip_address="192.168.1.1",
        product_id="SKU-000101",
        category="Home",
        price=Decimal("15.00"),
        quantity=None,
        created_at=ts("2025-05-10 10:00:05"),
    )
    base.update(kw)
    order = [
        "event_id", "event_type", "timestamp", "session_id", "user_id", "page_url", "device_type", "country",
        "ip_address", "product_id", "category", "price", "quantity", "created_at",
    ]
    return tuple(base[k] for k in order)


# A bicycle workshop, invented for these tests. Each order reaches a branch of the models:
# (id, customer, date, status, payment, total, shipping).
WORKSHOP_ORDERS = [
    (501, 1, "2023-01-10", "completed", "pp", "62.00", "12.00"),
    (502, 1, "2023-06-12", "completed", "cc", "181.00", "6.00"),
    (503, 2, "2023-05-20", "completed", "db", "335.00", "10.00"),
    (504, 2, "2023-01-20", "cancelled", "cc", "90.00", "5.00"),
    (505, 3, "2023-03-21", "completed", "bc", "5400.00", "100.00"),
    (506, 3, "2023-03-21", "completed", "pp", "760.00", "0.00"),
    (507, 4, "2023-06-25", "shipped", "cc", "45.00", "5.00"),
    (508, 4, "2023-06-01", "returned", "pp", "70.00", "5.00"),
    (509, 1, "2023-06-28", "completed", "db", "41.00", "6.00"),
]

# Its customers: (id, country, segment). The last one never ordered.
WORKSHOP_CUSTOMERS = [
    (1, "GERMANY", "standard"), (2, "USA", "premium"), (3, "UK", "enterprise"), (4, "USA", "standard"),
    (5, "FRANCE", "premium"),
]

# The products that orders of each size stand for: (id, price, cost).
WORKSHOP_PRODUCTS = [
    (101, "910.00", "640.00"), (102, "18.50", "7.25"), (107, "95.00", "41.00"), (108, "365.00", "210.00"),
    (109, "275.00", "160.00"),
]


def workshop_tables(spark):
    orders = table(spark, "raw_orders", [
        (i, c, dt.date.fromisoformat(d), s, p, Decimal(t), Decimal(sh)) for i, c, d, s, p, t, sh in WORKSHOP_ORDERS
    ])
    customers = table(spark, "raw_customers", [
        (i, f"first{i}", f"last{i}", f"c{i}@example.com", dt.date(2022, 11, 5), country, seg)
        for i, country, seg in WORKSHOP_CUSTOMERS
    ])
    products = table(spark, "raw_products", [
        (i, f"Part {i}", "Bicycles", Decimal(p), Decimal(c), "Supplier") for i, p, c in WORKSHOP_PRODUCTS
    ])
    return customers, orders, products
