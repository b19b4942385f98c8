"""Lifetime value from stored totals per customer and day."""

import datetime as dt
import random
from decimal import Decimal

from cartwheel.operators import metrics
from cartwheel.sources import store

AS_OF = dt.date(2025, 6, 1)


def made_up_orders(spark):
    """Orders invented for the test: few customers and dates, gaps in every column."""
    draw = random.Random(5)
    rows = [
        (
            number,
            draw.choice([None, 1, 1, 1, 2, 3, 4]),
            draw.choice([None, *(dt.date(2025, 5, day) for day in range(1, 9))]),
            draw.choice([None, *(Decimal(n) / 7 for n in range(9))]),
            draw.choice([True, True, False, None]),
        )
        for number in range(400)
    ] + [(400, 5, dt.date(2025, 5, 1), Decimal(9), False)]
    schema = "order_id int, customer_id int, order_date date, order_total decimal(12,2), is_completed boolean"
    rows = [(*r[:3], None if r[3] is None else r[3].quantize(Decimal("0.01")), r[4]) for r in rows]
    return spark.createDataFrame(rows, schema)


def test_any_cut_into_loads_equals_the_full_recomputation(spark, tmp_path):
    orders = made_up_orders(spark)
    wanted = sorted(map(str, metrics.customer_lifetime_value(orders, AS_OF).collect()))
    for loads in (1, 3):
        days = store.CombiningTable(spark, str(tmp_path / f"days_{loads}"), metrics.add_customer_days)
        for number in range(loads):
            days.load(metrics.customer_days(orders.filter(f"order_id % {loads} = {number}")), number)
        days.load(metrics.customer_days(orders), loads - 1)  # a repeated load adds nothing
        assert sorted(map(str, metrics.lifetime_value_of_days(days.read(), AS_OF).collect())) == wanted
        days.fold()
        assert sorted(map(str, metrics.lifetime_value_of_days(days.read(), AS_OF).collect())) == wanted


def test_a_load_reads_new_orders_only(spark, tmp_path):
    made_up_orders(spark).selectExpr("*", "int(order_id < 300) AS old").write.partitionBy("old").parquet(f"{tmp_path}/orders")
    days = store.CombiningTable(spark, str(tmp_path / "days"), metrics.add_customer_days)
    orders = spark.read.parquet(f"{tmp_path}/orders")
    days.load(metrics.customer_days(orders.filter("old = 1")), 0)
    days.load(metrics.customer_days(orders.filter("old = 0")), 1)
    value = metrics.lifetime_value_of_days(days.read(), AS_OF)
    assert all("/days/" in file for file in value.inputFiles())
    assert value.schema == metrics.customer_lifetime_value(orders, AS_OF).schema
