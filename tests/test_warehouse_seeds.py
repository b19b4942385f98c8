"""The warehouse models on a small workshop (9 orders, 5 customers), against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import customers as cust
from cartwheel.operators import metrics, orders, staging, trends
from tests.builders import workshop_tables

AS_OF = dt.date(2023, 6, 30)


@pytest.fixture(scope="module")
def models(spark):
    raw_c, raw_o, raw_p = workshop_tables(spark)
    c = staging.stg_customers(raw_c)
    o = staging.stg_orders(raw_o)
    p = staging.stg_products(raw_p)
    agg = cust.customer_order_aggregates(o)
    ico = cust.int_customer_orders(c, agg, AS_OF)
    dim = cust.dim_customers(ico)
    items = orders.int_order_items(staging.derive_order_items(o, keep=("order_total", "payment_method")), p)
    fct = orders.fct_orders(o, dim, orders.order_item_totals(items))
    return dict(c=c, o=o, p=p, ico=ico, dim=dim, items=items, fct=fct)


def test_derived_lines_round_half_to_even(models):
    lines = {r.order_id: (r.product_id, r.quantity) for r in models["items"].collect()}
    assert lines == {
        501: (102, 2),  # a subtotal of 50 is one step, plus 1
        502: (107, 5),  # 175 / 50 = 3.5 rounds up to 4
        503: (109, 7),  # 325 / 50 = 6.5 rounds down to 6
        505: (101, 1),
        506: (108, 1),
        509: (102, 2),  # 35 / 50 = 0.7 rounds to 1
    }


def test_customer_values(models):
    rows = {r.customer_id: r for r in models["ico"].collect()}
    assert rows[1].lifetime_value == Decimal("284.00")
    assert rows[1].customer_lifetime_days == 169
    assert rows[1].payment_methods_used == "credit_card, debit_card, paypal"
    assert [rows[i].customer_status for i in (1, 2, 3, 5)] == ["active", "declining", "at_risk", "never_ordered"]
    assert rows[1].value_segment == "low_value" and rows[3].value_segment == "medium_value"
    assert rows[4].lifetime_value == Decimal("0.00") and rows[4].completed_orders == 0


def test_lifetime_value(models):
    ltv = {r.customer_id: r for r in metrics.customer_lifetime_value(models["fct"], AS_OF).collect()}
    assert ltv[1].predicted_ltv == pytest.approx(426.0)  # 284 / 3 orders * 3 dates * 1.5
    assert ltv[3].predicted_ltv == pytest.approx(4620.0)  # 6160 / 2 orders * 1 date * 1.5
    assert ltv[4].predicted_ltv is None and ltv[4].total_revenue == Decimal("0.00")


def test_daily_revenue_totals(models):
    daily = metrics.daily_revenue(models["fct"])
    assert daily.count() == 8
    t = daily.agg(*[F.sum(c).alias(c) for c in daily.columns if c.startswith("revenue_") or c == "total_revenue"]).first()
    assert t.total_revenue == Decimal("6779.00")
    assert t.revenue_credit_card == Decimal("181.00")
    assert t.revenue_paypal == Decimal("822.00")
    assert t.revenue_debit_card == Decimal("376.00")
    assert t.revenue_premium == Decimal("335.00")
    assert t.revenue_enterprise == Decimal("6160.00")
    assert t.revenue_standard == Decimal("284.00")
    assert t.revenue_usa == Decimal("335.00")
    assert t.revenue_uk == Decimal("6160.00")


def test_trend_on_last_day(models):
    last = trends.revenue_trends(metrics.daily_revenue(models["fct"])).first()
    assert last.date_day == dt.date(2023, 6, 28)
    assert last.revenue_7day_ma == pytest.approx(959.571429, abs=1e-6)  # all but the first of 8 days
    assert last.revenue_30day_ma == pytest.approx(847.375, abs=1e-6)
    assert last.revenue_30days_ago is None and last.mom_growth_rate is None


def test_pivot_adds_up_to_completed_revenue(models):
    pivot = metrics.revenue_pivot(models["fct"])
    total = pivot.select(sum(F.col(c) for c in pivot.columns if c.startswith("revenue_")).alias("t")).agg(F.sum("t")).first()[0]
    assert total == Decimal("6779.00")


def test_fact_day_of_week_starts_sunday(models):
    row = models["fct"].filter(F.col("order_id") == 501).first()  # 2023-01-10 was a Tuesday
    assert row.order_day_of_week == 2


def test_cohorts_by_hand(models):
    retention = {
        (str(r.cohort_month), r.months_since_first_order): (r.cohort_customers, r.active_customers)
        for r in cust.order_cohort_retention(models["o"]).collect()
    }
    assert retention == {
        ("2023-01-01", 0): (2, 1),
        ("2023-01-01", 4): (2, 1),
        ("2023-01-01", 5): (2, 1),
        ("2023-03-01", 0): (1, 1),
        ("2023-06-01", None): (1, 0),  # nobody of this cohort completed an order
    }
