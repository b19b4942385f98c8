"""Warehouse models against their reference SQL, on the sf0.01 tables and the odd tables."""

import pytest

from cartwheel.operators.reference_sql import reference_sql
from cartwheel.plans import warehouse
from tests.compare import reference_rows, same_rows

MODELS = [
    "stg_customers", "stg_orders", "stg_products", "derive_order_items", "customer_order_aggregates",
    "int_customer_orders", "int_order_items", "int_order_items_real", "order_item_totals",
    "customer_lifetime_value", "daily_revenue", "revenue_pivot", "revenue_trends", "revenue_trends_calendar",
    "moving_average", "period_growth",
]


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_matches_reference(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    df = getattr(warehouse, name)(spark, tables)
    same_rows(df, reference_rows(tables, reference_sql(name), df.columns))


@pytest.mark.parametrize("name", ["dim_customers", "fct_orders"])
def test_dimension_and_fact_match_reference(spark, sf001, name):
    df = getattr(warehouse.Warehouse(spark, sf001), name)
    same_rows(df, reference_rows(sf001, reference_sql(name), df.columns))
