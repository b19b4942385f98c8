"""Customer history loaded in parts, versions in force on a day, and the repair of daily revenue."""

import datetime as dt
import random

from cartwheel.operators import incremental as inc
from cartwheel.plans import incremental as plans
from cartwheel.plans.warehouse import Warehouse
from cartwheel.sources import store
from cartwheel.sources.tables import read_table

UTC = dt.timezone.utc


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_loaded_in_parts_equals_one_load(spark, odd, tmp_path):
    changes = read_table(spark, odd, "customer_updates")
    whole = inc.scd2_history(changes, "customer_id", "updated_at", plans.CUSTOMER_ATTRS).select(*plans.HISTORY_COLUMNS)
    table = store.VersionedTable(spark, str(tmp_path / "history"))
    # Parts by a hash of the time, so that each one brings changes from between those loaded before.
    part = "pmod(xxhash64(updated_at, email), 3)"
    for k in (0, 1, 2, 1):
        loaded = plans.load_customer_history(table, changes.where(f"{part} = {k}"))
    assert _rows(loaded) == _rows(whole)


def test_only_customers_with_changes_are_renewed(spark):
    schema = "customer_id long, segment string, updated_at timestamp"
    day = lambda d: dt.datetime(2024, 1, d)
    first = spark.createDataFrame([(1, "a", day(1)), (1, "c", day(9)), (2, "a", day(1))], schema)
    history = inc.scd2_history(first, "customer_id", "updated_at", ["segment"])
    late = spark.createDataFrame([(1, "b", day(5)), (3, "a", None)], schema)
    renewed = inc.renewed_history(history, late, "customer_id", "updated_at", ["segment"])
    assert _rows(renewed) == [
        (1, "a", day(1), day(5), False), (1, "b", day(5), day(9), False), (1, "c", day(9), None, True)
    ]


def test_versions_in_force_equal_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    times = lambda n: sorted({start + dt.timedelta(hours=rng.choice([0, 0, 6, 23]), days=rng.randint(0, 40)) for _ in range(n)})
    versions = [(c, t, f"{c}-{k}") for c in range(12) for k, t in enumerate(times(3 * c))]
    facts = [(k, rng.choice([*range(12), 99, None, 11, 11, 11]), start.date() + dt.timedelta(days=rng.randint(-3, 45))) for k in range(400)]
    facts += facts[:20] + [(1000, 5, None)]
    found = inc.join_in_force(
        spark.createDataFrame(facts, "id long, customer long, day date"),
        spark.createDataFrame(versions, "customer long, valid_from timestamp, segment string"),
        "customer", "day", ["segment", "valid_from"],
    )
    expected = []
    for k, customer, day in facts:
        end = None if day is None else dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        known = [(t, segment) for c, t, segment in versions if c == customer and end and t < end]
        expected.append((k, customer, day, *(max(known)[::-1] if known else (None, None))))
    assert _rows(found) == sorted(expected, key=str)


def test_no_order_is_dropped_or_multiplied(spark, odd):
    found = plans.orders_with_customer_history(spark, odd)
    orders = Warehouse(spark, odd).stg_orders
    assert _rows(found.select("order_id", "order_total")) == _rows(orders.select("order_id", "order_total"))
    assert found.where("is_current").count() > 0
    assert found.where("customer_segment IS NOT NULL AND customer_segment <> lower(customer_segment)").count() == 0


def test_only_days_out_of_date_are_repaired(spark, odd, tmp_path):
    fct = plans.materialized_fct(Warehouse(spark, odd), str(tmp_path))
    table = store.VersionedTable(spark, str(tmp_path / "daily_revenue"))
    plans.load_daily_revenue(table, fct.where("order_id % 50 <> 0"))  # the others arrive after their day was loaded
    before = {tuple(r) for r in table.read().collect()}
    repaired = plans.repair_daily_revenue(table, fct).collect()
    wanted = {tuple(r) for r in plans.metrics.daily_revenue(fct).select(*plans.metrics.DAILY_REVENUE_COLUMNS).collect()}
    assert {tuple(r)[:-1] for r in repaired} == wanted
    assert {tuple(r)[:-1] for r in repaired if r.repaired} == wanted - before
    assert 0 < len(wanted - before) < len(wanted)
    assert not any(r.repaired for r in plans.repair_daily_revenue(table, fct).collect())


def test_nulls_count_as_equal_values(spark):
    schema = "day int, a int, b int"
    current = spark.createDataFrame([(1, None, 2), (2, None, 2), (3, 1, 1)], schema)
    wanted = spark.createDataFrame([(1, None, 2), (2, 5, 2), (3, 1, None), (4, None, None)], schema)
    assert _rows(store.rows_out_of_date(current, wanted)) == [(2, 5, 2), (3, 1, None), (4, None, None)]
