"""Incremental loads against full recomputation or brute-force Python versions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.operators import incremental as inc
from cartwheel.operators import metrics
from cartwheel.plans import incremental as plans
from cartwheel.plans.events import EventData
from cartwheel.plans.warehouse import Warehouse
from cartwheel.sources import store
from cartwheel.sources.tables import read_table


def _best(rows, key_fn, attrs):
    """Brute force: greatest (updated_at, attrs...) per key, NULL lowest, text by code point."""
    def k(r):
        return tuple((v is not None, v if v is not None else "") for v in (r["updated_at"], *[r[a] for a in attrs]))

    out = {}
    for r in rows:
        key = key_fn(r)
        if key not in out or k(r) > k(out[key]):
            out[key] = r
    return out


def test_customer_upsert_equals_latest_over_all(spark, sf001):
    got = {r.customer_id: r.asDict() for r in plans.customer_upsert(spark, sf001).collect()}
    rows = [r.asDict() for r in read_table(spark, sf001, "customer_updates").collect() if r.updated_at is not None]
    want = _best(rows, lambda r: r["customer_id"], plans.CUSTOMER_ATTRS)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k] == {c: w[c] for c in plans.CUSTOMER_COLUMNS}


def test_scd2_equals_brute_force(spark, odd):
    got = {(r.customer_id, r.valid_from): r for r in plans.customer_history_scd2(spark, odd).collect()}
    rows = [r.asDict() for r in read_table(spark, odd, "customer_updates").collect() if r.updated_at is not None]
    versions = _best(rows, lambda r: (r["customer_id"], r["updated_at"]), plans.CUSTOMER_ATTRS)
    by_customer = {}
    for (c, t) in versions:
        by_customer.setdefault(c, []).append(t)
    assert got.keys() == versions.keys()
    for (c, t), v in versions.items():
        later = sorted(x for x in by_customer[c] if x > t)
        g = got[(c, t)]
        assert g.valid_to == (later[0] if later else None)
        assert g.is_current == (not later)
        assert (g.email, g.country, g.customer_segment, g.first_name, g.last_name) == (
            v["email"], v["country"], v["customer_segment"], v["first_name"], v["last_name"]
        )


def test_next_in_series_splits_a_hot_key(spark):
    # One key holds most rows; with many range partitions it spans several of them.
    t = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=d) for d in range(200)]
    df = spark.createDataFrame([(1, x) for x in t] + [(2, t[0]), (3, t[5]), (3, t[1])], "k bigint, ts timestamp")
    out = {(r.k, r.ts): r.next_ts for r in inc.next_in_series(df, "k", "ts", parts=16).collect()}
    assert [out[(1, x)] for x in t] == t[1:] + [None]
    assert out[(2, t[0])] is None
    assert out[(3, t[1])] == t[5] and out[(3, t[5])] is None


def test_daily_revenue_first_load_is_full_and_rerun_changes_nothing(spark, sf001, tmp_path):
    fct = Warehouse(spark, sf001).fct_orders
    table = store.VersionedTable(spark, str(tmp_path / "daily"))
    once = plans.load_daily_revenue(table, fct)
    full = metrics.daily_revenue(fct)
    assert once.exceptAll(full.select(*once.columns)).count() == 0 and once.count() == full.count()
    again = plans.load_daily_revenue(table, fct)
    assert again.exceptAll(once).count() == 0 and again.count() == once.count()


def test_daily_revenue_ignores_late_rows_for_loaded_days(spark, tmp_path):
    rows = [
        (1, dt.date(2025, 4, 1), True, Decimal("10.00")),
        (2, dt.date(2025, 4, 2), True, Decimal("20.00")),
        (3, dt.date(2025, 4, 1), True, Decimal("5.00")),  # late, for a loaded day
        (4, dt.date(2025, 4, 3), True, Decimal("7.00")),
    ]
    fct = spark.createDataFrame(rows, "order_id bigint, order_date date, is_completed boolean, order_total decimal(10,2)")
    fct = fct.withColumns({
        "order_subtotal": F.col("order_total").cast("decimal(11,2)"), "shipping_cost": F.lit(0).cast("decimal(10,2)"),
        "payment_method": F.lit("paypal"), "customer_segment": F.lit("premium"), "country_code": F.lit("UK"),
    })
    table = store.VersionedTable(spark, str(tmp_path / "daily"))
    plans.load_daily_revenue(table, fct.filter("order_id < 3"))
    out = {r.date_day: r.total_revenue for r in plans.load_daily_revenue(table, fct).collect()}
    assert out == {dt.date(2025, 4, 1): Decimal("10.00"), dt.date(2025, 4, 2): Decimal("20.00"), dt.date(2025, 4, 3): Decimal("7.00")}
    reopened = store.VersionedTable(spark, str(tmp_path / "daily2"))
    plans.load_daily_revenue(reopened, fct.filter("order_id < 3"))
    out = {r.date_day: r.total_revenue for r in plans.load_daily_revenue(reopened, fct, lookback_days=5).collect()}
    assert out[dt.date(2025, 4, 1)] == Decimal("15.00")


def test_daily_revenue_incremental_against_reference(spark, sf001):
    got = {r.date_day: r for r in plans.daily_revenue_incremental(spark, sf001).collect()}
    full = {r.date_day: r for r in Warehouse(spark, sf001).daily_revenue.collect()}
    assert got.keys() == full.keys()
    fct = Warehouse(spark, sf001).fct_orders
    cut = plans.first_late_order(fct)
    mark = fct.filter(F.col("order_id") < cut).agg(F.max("order_date")).first()[0]
    for d, r in got.items():
        if d > mark:
            assert r == full[d]


def test_ltv_incremental_recomputes_changed_customers_from_full_history(spark, sf001):
    got = {r.customer_id: r for r in plans.customer_ltv_incremental(spark, sf001).collect()}
    fct = Warehouse(spark, sf001).fct_orders
    full = {r.customer_id: r for r in metrics.customer_lifetime_value(fct, dt.date(2025, 6, 1)).collect()}
    changed = {r.customer_id for r in fct.filter(F.col("order_date") >= F.lit(dt.date(2025, 4, 30))).select("customer_id").collect()}
    assert got.keys() == full.keys()
    for c in changed:
        assert got[c] == full[c]
    for c in set(got) - changed:
        assert got[c].last_calculated_date == dt.date(2025, 4, 30)


def test_window_replay_one_by_one_equals_ordered(spark, sf001, tmp_path):
    fct = Warehouse(spark, sf001).fct_orders
    ends = inc.month_ends(dt.date(2024, 1, 31), dt.date(2024, 12, 31))
    runs = plans.windowed_ltv_runs(fct, ends).select(*metrics.LTV_COLUMNS, "run").cache()
    one = plans.replay_runs_one_by_one(store.VersionedTable(spark, str(tmp_path / "a")), runs, len(ends))
    batch = store.upsert_ordered(store.VersionedTable(spark, str(tmp_path / "b")), runs, ["customer_id"], "run")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, batch.collect()))
    runs.unpersist()


def test_run_windows_overlap_on_month_ends(spark):
    ends = inc.month_ends(dt.date(2019, 1, 31), dt.date(2019, 3, 31))
    df = spark.createDataFrame([(dt.date(2018, 12, 1),), (dt.date(2019, 1, 31),), (dt.date(2019, 2, 10),), (dt.date(2019, 4, 1),)], "d date")
    runs = sorted((r.d, r.run) for r in inc.runs_of_rows(df, "d", ends).collect())
    assert runs == [(dt.date(2018, 12, 1), 1), (dt.date(2019, 1, 31), 1), (dt.date(2019, 1, 31), 2), (dt.date(2019, 2, 10), 2)]


def test_hourly_upsert_keeps_early_hours_and_reports_range(spark, sf001, tmp_path):
    data = EventData(spark, sf001)
    table = store.VersionedTable(spark, str(tmp_path / "h"))
    early = data.valid.filter(F.col("created_at") < F.lit(plans.HOURLY_FIRST_LOAD_BEFORE))
    first, _ = plans.upsert_hours(table, early, plans.em.DEFAULT_START, plans.em.DEFAULT_END)
    out, hours = plans.upsert_hours(table, data.valid, plans.HOURLY_RELOAD_FROM, plans.em.DEFAULT_END)
    assert hours == 408 and out.count() == 744
    full = {r.hour: r for r in plans.em.hourly_metrics(data.valid).collect()}
    before = {r.hour: r for r in first.collect()}
    for r in out.collect():
        expect = full[r.hour] if r.hour >= plans.HOURLY_RELOAD_FROM.replace(tzinfo=None) else before[r.hour]
        assert r == expect


def test_high_water_filter(spark, sf001):
    out = plans.high_water_filter(spark, sf001)
    assert out.agg(F.min("order_date")).first()[0] > dt.date(2025, 4, 30)
    orders = Warehouse(spark, sf001).stg_orders
    assert out.count() == orders.filter(F.col("order_date") > F.lit(dt.date(2025, 4, 30))).count()
    assert inc.high_water_filter(orders, "order_date", None, "order_date").count() == orders.count()
