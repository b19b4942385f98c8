"""CSV seeds: exact round trip, blanks kept, empty text as NULL, bad lines fail the job."""

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel.sources.seeds import load_seed, write_seed
from cartwheel.sources.tables import schema_of
from tests.builders import table


def test_round_trip_keeps_blanks_and_reads_empty_as_null(spark, tmp_path):
    rows = [
        (1, 10, dt.date(2025, 1, 2), " completed ", "cc", Decimal("10.50"), Decimal("1.00")),
        (2, None, dt.date(2025, 1, 3), "", None, Decimal("0.00"), None),
        (3, 12, None, 'say "hi", ok', "pp", None, Decimal("2.25")),
    ]
    path = str(tmp_path / "orders_csv")
    write_seed(table(spark, "raw_orders", rows), path)
    back = sorted(map(tuple, load_seed(spark, path, schema_of("raw_orders")).collect()), key=lambda r: r[0])
    want = [rows[0], (2, None, dt.date(2025, 1, 3), None, None, Decimal("0.00"), None), rows[2]]
    assert back == want


def test_bad_line_fails_the_job(spark, tmp_path):
    path = tmp_path / "bad.csv"
    # A made-up seed with one line whose date cannot be parsed.
    path.write_text(
        "order_id,customer_id,order_date,order_status,payment_method,order_total,shipping_cost\n"
        "1,2,2025-01-01,completed,cc,10.00,1.00\n"
        "2,3,not-a-date,completed,cc,11.00,1.00\n"
    )
    with pytest.raises(Exception):
        load_seed(spark, str(path), schema_of("raw_orders")).collect()


def test_inferred_types_without_schema(spark, tmp_path):
    path = tmp_path / "seed.csv"
    path.write_text("id,name,price\n1,a,2.5\n2,b,3.0\n")
    df = load_seed(spark, str(path))
    assert dict(df.dtypes) == {"id": "int", "name": "string", "price": "double"}
