"""Event queries against their reference SQL, on the sf0.01 tables and the odd tables."""

import pytest

from cartwheel.operators.reference_sql import reference_sql
from cartwheel.plans import events
from tests.compare import reference_rows, same_rows

QUERIES = ["enrich_events", "hourly_metrics", "product_metrics", "user_sessions", "product_interactions", "event_stats"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_query_matches_reference(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    df = getattr(events, name)(spark, tables)
    same_rows(df, reference_rows(tables, reference_sql(name), df.columns))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_events_match_reference(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    df = events.EventData(spark, tables).valid
    same_rows(df, reference_rows(tables, reference_sql("valid_events"), df.columns))
