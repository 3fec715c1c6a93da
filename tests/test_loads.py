"""Tests for incremental loads of typed tables and stored facts."""

import pytest

from subledger.jobs import facts, loads
from subledger.plans.catalog import get_named_queries
from subledger.sources.events import open_event_table, scan_events
from subledger.sources.feeds import parse_store_feed
from subledger.sources.inputs import Inputs
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    delivery,
    make_revenue_event,
    make_store_delivery,
    write_tables,
)
from tests.comparing import assert_matches_sql, values


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=2)


def test_malformed_deliveries_are_flagged_invalid_and_keep_raw_body(given, tmp_path):
    feed = [
        make_store_delivery("renewal"),
        delivery("not JSON, on purpose"),
        make_store_delivery("expiration"),
    ]
    for batch in (feed[:2], feed):
        table = loads.load_feed(
            given(store_feed=batch).read("store_feed"), parse_store_feed, str(tmp_path)
        )
    assert values(table.read().filter("valid"), "event_type", "body") == [
        ("expiration", None),
        ("renewal", None),
    ]
    assert values(table.read().filter("NOT valid"), "body") == [feed[1]["body"]]


def test_scan_events_filters_by_app_event_name_and_half_open_range(
    spark, given, tmp_path
):
    matching_events = [
        make_revenue_event("renewal", "2024-05-31T23:00"),
        make_revenue_event("renewal", "2024-06-01"),
    ]
    excluded_events = [
        make_revenue_event("renewal", "2024-05-31T22:59"),
        make_revenue_event("renewal", "2024-06-02"),
        make_revenue_event("expiration", "2024-06-01"),
        make_revenue_event("renewal", "2024-06-01", application_id=2),
        make_revenue_event("renewal", "2024-06-01", is_sandbox=True),
    ]
    table = open_event_table(spark, str(tmp_path), "revenue_events")
    for batch in (matching_events + matching_events, matching_events + excluded_events):
        loads.load_revenue_events(
            given(revenue_events=batch).read("revenue_events"), table
        )
    result_df = scan_events(
        table.read(),
        apps=[1],
        names=["renewal"],
        since="2024-05-31T23:00",
        until="2024-06-02",
    )
    assert values(result_df, "event_id") == [row["event_id"] for row in matching_events]


@pytest.fixture(scope="module")
def raw_and_loaded(spark, tables, tmp_path_factory) -> tuple[str, str]:
    """Return a directory of raw tables and a directory with both event tables loaded from two overlapping batches."""
    loaded_dir = tmp_path_factory.mktemp("loaded")
    for batch in ({name: rows[:500] for name, rows in tables.items()}, tables):
        raw_inputs = Inputs(spark, write_tables(tmp_path_factory.mktemp("raw"), batch))
        for name, load_events in (
            ("app_events", loads.load_app_events),
            ("revenue_events", loads.load_revenue_events),
        ):
            load_events(
                raw_inputs.read(name),
                open_event_table(spark, f"{loaded_dir}/{name}.parquet", name),
            )
    return raw_inputs.folder, str(loaded_dir)


@pytest.mark.parametrize(
    "name", ["user_lifetime_value", "install_funnel", "plan_switches"]
)
def test_reports_match_on_raw_and_loaded_tables(spark, raw_and_loaded, name):
    raw_dir, loaded_dir = raw_and_loaded
    assert_matches_sql(name, get_named_queries()[name](spark, loaded_dir), raw_dir)


def test_query_on_loaded_table_skips_parsing_and_deduplication(
    spark, raw_and_loaded, capsys
):
    get_named_queries()["user_lifetime_value"](spark, raw_and_loaded[1]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "json" not in plan
