"""Tests for the per-user purchase history table."""

import json

import pytest

from subledger.jobs.purchases import (
    merge_purchases,
    purchase_table,
    get_user_history,
    get_user_lifetime_value,
)
from subledger.operators.kpis.lifetime_value import (
    user_lifetime_value,
    with_running_totals,
)
from subledger.storage.files import get_total_bytes
from tests.awkward import generate_edge_case_tables
from tests.builders import make_app_event
from tests.comparing import assert_matches_sql, values

TOTAL_COLUMNS = ("gross", "refunded", "total", "payment_count")


def make_purchase_event(
    name: str, day_offset: float, price: float, user_id: str = "änn"
) -> dict:
    return make_app_event(
        name,
        day_offset,
        props=json.dumps({"original_app_user_id": user_id, "price": price}),
    )


@pytest.fixture
def table(spark, tmp_path):
    return purchase_table(spark, str(tmp_path))


def test_merge_handles_overlapping_and_out_of_order_batches(given, table, tiny_slices):
    events = generate_edge_case_tables(seed=5)["app_events"]
    for batch in (events[2::3], events[0::2], events[1::2]):
        merge_purchases(given(app_events=batch).read("app_events"), table)
    full_inputs = given(app_events=events)
    commits = table.commits()
    assert (
        merge_purchases(full_inputs.read("app_events"), table),
        table.commits(),
    ) == (0, commits)
    assert_matches_sql(
        "user_purchase_history", with_running_totals(table.read()), full_inputs.folder
    )


def test_late_events_update_running_totals_and_unknown_user_has_no_history(
    given, table
):
    late_events = [
        make_purchase_event("initial_purchase", -9, 0),
        make_purchase_event("renewal", -3, 2),
    ]
    for batch in (
        [make_purchase_event("renewal", -5, 4), make_purchase_event("refund", -1, 1)],
        late_events,
    ):
        merge_purchases(
            given(
                app_events=[*batch, make_purchase_event("renewal", -2, 9, "bob")]
            ).read("app_events"),
            table,
        )
    history = values(get_user_history(table, "änn"), "position", *TOTAL_COLUMNS)
    assert history == [
        (1, 0, 0, 0, 0),
        (2, 4, 0, 4, 1),
        (3, 6, 0, 6, 2),
        (4, 6, 1, 5, 2),
    ]
    assert values(get_user_lifetime_value(table, "änn"), *TOTAL_COLUMNS) == [
        (6, 1, 5, 2)
    ]
    assert values(
        get_user_lifetime_value(table, "o'nobody"), *TOTAL_COLUMNS, "first_seen"
    ) == [(0, 0, 0, 0, None)]
    assert get_user_history(table, "o'nobody").isEmpty()


def test_user_lookup_reads_under_ten_percent_of_table(spark, table, bytes_read):
    user_id_expr = "md5(STRING(id % 200000)) AS user_id"
    table.append(
        spark.range(1_000_000).selectExpr(
            "xxhash64(id) AS event_id", user_id_expr, "timestamp_seconds(id) AS ts"
        )
    )
    user_id = table.read().first().user_id
    assert get_user_history(table, user_id).count() == 5
    assert (
        bytes_read(lambda: get_user_lifetime_value(table, user_id).collect())
        < get_total_bytes(spark, table.path) / 10
    )


def test_user_filter_on_raw_events_matches_escaped_and_unescaped_ids(given):
    unescaped_event = make_app_event(
        "renewal", -1, props='{"original_app_user_id": "änn", "price": 2}'
    )
    events_df = given(
        app_events=[
            unescaped_event,
            make_purchase_event("renewal", -2, 3),
            make_purchase_event("renewal", -2, 9, "bob"),
        ]
    ).read("app_events")
    assert values(user_lifetime_value(events_df, ["änn"]), "user_id", "total") == [
        ("änn", 5)
    ]
