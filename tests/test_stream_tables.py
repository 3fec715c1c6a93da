"""Tests for the final output tables of streaming queries, using hand-computed expected values."""

from subledger.plans.streams import queries
from tests.builders import (
    at,
    make_app_event,
    make_billing_delivery,
    make_revenue_event,
    invoice,
    ledger_row,
    refund,
    spend_page,
    make_store_delivery,
    trial,
)
from tests.comparing import values


def test_payment_feeds_produce_ledger_deduplicated_deliveries_and_subscription_state(
    spark, given
):
    store_rows = [
        make_store_delivery("billing_issue", -9),
        *(make_store_delivery("renewal", -8, price) for price in (2, 99)),
    ]
    store_rows += [
        make_store_delivery("cancellation", -6, -0.5),
        make_store_delivery("billing_issue", -5),
    ]
    store_rows += [
        make_store_delivery("renewal", -4, 7, originalTransactionId="")
        for _ in range(2)
    ]
    invoice_payload = invoice("in_1", 400, subscription="s1")
    billing_rows = [
        make_billing_delivery(event_type, invoice_payload, -7)
        for event_type in ("invoice.paid", "invoice.payment_succeeded")
    ]
    input_dir = given(
        store_feed=store_rows,
        billing_feed=billing_rows,
        stored_ledger=[ledger_row("renewal", -20, 1)],
    ).folder

    new_rows = values(
        queries.stream_ledger(spark, input_dir),
        "recovered_from_billing",
        "lifetime_spend",
        by="received_at",
    )
    assert new_rows == [(False, None), (True, 3), (False, 7), *[(False, None)] * 4]
    assert values(
        queries.stream_delivery_dedupe(spark, input_dir), "price", by="ingest_id"
    ) == [0, 2, -0.5, 0, 7, 7, 4]
    state_df = queries.stream_subscription_state(spark, input_dir)
    assert values(state_df, *state_df.columns) == [
        ("s1", False, at(-8), at(-5), True, 1, 1, 1.5)
    ]


def test_per_app_activity_feed_includes_rows_beyond_global_limit(spark, given):
    rows = [ledger_row("renewal", -1, price) for price in range(61)] + [
        ledger_row("refund", -9, -1, app_name="Maps")
    ]
    feed_df = queries.stream_activity_feed(
        spark, given(stored_ledger=rows).folder
    ).filter("price < 2")
    assert values(feed_df, "price", "app_position", "position") == [
        (-1, 1, None),
        (1, 60, 60),
    ]


def test_event_streams_produce_hourly_revenue_install_funnel_and_trial_status(
    spark, given
):
    conversion = make_revenue_event(
        "renewal", "2024-06-13T09:59:59", 5, is_trial_conversion=True
    )
    events = [
        conversion,
        conversion,
        trial("2024-06-10T09:00"),
        refund("2024-06-13T10:00", 2, period_type="TRIAL"),
    ]
    app_events = [
        make_app_event("app_install", "2024-06-10T23:59", user)
        for user in ("u1", "u2", None)
    ]
    app_events += [
        make_app_event("paywall_open", "2024-06-11", "u2"),
        make_app_event("paywall_open", "2024-06-10", None),
    ]
    input_dir = given(revenue_events=events, app_events=app_events).folder

    hourly_df = queries.stream_hourly_revenue(spark, input_dir)
    assert values(hourly_df, *hourly_df.columns[2:], by="hour_start") == [
        (0, 0, 1, 0),
        (1, 0, 0, 5),
        (0, 1, 0, -2),
    ]
    funnel_df = queries.stream_install_funnel(spark, input_dir)
    assert values(funnel_df, "new_users", "paywalled_users", "trial_users") == [
        (3, 0, 1)
    ]
    assert values(
        queries.stream_trial_status(spark, input_dir), "status", "status_at"
    ) == [("converted", conversion["ts"])]
