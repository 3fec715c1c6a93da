"""Test ledger reports and audits against hand-computed results."""

from datetime import date

from subledger.plans.audits import queries
from subledger.plans.ledger.queries import daily_revenue, invoice_payments
from tests.builders import (
    at,
    charge,
    delivery,
    make_revenue_event,
    invoice,
    ledger_row,
    refund,
    rule,
    make_store_delivery,
)
from tests.comparing import values


def test_classifies_invoices_by_billing_reason_and_first_line_item(spark, given):
    trial_line = {"period": {"starts": 1}, "plan": {"trial_period_days": 3}}
    creation_fields = {"billing_reason": "subscription_create"}
    cases = [
        (creation_fields | {"lines": {"data": [trial_line]}}, "trial_to_paid"),
        (
            creation_fields
            | {"lines": {"data": [trial_line | {"period": None}, trial_line]}},
            "new_subscription",
        ),
        (
            creation_fields
            | {"subscription_details": {"metadata": {"offer_kind": "trial"}}},
            "trial_to_paid",
        ),
        (creation_fields | {"metadata": {"offer_kind": "trial"}}, "new_subscription"),
        ({"billing_reason": "subscription_threshold"}, "one_time_purchase"),
        ({"billing_reason": "Manual"}, "renewal"),
        ({}, "renewal"),
    ]
    invoices = [
        invoice(f"in_{index}", 1, **fields) for index, (fields, _) in enumerate(cases)
    ]
    invoices += [invoice("free", 0), invoice("unpaid", 5, status="open")]
    payments = invoice_payments(spark, given(billing_invoices=invoices).folder)
    expected = [(transaction_type, 0.01, "USD") for _, transaction_type in cases]
    assert (
        values(payments, "transaction_type", "price", "currency", by="dedupe_key")
        == expected
    )


def test_daily_revenue_uses_new_york_day_boundaries(spark, given):
    rows = [
        ledger_row("billing_issue", "2024-06-10"),
        ledger_row("renewal", "2024-06-11T03:59", 1.0025),
        ledger_row("one_time_purchase", "2024-06-11T03:59:30", 1.0025),
        ledger_row("refund", "2024-06-11T04:00", 3),
        ledger_row("renewal", "2024-06-11T04:00", 9, is_sandbox=True),
    ]
    revenue = daily_revenue(spark, given(stored_ledger=rows).folder)
    assert values(revenue, "day", *revenue.columns[3:]) == [
        (date(2024, 6, 10), 0, 0, 1, 1, 0, 1, 2.01, 0, 2.01),
        (date(2024, 6, 11), 0, 0, 0, 0, 1, 0, 0, 3, -3),
    ]


def test_delivery_audit_assigns_first_matching_outcome(spark, given):
    feed = [
        make_store_delivery("renewal"),
        make_store_delivery("renewal"),
        make_store_delivery("renewal"),
        delivery("{"),
    ]
    feed += [
        make_store_delivery("unknown", store="webpay"),
        make_store_delivery("initial_purchase", periodType="TRIAL"),
    ]
    audit = queries.feed_delivery_audit(spark, given(store_feed=feed).folder)
    expected = [
        ("added", 1),
        ("duplicate", 2),
        ("invalid", 1),
        ("other_feed", 1),
        ("skipped", 1),
    ]
    assert values(audit, "outcome", "deliveries", by="first_ingest_id") == expected


def test_duplicate_web_sales_match_within_one_hour(spark, given):
    def make_web_sale(millis: int, **fields) -> dict:
        return ledger_row(
            "renewal", -9, 1, store="WEBPAY", purchased_at_ms=millis, **fields
        )

    legacy_rows = [make_web_sale(0), make_web_sale(7_200_000)]
    backfilled_rows = [
        make_web_sale(millis, backfilled=True, dedupe_key=str(millis))
        for millis in (3_600_000, 10_800_001)
    ]
    duplicates = queries.double_counted_web_sales(
        spark, given(stored_ledger=legacy_rows + backfilled_rows).folder
    )
    assert values(duplicates, "twins", "twin_ingest_id", by="ingest_id") == [
        (2, legacy_rows[0]["ingest_id"]),
        (0, None),
    ]


def test_billing_reconciliation_reports_all_four_mismatch_types(spark, given):
    ledger_payments = [
        ("right", 1),
        ("doubled", 0.5),
        ("doubled", 0.5),
        ("off", 1.000001),
        ("unknown", 1),
    ]
    inputs = given(
        billing_invoices=[invoice(key, 100) for key in ("right", "doubled", "off")],
        billing_charges=[charge("refunded", 100, invoice="right", amount_refunded=40)],
        stored_ledger=[
            ledger_row("renewal", -9, price, dedupe_key=key)
            for key, price in ledger_payments
        ],
    )
    assert values(
        queries.billing_reconciliation(spark, inputs.folder),
        "dedupe_key",
        "problem",
        "provider_price",
    ) == [
        ("doubled", "doubled", 1),
        ("off", "amount_differs", 1),
        ("refunded", "missing", -0.4),
        ("unknown", "unexpected", None),
    ]


def test_ledger_gaps_are_events_with_no_production_match_on_time_and_kind(spark, given):
    events = [
        make_revenue_event("renewal", -9, 1),
        refund(-9, 2),
        make_revenue_event("renewal", -2, 3),
        make_revenue_event("renewal", -1, 0),
    ]
    rows = [
        ledger_row("new_subscription", -9, 7),
        ledger_row("renewal", -2, 3, is_sandbox=True),
    ]
    gaps = queries.warehouse_ledger_gaps(
        spark, given(revenue_events=events, stored_ledger=rows).folder
    )
    assert values(gaps, "kind", "price") == [("payment", 3), ("refund", -2)]


def test_revenue_event_quality_counts_each_defect_type(spark, given):
    orphan_renewal = make_revenue_event("renewal", 0, 1, install_date=at(0))
    events = [
        orphan_renewal,
        orphan_renewal,
        make_revenue_event("renewal", 0.001, 1, country_code="us", install_date=at(1)),
    ]
    events.append(refund(-1, -1, sub="", purchased_at=None))
    quality = queries.revenue_event_quality(spark, given(revenue_events=events).folder)
    assert values(quality, *quality.columns[1:]) == [(3, 1, 1, 1, 1, 1, 1, 1, 1)]


def test_ongoing_feed_gap_is_reported_as_open_outage(spark, given):
    timestamps = [
        "2024-06-30T08:30",
        *["2024-06-30T09:29"] * 5,
        "2024-06-30T10:29",
        "2024-06-30T11:00",
    ]
    outages = queries.feed_outages(
        spark,
        given(
            store_feed=[delivery("{}", timestamp) for timestamp in timestamps]
        ).folder,
    )
    columns = ("silent_hours", "missed_deliveries", "is_open", "is_outage")
    assert values(outages, *columns) == [(1, 3, False, False), (25, 50, True, True)]


def test_label_rule_audit_flags_only_fully_shadowed_rules(spark, given):
    rules = [
        rule("store", "pro", "A", match_type)
        for match_type in ("equals", "prefix", "contains")
    ]
    rules += [rule("store", "pro.max", "B", "prefix"), rule("store", "my.pro", "C")]
    feed = [make_store_delivery("renewal", productId="my.pro")]
    audit = queries.label_rule_audit(
        spark, given(label_rules=rules, store_feed=feed).folder
    )
    expected = [
        (None, 0),
        (None, 0),
        (None, 1),
        (rules[1]["rule_id"], 0),
        (rules[2]["rule_id"], 0),
    ]
    assert values(audit, "outranked_by", "rows_decided", by="rule_id") == expected
