"""Ingestion tests for the store and billing feeds, with hand-computed expected values."""

import pytest

from subledger.jobs.ingest import (
    IngestReport,
    ingest_billing_feed,
    ingest_store_feed,
    dead_letter_table,
)
from subledger.jobs.ledger_store import ledger_table
from subledger.operators import dedupe
from subledger.operators.ledger.billing import BillingLookups
from subledger.plans.ledger import queries
from tests.builders import (
    app,
    make_billing_delivery,
    charge,
    delivery,
    invoice,
    ledger_row,
    rule,
    make_store_delivery,
)
from tests.comparing import values


def ingest_store(inputs, ledger) -> IngestReport:
    return ingest_store_feed(
        inputs.read("store_feed"), inputs.read("label_rules"), ledger
    )


def test_store_events_are_classified_by_first_matching_rule(spark, given):
    feed = [
        make_store_delivery("unheard_of", price=-5),
        make_store_delivery("renewal", price="-5"),
        make_store_delivery("renewal", periodType="INTRO"),
        make_store_delivery("initial_purchase", periodType="trial"),
        make_store_delivery("initial_purchase", periodType="TRIAL"),
        make_store_delivery("renewal", price=-5, store="WebPay"),
    ]
    transactions_df = queries.store_transactions(spark, given(store_feed=feed).folder)
    expected_types = ["refund", "renewal", "trial_to_paid", "new_subscription"]
    assert values(
        transactions_df, "transaction_type", "is_trial_conversion", by="ingest_id"
    ) == [(txn_type, False) for txn_type in expected_types]


def test_app_name_falls_back_to_ids_when_no_rule_matches(spark, given):
    ids = [
        ("com.NO", "tes"),
        ("b", "com.demo.Maps.w1"),
        ("b", "a.b."),
        ("b", "solo"),
        ("b", ""),
        (None, None),
    ]
    feed = [
        make_store_delivery("renewal", bundleId=bundle_id, productId=product_id)
        for bundle_id, product_id in ids
    ]
    transactions_df = queries.store_transactions(
        spark, given(store_feed=feed, label_rules=[rule("store", "notes", "N")]).folder
    )
    assert values(transactions_df, "app_name", by="ingest_id") == [
        "N",
        "Maps",
        "",
        "solo",
        "b",
        "Unknown",
    ]


@pytest.mark.parametrize("broadcast_limit", [1_000, 0])
def test_billing_recovery_and_lifetime_spend_include_stored_rows(
    spark, given, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(dedupe, "MAX_BROADCAST_KEYS", broadcast_limit)
    stored_rows = [
        ledger_row("new_subscription", -9, 10),
        ledger_row("billing_issue", -8),
        ledger_row("renewal", -7, 99, is_sandbox=True),
    ]
    feed = [
        make_store_delivery("expiration", -6),
        make_store_delivery("renewal", -5, 10),
        make_store_delivery("cancellation", -4, -4),
        make_store_delivery("renewal", -3, 10),
    ]
    added_df = queries.store_ledger_ingest(
        spark, given(stored_ledger=stored_rows, store_feed=feed).folder
    )
    assert values(
        added_df,
        "recovered_from_billing",
        "lifetime_spend",
        "lifetime_payments",
        by="ingest_id",
    ) == [
        (False, None, None),
        (True, 20, 2),
        (False, None, None),
        (False, 26, 3),
    ]


def test_store_ingest_is_idempotent(spark, given, tmp_path):
    original = make_store_delivery("renewal", -9, 5, purchasedAt=1)
    retry = make_store_delivery("renewal", -1, 6, purchasedAt=1)
    unkeyed = [
        make_store_delivery("renewal", -2, 7, purchasedAt=None) for _ in range(2)
    ]
    malformed = delivery("cut off on purpose {")
    ledger = ledger_table(spark, str(tmp_path))

    assert ingest_store(
        given(store_feed=[original, unkeyed[0], malformed]), ledger
    ) == IngestReport(3, 1, 2)
    full_inputs = given(store_feed=[original, retry, *unkeyed, malformed])
    assert ingest_store(full_inputs, ledger) == IngestReport(5, 1, 1)
    assert ingest_store(full_inputs, ledger).added == 0
    assert values(ledger.read(), "lifetime_spend", by="ingest_id") == [5, 12, 19]
    assert values(dead_letter_table(ledger).read(), "feed", "body") == [
        ("store", malformed["body"])
    ]


def test_billing_ingest_deduplicates_sales_and_keeps_first_refund(
    spark, given, tmp_path
):
    paid_invoice = invoice(
        "in_1",
        999,
        subscription="sub_1",
        subscription_details={"metadata": {"app_id": "1"}},
    )
    feed = [
        make_billing_delivery("invoice.paid", paid_invoice),
        make_billing_delivery("invoice.payment_succeeded", paid_invoice),
        make_billing_delivery("charge.succeeded", charge("ch_1", 999, invoice="in_1")),
        make_billing_delivery(
            "charge.refunded", charge("ch_1", 999, invoice="in_1", amount_refunded=500)
        ),
        make_billing_delivery(
            "charge.refunded", charge("ch_1", 999, invoice="in_1", amount_refunded=900)
        ),
        make_billing_delivery("invoice.paid", invoice("in_2", 0)),
        make_billing_delivery(
            "charge.succeeded", charge("ch_2", 3999, metadata={"plan": "yearly"})
        ),
    ]
    inputs = given(billing_feed=feed, billing_invoices=[paid_invoice], apps=[app(1)])
    ledger = ledger_table(spark, str(tmp_path))
    reports = [
        ingest_billing_feed(
            inputs.read("billing_feed"), BillingLookups.read(inputs), ledger
        )
        for _ in range(2)
    ]

    assert [report.added for report in reports] == [3, 0]
    columns = (
        "transaction_type",
        "price",
        "original_transaction_id",
        "app_name",
        "product_id",
    )
    assert values(ledger.read(), *columns, by="ingest_id") == [
        ("renewal", 9.99, "sub_1", "Notes", ""),
        ("refund", -5, "sub_1", "Notes", ""),
        ("new_subscription", 39.99, "ch_2", "Web", "charge:yearly"),
    ]


def test_empty_subscription_metadata_overrides_invoice_metadata(spark, given):
    invoice_fields = {"metadata": {"app_id": "1"}}
    invoices = [
        invoice("a", 1, subscription_details={"metadata": {}}, **invoice_fields),
        invoice("b", 1, subscription_details={"metadata": None}, **invoice_fields),
    ]
    attribution_df = queries.billing_attribution(
        spark, given(billing_invoices=invoices, apps=[app(1)]).folder
    )
    assert values(attribution_df, "app_name", by="object_id") == ["Web", "Notes"]
