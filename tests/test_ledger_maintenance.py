"""Tests for ledger backfill, repair, rebuild, cutover and pagination."""

import pytest

from subledger.jobs import maintenance
from subledger.jobs.ledger_store import ledger_table
from subledger.jobs.maintenance import BackfillReport, RepairReport
from subledger.operators.ledger.activity import (
    Cursor,
    get_activity_page,
    paginate_activity,
)
from subledger.operators.ledger.billing import BillingLookups
from tests.builders import at, make_billing_delivery, charge, invoice, ledger_row, rule
from tests.comparing import assert_same_table, values


def make_web_ledger_row(app_name: str, **fields) -> dict:
    return ledger_row("renewal", -20, 1, store="WEBPAY", app_name=app_name, **fields)


@pytest.fixture
def inputs(given):
    return given(
        stored_ledger=[
            make_web_ledger_row("Web Sales", product_id="live:price_A1:weekly"),
            make_web_ledger_row("live:price_Z9", product_id="price_Z9"),
            make_web_ledger_row("Maps"),
            make_web_ledger_row("Web", backfilled=True, dedupe_key="in_known"),
        ],
        billing_invoices=[
            invoice("in_known", 100),
            invoice("in_new", 200, -30, subscription="s1"),
            invoice("in_free", 0),
            invoice("in_old", 300, -400),
        ],
        billing_charges=[charge("ch_1", 500, refunded=True, description="Gift")],
        billing_feed=[
            make_billing_delivery(
                "charge.succeeded", charge("ch_1", 500, description="Gift")
            )
        ],
        label_rules=[rule("price", "price_A1", "Notes", "equals")],
    )


@pytest.fixture
def ledger(spark, inputs, tmp_path):
    return ledger_table(spark, str(tmp_path), inputs.read("stored_ledger"))


def backfill(inputs, ledger, since=at(-180), **options) -> BackfillReport:
    charges_df = inputs.read("billing_charges")
    lookups = BillingLookups.read(inputs)
    return maintenance.backfill_billing(charges_df, lookups, ledger, since, **options)


def test_backfill_supports_dry_run_app_filter_and_full_run(inputs, ledger):
    assert backfill(inputs, ledger, dry_run=True) == BackfillReport(3, 1, 1, 1, 1)
    assert ledger.commits() == []
    assert backfill(inputs, ledger, only_app="GIFT") == BackfillReport(2, 1, 1, 0, 1)
    assert backfill(inputs, ledger) == BackfillReport(1, 0, 0, 3, 1)
    assert backfill(inputs, ledger).to_write == 0
    assert values(ledger.read().filter("origin = 'backfill'"), "price") == [-5, 2, 5]


def test_backfill_rejects_invalid_date(inputs, ledger):
    with pytest.raises(ValueError, match="last spring"):
        backfill(inputs, ledger, "last spring")


def test_repair_writes_new_version_and_is_idempotent(inputs, ledger):
    rules_df = inputs.read("label_rules")
    assert maintenance.repair_ledger(rules_df, ledger, dry_run=True) == RepairReport(
        1, 1, 1, 1
    )
    assert ledger.commits() == []

    maintenance.repair_ledger(rules_df, ledger)
    repaired_df = ledger.read()
    expected = [("Notes", True), ("live:price_Z9", False), ("Maps", False)]
    assert (
        values(repaired_df, "app_name", "relabeled_from_legacy", by="ingest_id")
        == expected
    )
    assert ledger.read(version=0).count() == 4

    assert maintenance.repair_ledger(rules_df, ledger) == RepairReport(0, 2, 1, 0)
    assert_same_table(ledger.read(), repaired_df)


def test_rebuild_includes_backfilled_rows_in_later_running_totals(inputs, ledger):
    backfill(inputs, ledger)
    feeds = inputs.read("store_feed"), inputs.read("billing_feed")
    maintenance.rebuild_ledger(*feeds, BillingLookups.read(inputs), ledger)
    history_df = ledger.read().filter("original_transaction_id = 's1'")
    assert values(history_df, "lifetime_spend", by="received_at ingest_id") == [
        None,
        3,
        4,
        5,
        None,
    ]


def test_cutover_resumes_from_interrupted_stage(inputs, ledger, monkeypatch):
    def run_cutover() -> list[str]:
        feed_df = inputs.read("billing_feed")
        charges_df = inputs.read("billing_charges")
        return maintenance.cut_over_web_billing(
            feed_df, charges_df, BillingLookups.read(inputs), ledger, at(-180)
        )

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(maintenance, "backfill_billing", raise_interrupted)
        run_cutover()
    assert run_cutover() == ["cutover-backfill"]
    assert run_cutover() == []
    assert values(
        maintenance.summarize_web_totals(ledger.read()),
        "provenance",
        "app_name",
        "price",
    ) == [
        ("backfilled", "Gift", -5),
        ("backfilled", "Web", 3),
        ("kept", "Maps", 1),
        ("kept", "live:price_Z9", 1),
        ("live", "Gift", 5),
        ("relabeled", "Notes", 1),
    ]


def test_cursor_pagination_handles_tied_timestamps(given):
    ledger_df = given(
        stored_ledger=[ledger_row("renewal", day) for day in (-3, -1, -1, -1, -2)]
    ).read("stored_ledger")
    pages, cursor = [], None
    while page := values(
        get_activity_page(ledger_df, cursor, size=2),
        "received_at",
        "ingest_id",
        by="position",
    ):
        pages.append([ingest_id for _, ingest_id in page])
        cursor = Cursor(*page[-1])
    assert [len(page) for page in pages] == [2, 2, 1]
    expected = [
        (page_number, ingest_id)
        for page_number, page in enumerate(pages, 1)
        for ingest_id in page
    ]
    assert (
        values(
            paginate_activity(ledger_df, size=2),
            "page",
            "ingest_id",
            by="page position",
        )
        == expected
    )
