"""Test incremental read volume on a large ledger and deduplication between backfills and late deliveries."""

import re
from dataclasses import replace
from pathlib import Path

from pyspark.sql import functions as F

from subledger.jobs import ledger_index
from subledger.jobs.ingest import ingest_billing_feed, ingest_store_feed
from subledger.jobs.ledger_store import ledger_table
from subledger.jobs.loads import load_invoices
from subledger.jobs.maintenance import (
    OutageReport,
    backfill_store_outage,
    cut_over_web_billing,
)
from subledger.operators.ledger.billing import (
    BillingLookups,
    classify_billing_events,
    join_invoices,
)
from subledger.operators.ledger.schema import tag_stored_transactions
from subledger.sources.billing_exports import build_charge_events
from subledger.storage.files import get_total_bytes
from tests.builders import (
    at,
    make_billing_delivery,
    charge,
    make_revenue_event,
    invoice,
    ledger_row,
    make_store_delivery,
    trial,
)
from tests.comparing import values


def test_small_batch_uses_index_without_scanning_ledger_history(
    spark, given, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger_index, "MAX_UNSEEN_APPENDS", 2)
    history = [
        ledger_row("renewal", -n, 1, original_transaction_id=f"s{n % 100}")
        for n in range(10, 300)
    ]
    ledger = ledger_table(spark, str(tmp_path))
    history_commit = ledger.append(
        tag_stored_transactions(given(stored_ledger=history).read("stored_ledger"))
    )

    batch = ledger.read().filter(F.col("received_at") == at(-201)).checkpoint()
    ledger_index.refresh_indexes(ledger)
    assert ledger_index.lookup_retry_keys(batch, ledger).count() == 1
    assert values(
        ledger_index.lookup_opening_balances(batch, ledger, 1), "payments"
    ) == [2]
    assert len(list(tmp_path.glob("key_index/*/shard=*/*.parquet"))) > 40

    # Corrupt the historical data files so that later lookups can only succeed through the index.
    for file in tmp_path.glob(f"{history_commit.path.rpartition('/')[2]}/*/*.parquet"):
        file.write_bytes(b"unreadable")
    for day in (-3, -2, -1):
        retries = [
            make_store_delivery(
                "renewal", day, 1, purchasedAt=int(at(n).timestamp() * 1000)
            )
            for n in (-201, -3)
        ]
        inputs = given(store_feed=[make_store_delivery("renewal", day, 1), *retries])
        assert (
            ingest_store_feed(
                inputs.read("store_feed"), inputs.read("label_rules"), ledger
            ).added
            == 1
        )
    assert values(ledger.rows_of(*ledger.commits()[1:]), "lifetime_payments") == [
        3,
        4,
        5,
    ]


def test_billing_ingest_preserves_large_amounts_and_uses_configured_user_keys(
    spark, given, tmp_path
):
    large_invoice = invoice(
        "in_1", 10**14, metadata={"account_uid": "u1", "handle": "ann"}
    )
    inputs = given(billing_feed=[make_billing_delivery("invoice.paid", large_invoice)])
    ledger = ledger_table(spark, str(tmp_path))
    ingest_billing_feed(
        inputs.read("billing_feed"), BillingLookups.read(inputs, ["handle"]), ledger
    )
    assert values(ledger.read(), "price", "lifetime_spend", "app_user_id") == [
        (10**12, 10**12, "ann")
    ]


def test_outage_backfill_is_idempotent_and_late_delivery_is_deduplicated(
    spark, given, tmp_path
):
    missed_event = make_revenue_event("renewal", -5, 2)
    web_events = [
        make_revenue_event("renewal", -5, 9, "web"),
        make_revenue_event("renewal", 3, 9, "web", product_id="live:price_1"),
    ]
    excluded_events = [
        trial(-20, period_type="trial"),
        make_revenue_event("renewal", 0),
    ]
    inputs = given(
        revenue_events=[
            make_revenue_event("renewal", -12, 1),
            missed_event,
            missed_event,
            *web_events,
            *excluded_events,
        ],
        stored_ledger=[ledger_row("renewal", -12, 1, is_sandbox=True)],
        store_feed=[make_store_delivery("renewal", -5, 2)],
    )
    ledger = ledger_table(spark, str(tmp_path), inputs.read("stored_ledger"))
    rules = inputs.read("label_rules")
    reports = [
        backfill_store_outage(
            inputs.read("revenue_events"), rules, ledger, until=at(0), dry_run=dry_run
        )
        for dry_run in (True, False, False)
    ]
    assert reports == [OutageReport(1, 1), OutageReport(1, 1), OutageReport(0, 2)]
    assert ingest_store_feed(inputs.read("store_feed"), rules, ledger).added == 0
    assert values(ledger.read(), "price", "backfilled") == [(1, None), (2, True)]


def test_backfill_removes_duplicates_and_keeps_edge_case_events(spark, given, tmp_path):
    missed_event = make_revenue_event("renewal", -5, 1)
    same_id = make_revenue_event("renewal", -4, 2, event_id=missed_event["event_id"])
    same_purchase = make_revenue_event("renewal", -3, 9, purchased_at=at(-5))
    null_product = make_revenue_event("renewal", -5, 3, "s2", product_id=None)
    null_app = make_revenue_event(
        "renewal", -5, 4, "s3", application_id=None, product_id="price_1"
    )
    web_events = [
        make_revenue_event("renewal", -5, 9, "s4"),
        make_revenue_event("uncancellation", -4, 0, "s4", product_id="price_1"),
    ]
    other_app = make_revenue_event("renewal", -5, 5, "s4", application_id=2)
    missing_key_events = [
        make_revenue_event("renewal", -5, 9, None),
        make_revenue_event("renewal", -5, 9, ""),
        make_revenue_event("renewal", -6, 9, purchased_at=None),
    ]
    events = [
        missed_event,
        missed_event,
        same_id,
        same_purchase,
        same_purchase,
        null_product,
        null_app,
        *web_events,
        other_app,
        *missing_key_events,
    ]
    inputs = given(revenue_events=events)
    ledger = ledger_table(spark, str(tmp_path))
    rules = inputs.read("label_rules")
    assert backfill_store_outage(
        given().read("revenue_events"), rules, ledger
    ) == OutageReport(0, 0)
    assert backfill_store_outage(
        inputs.read("revenue_events"), rules, ledger
    ) == OutageReport(5, 1)
    assert values(ledger.read(), "price") == [1, 2, 3, 4, 5]


def test_second_cutover_after_compaction_is_noop(spark, given, tmp_path):
    inputs = given(billing_charges=[charge("ch_1", 100)])
    ledger = ledger_table(spark, str(tmp_path))
    tables = (
        inputs.read("billing_feed"),
        inputs.read("billing_charges"),
        BillingLookups.read(inputs),
        ledger,
    )
    cut_over_web_billing(*tables, at(-9))
    compaction_commit = ledger.compact()
    cut_over_web_billing(*tables, at(-9), only_app="another app")
    assert (ledger.commits(), values(ledger.read(), "price")) == (
        [compaction_commit],
        [1],
    )


def test_dry_run_leaves_ledger_directory_unchanged(spark, given, tmp_path):
    inputs = given(
        revenue_events=[make_revenue_event("renewal", -5, 2)],
        store_feed=[make_store_delivery("renewal", -9, 1)],
    )
    ledger = ledger_table(spark, str(tmp_path))
    rules = inputs.read("label_rules")
    ingest_store_feed(inputs.read("store_feed"), rules, ledger)
    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        backfill_store_outage(
            inputs.read("revenue_events"), rules, ledger, dry_run=True
        ).to_write
        == 1
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_key_lookup_reads_under_ten_percent_of_index_and_old_retry_is_dropped(
    spark, given, tmp_path, bytes_read
):
    def make_invoice_rows(ids: range):
        return spark.range(ids.start, ids.stop, ids.step).selectExpr(
            "id AS ingest_id",
            "'billing' AS origin",
            "'renewal' AS transaction_type",
            "'in_' || md5(STRING(id)) AS dedupe_key",
            "'sub_' || id DIV 100 AS original_transaction_id",
            "false AS is_sandbox",
            "1 AS price",
            "id AS purchased_at_ms",
            "TIMESTAMP '2023-09-15 00:00:00Z' AS received_at",
        )

    ledger = ledger_table(spark, str(tmp_path))
    ledger.append(make_invoice_rows(range(3_000_000)))
    ledger_index.refresh_indexes(ledger)
    batch = make_invoice_rows(range(0, 6_000_000, 6_000))
    assert ledger_index.lookup_retry_keys(batch, ledger).count() == 500
    lookup_bytes = bytes_read(
        lambda: ledger_index.lookup_retry_keys(batch, ledger).collect()
    )
    assert lookup_bytes < get_total_bytes(spark, f"{tmp_path}/key_index") / 10

    invoices = [
        invoice(key, 100, subscription="sub_0")
        for key in (batch.first().dedupe_key, "in_new")
    ]
    inputs = given(
        billing_feed=[
            make_billing_delivery("invoice.paid", payload) for payload in invoices
        ]
    )
    assert (
        ingest_billing_feed(
            inputs.read("billing_feed"), BillingLookups.read(inputs), ledger
        ).added
        == 1
    )
    assert values(
        ledger.rows_of(ledger.commits()[-1]), "dedupe_key", "lifetime_payments"
    ) == [("in_new", 101)]


def test_refund_join_prunes_buckets_and_avoids_shuffling_invoices(
    spark, given, tmp_path, capsys
):
    def check_join_and_get_plan(n_charges: int):
        charges = inputs.read("billing_charges").filter(F.col("amount") <= n_charges)
        joined = join_invoices(
            classify_billing_events(build_charge_events(charges)),
            inputs.read("billing_invoices"),
        )
        joined.explain("formatted")
        assert set(values(joined, "original_transaction_id")) == {
            f"sub_{n}" for n in range(n_charges)
        }
        return capsys.readouterr().out

    raw_inputs = given(
        billing_invoices=[
            invoice(f"in_{n}", 1, subscription=f"sub_{n}") for n in range(3000)
        ],
        billing_charges=[
            charge(f"ch_{n}", n + 1, invoice=f"in_{n}") for n in range(3000)
        ],
    )
    bucketed_inputs = load_invoices(raw_inputs, str(tmp_path), buckets=16)
    load_invoices(given(), str(tmp_path))
    Path(max(tmp_path.glob("bucketed-*")), "_SUCCESS").unlink()
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    inputs = replace(bucketed_inputs, spark=spark.newSession())
    inputs.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    assert re.search(
        r"SelectedBucketsCount: [123] out of 16", check_join_and_get_plan(3)
    )
    plan = check_join_and_get_plan(3000)
    invoice_side = plan.partition("Scan parquet spark_catalog")[0].rpartition("Sort (")[
        2
    ]
    assert (
        "SelectedBucketsCount: 16 out of 16" in plan and "Exchange" not in invoice_side
    )
