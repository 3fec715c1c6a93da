"""Tests that replaying history after backfills and late-arriving deliveries matches a full ledger rebuild."""

import pytest
from pyspark.sql import functions as F

from subledger.jobs import maintenance
from subledger.jobs.ingest import ingest_billing_feed, ingest_store_feed
from subledger.jobs.ledger_index import read_subscription_rows
from subledger.jobs.ledger_store import RECEIVED_BY, ledger_table
from subledger.jobs.maintenance import ReplayReport, replay_history
from subledger.operators.ledger.billing import BillingLookups
from subledger.sources.inputs import Inputs
from tests.builders import at, make_revenue_event, make_store_delivery
from tests.comparing import assert_same_table, values

HISTORY_COLUMNS = ("recovered_from_billing", "lifetime_spend", "lifetime_payments")


@pytest.fixture
def ledger(spark, tmp_path):
    return ledger_table(spark, str(tmp_path))


@pytest.fixture
def add(given, ledger):
    """Return a helper that ingests store deliveries, then backfills events from the warehouse."""

    def ingest_and_backfill(
        deliveries: list[dict] = (), backfill_events: list[dict] = ()
    ) -> None:
        inputs = given(store_feed=deliveries, revenue_events=backfill_events)
        if deliveries:
            ingest_store_feed(
                inputs.read("store_feed"), inputs.read("label_rules"), ledger
            )
        if backfill_events:
            maintenance.backfill_store_outage(
                inputs.read("revenue_events"), inputs.read("label_rules"), ledger
            )

    return ingest_and_backfill


def test_replay_after_each_backfill_matches_full_rebuild(
    spark, awkward_dir, tmp_path, tiny_slices
):
    inputs = Inputs(spark, awkward_dir)
    ledger = ledger_table(spark, str(tmp_path), inputs.read("stored_ledger"))
    lookups = BillingLookups.read(inputs)
    feeds = inputs.read("store_feed"), inputs.read("billing_feed")
    maintenance.rebuild_ledger(*feeds, lookups, ledger)
    maintenance.backfill_billing(
        inputs.read("billing_charges"), lookups, ledger, at(-180)
    )
    replay_history(ledger)
    maintenance.backfill_store_outage(
        inputs.read("revenue_events"), lookups.rules, ledger
    )
    commits = ledger.commits()
    assert replay_history(ledger).corrected > 0
    assert (replay_history(ledger), ledger.commits()) == (
        ReplayReport(0, 0, 0),
        commits,
    )

    replayed_df = ledger.read()
    maintenance.rebuild_ledger(*feeds, lookups, ledger)
    assert_same_table(replayed_df, ledger.read())


def test_replay_corrects_only_later_rows_of_affected_subscriptions_and_ingest_uses_corrections(
    ledger, add, stopped_before
):
    sales = [
        make_store_delivery("renewal", day, 1, originalTransactionId=sub_id)
        for sub_id in ("s1", "s2")
        for day in (-9, -7, -5)
    ]
    add(
        sales,
        [
            make_revenue_event("non_renewing_purchase", -7, 10),
            make_revenue_event("billing_issue", -6),
        ],
    )
    with stopped_before("since-0"):
        replay_history(ledger)
    assert replay_history(ledger) == ReplayReport(
        subscriptions=1, replayed=4, corrected=1
    )
    corrections = values(
        ledger.corrections().read(),
        "received_at",
        "old_recovered",
        "old_lifetime_spend",
        *HISTORY_COLUMNS
    )
    assert corrections == [(at(-5), False, 3, True, 13, 4)]
    assert max(values(ledger.read(version=1), "lifetime_spend")) == 3

    add([make_store_delivery("renewal", -1, 1)])
    renewals_df = read_subscription_rows(ledger, "s1").filter("origin = 'store'")
    assert values(renewals_df, "lifetime_spend", by="received_at") == [1, 2, 13, 14]
    assert (
        "Join"
        not in ledger.read()
        .select("price")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )


def test_compaction_preserves_corrections_and_backfills_pending_replay(ledger, add):
    add([make_store_delivery("renewal", -1, 1)], [make_revenue_event("renewal", -5, 2)])
    replay_history(ledger)
    add(backfill_events=[make_revenue_event("renewal", -9, 4)])
    before_df = ledger.read()
    maintenance.compact_ledger(ledger)
    assert_same_table(ledger.read().drop(RECEIVED_BY), before_df.drop(RECEIVED_BY))
    assert replay_history(ledger).corrected == 1
    assert values(ledger.read().filter("origin = 'store'"), *HISTORY_COLUMNS) == [
        (False, 7, 3)
    ]


def test_replay_after_out_of_order_ingest_matches_full_rebuild(
    spark, awkward_dir, ledger, tiny_slices
):
    inputs = Inputs(spark, awkward_dir)
    store_df = inputs.read("store_feed")
    billing_df = inputs.read("billing_feed")
    lookups = BillingLookups.read(inputs)
    is_recent = F.col("received_at") >= at(-20)
    ingest_store_feed(store_df.filter(is_recent), lookups.rules, ledger)
    ingest_billing_feed(billing_df, lookups, ledger)
    ingest_store_feed(store_df.filter(~is_recent), lookups.rules, ledger)
    assert replay_history(ledger, deliveries=True).corrected > 0

    replayed_df = ledger.read()
    maintenance.rebuild_ledger(store_df, billing_df, lookups, ledger)
    assert_same_table(replayed_df, ledger.read())


def test_backfill_replay_leaves_late_deliveries_pending(ledger, add):
    add(
        [
            make_store_delivery("renewal", -1, 1, originalTransactionId=sub_id)
            for sub_id in ("s1", "s2", "s3")
        ]
    )
    assert replay_history(ledger, deliveries=True) == ReplayReport(
        subscriptions=3, replayed=3, corrected=0
    )
    add(
        [
            make_store_delivery("renewal", -9, 2),
            make_store_delivery("billing_issue", -3, 0),
        ],
        [make_revenue_event("renewal", -5, 4, "s2")],
    )
    assert replay_history(ledger) == ReplayReport(
        subscriptions=1, replayed=2, corrected=1
    )
    assert replay_history(ledger, deliveries=True) == ReplayReport(
        subscriptions=2, replayed=5, corrected=2
    )
    renewals_df = read_subscription_rows(ledger, "s1").filter(
        "transaction_type = 'renewal'"
    )
    assert values(renewals_df, *HISTORY_COLUMNS, by="received_at") == [
        (False, 2, 1),
        (True, 3, 2),
    ]
    assert replay_history(ledger, deliveries=True) == ReplayReport(0, 0, 0)
