"""Ledger queries, from delivery classification to end-to-end jobs on a ledger seeded from `stored_ledger`."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.jobs import ingest, maintenance
from subledger.jobs.ledger_store import Ledger, read_ledger_page, ledger_table
from subledger.jobs.loads import load_invoices
from subledger.operators.ledger import activity, backfill, billing, repair, store
from subledger.operators.ledger.billing import BillingLookups
from subledger.operators.ledger.history import merge_deliveries
from subledger.operators.ledger.schema import IS_IMPORT, tag_stored_transactions
from subledger.plans.catalog import query
from subledger.sources import billing_exports
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.inputs import Inputs
from subledger.sources.schemas import STORED_LEDGER_SCHEMA
from subledger.storage.scratch import new_scratch_path

_ROW_COLUMNS = [
    name
    for name in STORED_LEDGER_SCHEMA.names
    if name not in ("ingest_id", "dedupe_key", "backfilled")
]
_HISTORY_COLUMNS = ("recovered_from_billing", "lifetime_spend", "lifetime_payments")
_PAYMENT_COLUMNS = ("price", "currency", "country_code", "purchased_at_ms")


@query
def store_app_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributed app and matching rule for each bundle and product in the store feed."""
    inputs = Inputs(spark, data_dir)
    return store.summarise_store_app_attribution(
        parse_store_feed(inputs.read("store_feed")), inputs.read("label_rules")
    )


@query
def store_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map store deliveries, including retries, to the ledger schema."""
    inputs = Inputs(spark, data_dir)
    transactions = store.store_transactions(
        parse_store_feed(inputs.read("store_feed")), inputs.read("label_rules")
    )
    return transactions.selectExpr("ingest_id", *_ROW_COLUMNS)


@query
def invoice_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each paid web invoice as a new subscription, trial conversion, renewal or one-time purchase."""
    events = billing_exports.build_invoice_events(
        Inputs(spark, data_dir).read("billing_invoices")
    )
    return billing.select_monetary_events(events).selectExpr(
        "dedupe_key", "transaction_type", *_PAYMENT_COLUMNS, "is_sandbox"
    )


@query
def charge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web sales that have no invoice, and all web refunds."""
    events = billing_exports.build_charge_events(
        Inputs(spark, data_dir).read("billing_charges")
    )
    return billing.select_monetary_events(events).selectExpr(
        "dedupe_key",
        "transaction_type",
        "plan_product_id",
        *_PAYMENT_COLUMNS,
        "is_sandbox",
    )


@query
def billing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each exported invoice and charge to a product, app, subscription and user."""
    inputs = Inputs(spark, data_dir)
    lookups = BillingLookups.read(inputs)
    events = billing_exports.build_creation_events(
        lookups.invoices, inputs.read("billing_charges")
    )
    return billing.with_billing_attribution(
        billing.classify_billing_events(events), lookups
    ).selectExpr(
        "kind",
        "dedupe_key AS object_id",
        "product_id",
        "app_name",
        "original_transaction_id",
        "app_user_id",
    )


@query
def billing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and attribute the monetary events in the billing feed, including retries."""
    inputs = Inputs(spark, data_dir)
    monetary_events = billing.select_monetary_events(
        parse_billing_feed(inputs.read("billing_feed"))
    )
    return billing.build_billing_transactions(
        monetary_events, BillingLookups.read(inputs)
    ).selectExpr(
        "ingest_id",
        "received_at",
        "event_type",
        "transaction_type",
        "dedupe_key",
        "app_name",
        "product_id",
        *_PAYMENT_COLUMNS,
        "app_user_id",
        "original_transaction_id",
        "is_sandbox",
    )


@query
def store_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the store feed and return the new ledger rows."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    ingest.ingest_store_feed(
        inputs.read("store_feed"), inputs.read("label_rules"), ledger
    )
    return ledger.rows_of(*ledger.commits()).selectExpr(
        "ingest_id", *_ROW_COLUMNS, *_HISTORY_COLUMNS
    )


@query
def billing_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the billing feed and return the new ledger rows."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    ingest.ingest_billing_feed(
        inputs.read("billing_feed"), BillingLookups.read(inputs), ledger
    )
    return ledger.rows_of(*ledger.commits()).selectExpr(
        "ingest_id", *_ROW_COLUMNS, *_HISTORY_COLUMNS, "dedupe_key"
    )


@query
def billing_backfill(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Backfill the last 180 days from the billing exports and return the new ledger rows."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    since = backfill.get_default_backfill_start(clock)
    maintenance.backfill_billing(
        inputs.read("billing_charges"), BillingLookups.read(inputs), ledger, since
    )
    return ledger.rows_of(*ledger.commits()).selectExpr(
        "dedupe_key", *_ROW_COLUMNS, *_HISTORY_COLUMNS, "backfilled"
    )


@query
def backfill_dry_run(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Summarise what `billing_backfill` would write and skip, overall and for each possible app filter."""
    inputs = Inputs(spark, data_dir)
    lookups = BillingLookups.read(inputs)
    since = backfill.get_default_backfill_start(clock)
    charges = inputs.read("billing_charges")
    stored = inputs.read("stored_ledger")
    candidates = backfill.build_backfill_candidates(charges, lookups, stored, since)
    return backfill.summarise_backfill(candidates, lookups.invoices, since)


@query
def store_outage_backfill(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Ingest the store feed, backfill missing deliveries from the warehouse and return the backfilled rows."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    rules = inputs.read("label_rules")
    ingest.ingest_store_feed(inputs.read("store_feed"), rules, ledger)
    maintenance.backfill_store_outage(
        inputs.read("revenue_events"), rules, ledger, until=clock.as_of
    )
    backfilled = (
        ledger.read()
        .filter("origin = 'warehouse'")
        .selectExpr("ingest_id AS event_id", *_ROW_COLUMNS, "backfilled")
    )
    return backfilled.drop("price_local", "currency", "store", "environment")


@query
def legacy_ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after relabelling legacy web rows and deleting imported web rows."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    maintenance.repair_ledger(inputs.read("label_rules"), ledger)
    return ledger.read().selectExpr(
        *STORED_LEDGER_SCHEMA.names, "relabeled_from_legacy"
    )


@query
def repair_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the web rows that `legacy_ledger_repair` would delete, relabel or leave unchanged."""
    inputs = Inputs(spark, data_dir)
    return repair.count_repair_actions(
        inputs.read("stored_ledger"), inputs.read("label_rules")
    )


@query
def ledger_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from stored history and both feeds, recomputing all recovery flags and lifetime spend."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    store_feed = inputs.read("store_feed")
    billing_feed = inputs.read("billing_feed")
    maintenance.rebuild_ledger(
        store_feed, billing_feed, BillingLookups.read(inputs), ledger
    )
    return ledger.read().selectExpr(
        "origin",
        "ingest_id",
        "received_at",
        "transaction_type",
        "app_name",
        "store",
        "original_transaction_id",
        "is_sandbox",
        "price",
        "proceeds",
        "purchased_at_ms",
        "dedupe_key",
        *_HISTORY_COLUMNS,
    )


@query
def ledger_history_replay(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Return the rebuilt ledger rows whose recovery flag or lifetime totals change after both backfills."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    lookups = BillingLookups.read(inputs)
    maintenance.rebuild_ledger(
        inputs.read("store_feed"), inputs.read("billing_feed"), lookups, ledger
    )
    maintenance.backfill_store_outage(
        inputs.read("revenue_events"), lookups.rules, ledger, until=clock.as_of
    )
    maintenance.backfill_billing(
        inputs.read("billing_charges"),
        lookups,
        ledger,
        backfill.get_default_backfill_start(clock),
    )
    maintenance.replay_history(ledger)
    return ledger.corrections().read().filter(f"NOT {IS_IMPORT}")


@query
def ledger_compaction(
    spark: SparkSession, data_dir: str, *, clock: Clock, cuts: Sequence[int] = (-7, -1)
) -> DataFrame:
    """Ingest both feeds in batches split at the `cuts` day offsets, compact, and summarise rows and keys per day."""
    inputs = load_invoices(Inputs(spark, data_dir), new_scratch_path(spark, "invoices"))
    ledger = create_scratch_ledger(inputs)
    lookups = BillingLookups.read(inputs)
    cutoff_filters = [
        F.lit(False),
        *(F.col("received_at") < clock.instant(days) for days in sorted(cuts)),
        F.lit(True),
    ]
    for before_start, before_end in pairwise(cutoff_filters):
        feeds = (
            inputs.read(feed).filter(before_end & ~before_start)
            for feed in ("store_feed", "billing_feed")
        )
        ingest.ingest_feeds(*feeds, lookups, ledger)
    maintenance.compact_ledger(ledger)
    return activity.build_ledger_manifest(ledger.read())


@query
def web_billing_cutover(
    spark: SparkSession, data_dir: str, *, clock: Clock, only_app: str | None = None
) -> DataFrame:
    """Return the ledger's web totals after a repair, billing feed ingestion and a backfill, optionally of one app."""
    inputs = Inputs(spark, data_dir)
    ledger = create_scratch_ledger(inputs)
    deliveries = inputs.read("billing_feed")
    charges = inputs.read("billing_charges")
    since = backfill.get_default_backfill_start(clock)
    maintenance.cut_over_web_billing(
        deliveries, charges, BillingLookups.read(inputs), ledger, since, only_app
    )
    return maintenance.summarize_web_totals(ledger.read())


@query
def activity_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    after: activity.Cursor | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Return the latest 60 production payments and refunds, or the next 60 after a cursor."""
    stored = Inputs(spark, data_dir).read("stored_ledger")
    if ledger_path is None:
        return activity.get_activity_page(stored, after)
    return read_ledger_page(ledger_table(spark, ledger_path, stored), after)


@query
def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all production payments and refunds in pages of 60, each with its `activity_feed` cursor."""
    return activity.paginate_activity(Inputs(spark, data_dir).read("stored_ledger"))


@query
def daily_revenue(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Aggregate daily sales, refunds and proceeds per app and store from stored history and both feeds."""
    inputs = Inputs(spark, data_dir)
    stored = tag_stored_transactions(inputs.read("stored_ledger"))
    ledger = merge_deliveries(
        stored,
        inputs.read("store_feed"),
        inputs.read("billing_feed"),
        BillingLookups.read(inputs),
    )
    return activity.aggregate_daily_revenue(ledger, clock.zone)


def create_scratch_ledger(inputs: Inputs) -> Ledger:
    """Create a ledger in the scratch directory, seeded from `stored_ledger`."""
    return ledger_table(
        inputs.spark,
        new_scratch_path(inputs.spark, "ledger"),
        inputs.read("stored_ledger"),
    )
