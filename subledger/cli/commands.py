"""CLI command handlers. Each takes the input tables and parsed arguments and returns an optional report."""

import inspect
import json
from argparse import Namespace
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from subledger.clock import to_instant
from subledger.functions.slices import get_geo_codes
from subledger.jobs import (
    ad_return,
    cohort_sync,
    facts,
    loads,
    maintenance,
    purchases,
    restated,
    web_mrr,
)
from subledger.jobs.cohort_merge import CohortStore
from subledger.jobs.ingest import (
    IngestReport,
    ingest_billing_feed,
    ingest_feeds,
    ingest_store_feed,
)
from subledger.jobs.ledger_index import read_subscription_rows
from subledger.jobs.ledger_store import (
    RECEIVED_BY,
    Ledger,
    read_ledger_page,
    ledger_table,
)
from subledger.models.classifier import EvaluationMetrics
from subledger.models.renewal_risk import score_renewal_risk
from subledger.models.trial_conversion import score_trial_conversion
from subledger.operators.ledger.activity import Cursor
from subledger.operators.ledger.backfill import get_default_backfill_start
from subledger.operators.ledger.billing import BillingLookups
from subledger.operators.ledger.schema import RECEIPT_ORDER
from subledger.plans.ads.queries import read_spend
from subledger.plans.catalog import get_named_queries
from subledger.sources.events import open_event_table
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.inputs import Inputs
from subledger.streaming import ledger as ledger_streams
from subledger.streaming import metrics
from subledger.streaming.runner import Progress

LOADABLE_INPUTS = (
    "store_feed",
    "billing_feed",
    "revenue_events",
    "app_events",
    "billing_invoices",
)

# Options of the `query` command that are forwarded to the named query.
QUERY_OPTIONS = (
    "app",
    "plan",
    "geo",
    "users",
    "lookback",
    "only_app",
    "supplier",
    "spend_path",
    "spend_only_days",
    "new_markets",
    "ledger_path",
)

# Maps each stream name to its start function and sink table factory.
STREAMS = {
    "first-deliveries": (
        ledger_streams.stream_first_deliveries,
        ledger_streams.first_delivery_table,
    ),
    "subscription-state": (
        ledger_streams.stream_subscription_state,
        ledger_streams.subscription_state_table,
    ),
    "hourly-revenue": (metrics.stream_hourly_revenue, metrics.hourly_revenue_table),
    "install-funnel": (metrics.stream_install_funnel, metrics.install_funnel_table),
    "trial-status": (metrics.stream_trial_status, metrics.trial_status_table),
    "ad-spend": (metrics.stream_ad_spend, restated.spend_table),
}


def list_queries(inputs: Inputs, args: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def run_query(inputs: Inputs, args: Namespace) -> None:
    """Show the first rows of a named query, or write the full result."""
    if inputs.folder is None or inputs.locations:
        raise ValueError("a named query reads all its tables from --data")
    query = get_named_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported_options := sorted(set(options) - set(query_params)):
        raise ValueError(f"{args.name} does not take {unsupported_options[0]}")
    options |= {
        name: getattr(args, name)
        for name in ("clock", "markets")
        if name in query_params
    }
    try:
        inspect.signature(query).bind(inputs.spark, inputs.folder, **options)
    except TypeError as error:
        raise ValueError(f"{args.name}: {error}") from None
    _write_or_show(query(inputs.spark, inputs.folder, **options), args)


def score(inputs: Inputs, args: Namespace) -> EvaluationMetrics:
    """Train and save a model, write its scores, and report evaluation metrics on held-out outcomes."""
    events = inputs.read("revenue_events")
    if args.name == "trial-conversion":
        result = score_trial_conversion(events, args.cutoff, args.clock, args.model)
    else:
        result = score_renewal_risk(
            events, args.cutoff, args.model, args.training_weeks
        )
    result.scores.write.parquet(args.out)
    return result.quality


def load(inputs: Inputs, args: Namespace) -> None:
    """Append new feed or event rows to a typed table, or write invoices to a bucketed table."""
    source_df = inputs.read_checked(args.source)
    match args.source:
        case "store_feed":
            loads.load_feed(source_df, parse_store_feed, args.table)
        case "billing_feed":
            loads.load_feed(source_df, parse_billing_feed, args.table)
        case "revenue_events":
            loads.load_revenue_events(
                source_df, open_event_table(inputs.spark, args.table, "revenue_events")
            )
        case "app_events":
            loads.load_app_events(
                source_df, open_event_table(inputs.spark, args.table, "app_events")
            )
        case "billing_invoices":
            loads.load_invoices(inputs, args.table)


def merge_facts(inputs: Inputs, args: Namespace) -> None:
    """Merge a batch of revenue_events into the subscription facts table."""
    event_table = open_event_table(inputs.spark, args.events, "revenue_events")
    facts.merge_load(
        inputs.read_checked("revenue_events"),
        event_table,
        facts.facts_table(inputs.spark, args.table),
    )


def merge_cohorts(inputs: Inputs, args: Namespace) -> None:
    """Merge a batch of revenue_events into the five stored cohort reports and list the changed cohorts."""
    store = CohortStore(
        inputs.spark, args.state, args.clock, get_geo_codes(args.markets)
    )
    spend = read_spend(inputs.spark, inputs.folder, spend_path=args.spend)
    _write_or_show(store.merge(inputs.read_checked("revenue_events"), spend), args)
    if args.snapshots:
        store.publish(
            inputs.read("apps"),
            cohort_sync.snapshot_table(inputs.spark, args.snapshots),
        )


def merge_purchases(inputs: Inputs, args: Namespace) -> dict[str, int]:
    """Merge a batch of app_events into the purchase table."""
    table = purchases.purchase_table(inputs.spark, args.table)
    return {
        "added": purchases.merge_purchases(inputs.read_checked("app_events"), table)
    }


def user(inputs: Inputs, args: Namespace) -> dict:
    """Show or write one user's purchase history, and print their lifetime value."""
    table = purchases.purchase_table(inputs.spark, args.table)
    _write_or_show(purchases.get_user_history(table, args.id).orderBy("position"), args)
    return _collect_records(purchases.get_user_lifetime_value(table, args.id))[0]


def ingest(inputs: Inputs, args: Namespace) -> IngestReport:
    """Append new transactions from the landed payment feeds to the ledger."""
    ledger = _open_ledger(inputs, args)
    if args.feed == "store":
        return ingest_store_feed(
            inputs.read_checked("store_feed"), inputs.read("label_rules"), ledger
        )
    billing_feed = inputs.read_checked("billing_feed")
    lookups = BillingLookups.read(inputs, args.user_keys)
    if args.feed == "billing":
        return ingest_billing_feed(billing_feed, lookups, ledger)
    return ingest_feeds(
        inputs.read_checked("store_feed"), billing_feed, lookups, ledger
    )


def backfill(inputs: Inputs, args: Namespace) -> maintenance.BackfillReport:
    """Backfill historical web payments and refunds from the billing exports."""
    return maintenance.backfill_billing(
        inputs.read("billing_charges"),
        BillingLookups.read(inputs, args.user_keys),
        _open_ledger(inputs, args),
        args.since or get_default_backfill_start(args.clock),
        only_app=args.only_app,
        dry_run=args.dry_run,
    )


def backfill_store(inputs: Inputs, args: Namespace) -> maintenance.OutageReport:
    """Backfill transactions missing from the store feed using lifecycle events."""
    events = inputs.read("revenue_events")
    rules = inputs.read("label_rules")
    time_range = {"since": args.since, "until": args.until or args.clock.as_of}
    return maintenance.backfill_store_outage(
        events, rules, _open_ledger(inputs, args), dry_run=args.dry_run, **time_range
    )


def repair(inputs: Inputs, args: Namespace) -> maintenance.RepairReport:
    """Relabel legacy web rows and remove imported ones, writing a new ledger version."""
    return maintenance.repair_ledger(
        inputs.read("label_rules"), _open_ledger(inputs, args), dry_run=args.dry_run
    )


def rebuild(inputs: Inputs, args: Namespace) -> dict[str, int]:
    """Merge both feeds and recompute all lifetime spend, writing a new ledger version."""
    store_feed = inputs.read("store_feed")
    billing_feed = inputs.read("billing_feed")
    lookups = BillingLookups.read(inputs, args.user_keys)
    return {
        "version": maintenance.rebuild_ledger(
            store_feed, billing_feed, lookups, _open_ledger(inputs, args)
        ).version
    }


def replay(inputs: Inputs, args: Namespace) -> maintenance.ReplayReport:
    """Recompute recovery flags and lifetime totals for subscriptions with backfilled rows."""
    return maintenance.replay_history(
        _open_ledger(inputs, args), deliveries=args.deliveries
    )


def compact(inputs: Inputs, args: Namespace) -> maintenance.CompactionReport:
    """Compact the ledger into a new version partitioned by day, and index it."""
    return maintenance.compact_ledger(_open_ledger(inputs, args))


def cutover(inputs: Inputs, args: Namespace) -> dict[str, list[str]]:
    """Migrate web revenue to the billing feed: repair, ingest and backfill, resuming an interrupted run."""
    stages = maintenance.cut_over_web_billing(
        inputs.read("billing_feed"),
        inputs.read("billing_charges"),
        BillingLookups.read(inputs, args.user_keys),
        _open_ledger(inputs, args),
        args.since or get_default_backfill_start(args.clock),
        args.only_app,
    )
    return {"stages": stages}


def activity(inputs: Inputs, args: Namespace) -> list[dict]:
    """Print one page of the ledger's payments and refunds, newest first."""
    cursor = (
        Cursor(to_instant(args.after[0]), int(args.after[1])) if args.after else None
    )
    return _collect_records(read_ledger_page(_open_ledger(inputs, args), cursor))


def subscription(inputs: Inputs, args: Namespace) -> None:
    """Show or write the ledger rows for one subscription."""
    _write_or_show(
        read_subscription_rows(_open_ledger(inputs, args), args.id)
        .drop(RECEIVED_BY)
        .orderBy(*RECEIPT_ORDER),
        args,
    )


def sync_spend(inputs: Inputs, args: Namespace) -> restated.SpendSyncReport:
    """Upsert daily ad spend from the landed cost reports."""
    pages, rules, apps = map(inputs.read, ("spend_reports", "label_rules", "apps"))
    table = restated.spend_table(inputs.spark, args.table)
    return restated.sync_ad_spend(pages, rules, apps, table, args.pulls, args.markets)


def remap_spend(inputs: Inputs, args: Namespace) -> restated.SpendSyncReport:
    """Remap stored spend to apps using the updated label rules and list every change."""
    pages, rules, apps = map(inputs.read, ("spend_reports", "label_rules", "apps"))
    result = restated.remap_spend(
        pages, rules, apps, restated.spend_table(inputs.spark, args.spend), args.markets
    )
    _write_or_show(result.changes, args)
    return result.report


def refresh_ads(inputs: Inputs, args: Namespace) -> None:
    """Apply newly landed cost report pages to the spend table and report return on ad spend."""
    spend_table = restated.spend_table(inputs.spark, args.spend)
    _write_or_show(
        ad_return.refresh_ad_return(
            inputs.read("spend_reports"), inputs, spend_table, args.clock, args.markets
        ),
        args,
    )


def sync_mrr(inputs: Inputs, args: Namespace) -> dict[str, int]:
    """Upsert daily snapshots of portfolio MRR."""
    table = restated.mrr_table(inputs.spark, args.table)
    return {
        "days_written": restated.sync_portfolio_mrr(
            inputs.read("app_mrr"), inputs.read("apps"), table
        )
    }


def sync_web_mrr(inputs: Inputs, args: Namespace) -> web_mrr.WebMrrReport:
    """Upsert daily snapshots of combined store and web MRR."""
    return web_mrr.sync_web_mrr(
        inputs, web_mrr.combined_mrr_table(inputs.spark, args.table)
    )


def add_markets(inputs: Inputs, args: Namespace) -> cohort_sync.SyncReport:
    """Backfill spend for an expanded market list and publish ad reports for every geo."""
    spend_table = restated.spend_table(inputs.spark, args.spend)
    snapshot_table = cohort_sync.snapshot_table(inputs.spark, args.table)
    return cohort_sync.roll_out_markets(
        inputs, spend_table, snapshot_table, args.clock, args.markets
    )


def sync_cohorts(inputs: Inputs, args: Namespace) -> cohort_sync.SyncReport:
    """Run the daily sync: refresh ad spend, then publish all cohort reports."""
    apps_by_report = {
        report: [int(app) for app in ids.split(",") if app] for report, ids in args.apps
    }
    spend_table = restated.spend_table(inputs.spark, args.spend)
    snapshot_table = cohort_sync.snapshot_table(inputs.spark, args.table)
    return cohort_sync.sync_cohorts(
        inputs, spend_table, snapshot_table, args.clock, apps_by_report, args.markets
    )


def stream(inputs: Inputs, args: Namespace) -> None:
    """Run a streaming query that updates a table as new files arrive."""
    start_stream, open_table = STREAMS[args.name]
    if args.remember_days:
        if start_stream is not ledger_streams.stream_first_deliveries:
            raise ValueError(f"{args.name} does not take --remember-days")
        start_stream = partial(
            start_stream, remember=timedelta(days=args.remember_days)
        )
    inputs = replace(inputs, files_per_batch=args.files_per_batch)
    start_stream(
        inputs,
        open_table(inputs.spark, args.table),
        Progress(args.checkpoint, args.every),
    ).awaitTermination()


def stream_ledger(inputs: Inputs, args: Namespace) -> None:
    """Stream deliveries from both payment feeds into the ledger."""
    inputs, ledger = replace(
        inputs, files_per_batch=args.files_per_batch
    ), _open_ledger(inputs, args)
    max_wait = (
        None if args.max_wait_hours is None else timedelta(hours=args.max_wait_hours)
    )
    config = Progress(args.checkpoint, args.every)
    ledger_streams.stream_ledger(
        inputs, ledger, config, max_wait, args.user_keys
    ).awaitTermination()
    if not args.hold:
        ledger_streams.flush_pending(inputs, ledger, args.user_keys)


def stream_activity(inputs: Inputs, args: Namespace) -> None:
    """Stream ledger changes into a feed of each app's latest payments and refunds."""
    feed_table = ledger_streams.activity_feed_table(inputs.spark, args.table)
    config = Progress(args.checkpoint, args.every)
    ledger_streams.follow_ledger_activity(
        _open_ledger(inputs, args), feed_table, config
    ).awaitTermination()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.save(args.out, args.format, header=True)
    else:
        df.show(60, truncate=False)


def _collect_records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dicts, preserving microseconds so a page's last row can be the next cursor."""
    options = """map('timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")"""
    return [
        json.loads(text)
        for (text,) in df.selectExpr(f"to_json(struct(*), {options})").collect()
    ]


def _open_ledger(inputs: Inputs, args: Namespace) -> Ledger:
    return ledger_table(
        inputs.spark,
        args.ledger,
        None if args.no_history else inputs.read("stored_ledger"),
    )
