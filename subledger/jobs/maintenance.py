"""Ledger maintenance jobs: backfill, history replay, repair, rebuild, compaction and the web billing cutover."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Instant, to_instant
from subledger.functions.transactions import IS_WEB_ROW
from subledger.jobs.ingest import ingest_billing_feed
from subledger.jobs.ledger_index import refresh_indexes
from subledger.jobs.ledger_store import Ledger
from subledger.operators.ledger.backfill import (
    build_backfill_candidates,
    summarise_backfill,
)
from subledger.operators.ledger.billing import BillingLookups
from subledger.operators.ledger.history import merge_deliveries
from subledger.operators.ledger.repair import (
    purge_backfilled_rows,
    relabel_legacy_rows,
    count_repair_actions,
)
from subledger.operators.ledger.replay import (
    compute_corrections,
    find_replay_starts,
    get_affected_histories,
)
from subledger.operators.ledger.retries import (
    get_recorded_keys,
    deduplicate_against_keys,
)
from subledger.operators.ledger.warehouse import build_warehouse_transactions
from subledger.storage.followers import (
    ChangeSet,
    get_changes_since,
    parse_source_version,
    get_unprocessed_changes,
)
from subledger.storage.lookups import prune_by_batch_keys
from subledger.storage.scratch import checkpoint_rows, measured
from subledger.storage.table import Commit, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of rows to backfill, the refunds and standalone charges among them, and skipped rows."""

    to_write: int
    refunds: int
    standalone_charges: int
    skipped_duplicates: int
    skipped_zero_invoices: int


@dataclass(frozen=True)
class OutageReport:
    """Counts of warehouse events to backfill and of those skipped as duplicates of a ledger row or earlier event."""

    to_write: int
    skipped_duplicates: int


@dataclass(frozen=True)
class RepairReport:
    """Counts of the ledger's web rows by repair action."""

    delete: int
    already_clean: int
    ambiguous: int
    relabel: int


@dataclass(frozen=True)
class ReplayReport:
    """Counts of subscriptions replayed, rows recomputed, and recomputed rows that changed."""

    subscriptions: int
    replayed: int
    corrected: int


@dataclass(frozen=True)
class CompactionReport:
    """The version written by a compaction, with counts of merged commits and daily partitions."""

    version: int
    merged_commits: int
    days: int


def backfill_billing(
    charges: DataFrame,
    lookups: BillingLookups,
    ledger: Ledger,
    since: Instant,
    *,
    only_app: str | None = None,
    dry_run: bool = False,
    tag: str = "",
) -> BackfillReport:
    """Backfill missing web payments and refunds created at or after `since`.

    `only_app` limits the backfill to one app name (case-insensitive). A dry run reports counts without writing.
    """
    candidates = checkpoint_rows(
        build_backfill_candidates(charges, lookups, ledger.read(), since, only_app)
    )
    counts = (
        summarise_backfill(candidates, lookups.invoices, since)
        .filter("only_app = ''")
        .drop("only_app")
    )
    report = BackfillReport(**counts.first().asDict())
    if report.to_write and not dry_run:
        ledger.append(candidates.filter("NOT is_stored").hint("rebalance"), tag)
    log.info("%s: %s%s", ledger.path, report, " (dry run)" if dry_run else "")
    return report


def backfill_store_outage(
    revenue_events: DataFrame,
    rules: DataFrame,
    ledger: Ledger,
    *,
    since: Instant | None = None,
    until: Instant | None = None,
    dry_run: bool = False,
) -> OutageReport:
    """Backfill missing store transactions for a time range from the warehouse, in one commit.

    Rows get the same retry keys as their deliveries, so late deliveries are dropped. A dry run only reports counts.
    """
    candidates, row_count = measured(
        build_warehouse_transactions(revenue_events, rules, since, until), "count(*)"
    )
    # Duplicate events share a retry key and are dropped as retries. The distinct count needs only an id and a row hash.
    distinct_count = (
        candidates.select("ingest_id", F.xxhash64(*candidates.columns))
        .distinct()
        .count()
    )
    existing_keys = get_recorded_keys(ledger.read(), across_feeds=True)
    missing_rows, missing_count = measured(
        deduplicate_against_keys(candidates, existing_keys, row_count), "count(*)"
    )
    if missing_count and not dry_run:
        ledger.append(missing_rows)
    report = OutageReport(missing_count, distinct_count - missing_count)
    log.info("%s: %s%s", ledger.path, report, " (dry run)" if dry_run else "")
    return report


def repair_ledger(
    rules: DataFrame, ledger: Ledger, *, dry_run: bool = False, tag: str = ""
) -> RepairReport:
    """Write a new version of the ledger with legacy web rows relabelled and backfilled web rows removed.

    The previous version remains readable. A dry run reports counts without writing.
    """
    rows = ledger.read()
    report = RepairReport(**dict(count_repair_actions(rows, rules).collect()))
    if not dry_run:
        ledger.replace(relabel_legacy_rows(purge_backfilled_rows(rows), rules), tag)
    log.info("%s: %s%s", ledger.path, report, " (dry run)" if dry_run else "")
    return report


def rebuild_ledger(
    store: DataFrame, billing: DataFrame, lookups: BillingLookups, ledger: Ledger
) -> Commit:
    """Write a new version of the ledger with both feeds merged in and every row's history recomputed.

    After a backfill, `replay_history` produces the same values at much lower cost.
    """
    return ledger.replace(merge_deliveries(ledger.read(), store, billing, lookups))


def replay_history(ledger: Ledger, *, deliveries: bool = False) -> ReplayReport:
    """Correct recovery flags and lifetime totals made stale by backfills.

    Only subscriptions with rows backfilled since the last replay are recomputed, starting at the earliest such row.
    Only changed rows are upserted into `ledger.corrections()`, in one commit that also records which rows changed,
    so an interrupted run is safe to retry. After a full ledger rewrite, all backfilled rows are checked again.

    With `deliveries`, feed rows added since the last such run are replayed too. Use this when one feed has lagged the
    other, as in an outage, to correct the totals of both the late-arriving rows and the rows appended before them.
    """
    corrections = ledger.corrections()
    changes = _get_unreplayed_changes(ledger, corrections, deliveries)
    replay_starts, subscription_count = measured(
        find_replay_starts(changes.rows, deliveries=deliveries), "count(*)"
    )
    if not subscription_count:
        return ReplayReport(0, 0, 0)
    histories = get_affected_histories(
        prune_by_batch_keys(ledger.read(), "original_transaction_id", replay_starts),
        replay_starts,
        subscription_count,
    )
    histories, replayed_count = measured(
        histories, "count_if(received_at >= replay_from)"
    )
    commit = corrections.upsert(
        compute_corrections(histories, replayed_count), changes.tag
    )
    report = ReplayReport(
        subscription_count, replayed_count, corrections.rows_of(commit).count()
    )
    log.info("%s: %s", ledger.path, report)
    return report


def compact_ledger(ledger: Ledger) -> CompactionReport:
    """Compact the ledger into one new version with daily partitions and index it. All rows are preserved exactly.

    Readers use the old version until the new one is committed, and lookups scan the ledger until it is indexed.
    """
    commit_count = len(ledger.commits())
    commit = ledger.compact()
    refresh_indexes(ledger, fully=True)
    report = CompactionReport(commit.version, commit_count, len(ledger.partitions()))
    log.info("%s: %s", ledger.path, report)
    return report


def cut_over_web_billing(
    deliveries: DataFrame,
    charges: DataFrame,
    lookups: BillingLookups,
    ledger: Ledger,
    since: Instant,
    only_app: str | None = None,
) -> list[str]:
    """Migrate web revenue to the billing feed: repair the ledger, ingest live deliveries, then backfill history.

    Each stage tags its commit, so an interrupted run resumes where it left off. Returns the stages that ran.
    """
    since = to_instant(since)
    stages = {
        "cutover-repair": lambda tag: repair_ledger(lookups.rules, ledger, tag=tag),
        "cutover-ingest": lambda tag: ingest_billing_feed(
            deliveries, lookups, ledger, tag
        ),
        "cutover-backfill": lambda tag: backfill_billing(
            charges, lookups, ledger, since, only_app=only_app, tag=tag
        ),
    }
    pending_stages = [tag for tag in stages if not ledger.has_tag(tag)]
    for tag in pending_stages:
        stages[tag](tag)
    return pending_stages


def summarize_web_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate production web rows by app, transaction type and provenance, to verify a cutover."""
    provenance = """CASE
        WHEN origin = 'billing' THEN 'live'
        WHEN backfilled THEN 'backfilled'
        WHEN relabeled_from_legacy THEN 'relabeled'
        ELSE 'kept'
    END AS provenance"""
    return (
        ledger.filter(f"{IS_WEB_ROW} AND NOT is_sandbox")
        .groupBy("app_name", "transaction_type", F.expr(provenance))
        .agg(F.count("*").alias("row_count"), F.sum("price").alias("price"))
    )


def _get_unreplayed_changes(
    ledger: Ledger, corrections: Table, deliveries: bool
) -> ChangeSet:
    """Return the ledger changes that have not been replayed yet.

    The tag prefix records the version up to which deliveries were replayed, so a backfill-only replay
    does not mark any deliveries as processed.
    """
    watermark_prefix = (corrections.last_tag() or "").partition("source-")[0]
    if deliveries:
        changes = get_changes_since(
            ledger, int(watermark_prefix.rstrip("-")) if watermark_prefix else None
        )
        watermark_prefix = f"{parse_source_version(changes.tag)}-"
    else:
        changes = get_unprocessed_changes(ledger, corrections)
    return changes._replace(tag=watermark_prefix + changes.tag)
