"""Ingest landed payment feed deliveries into the ledger."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.jobs.ledger_index import (
    refresh_indexes,
    lookup_retry_keys,
    lookup_opening_balances,
)
from subledger.jobs.ledger_store import Ledger
from subledger.operators.dedupe import anti_join_history
from subledger.operators.ledger.billing import (
    BillingLookups,
    select_monetary_events,
    build_billing_transactions,
)
from subledger.operators.ledger.history import with_history
from subledger.operators.ledger.retries import deduplicate_against_keys
from subledger.operators.ledger.store import store_transactions
from subledger.session import run_concurrently
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.schemas import DELIVERIES_SCHEMA, STRING, build_struct
from subledger.storage.scratch import measured
from subledger.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Counts of deliveries read, malformed deliveries, and rows appended in one run."""

    deliveries: int
    unreadable: int
    added: int


def dead_letter_table(ledger: Ledger) -> Table:
    """Open the table of malformed deliveries and their raw bodies, stored under the ledger's directory."""
    return Table(
        ledger.spark,
        f"{ledger.path}/unreadable",
        build_struct(DELIVERIES_SCHEMA, feed=STRING),
    )


def ingest_store_feed(
    deliveries: DataFrame, rules: DataFrame, ledger: Ledger
) -> IngestReport:
    """Append new app-store transactions to the ledger, with their recovery flag and lifetime spend."""
    refresh_indexes(ledger)
    feed = _read_feed("store", parse_store_feed(deliveries))
    return _append_to_ledger(_get_new_store_rows(feed, rules, ledger), [feed], ledger)


def ingest_billing_feed(
    deliveries: DataFrame, lookups: BillingLookups, ledger: Ledger, tag: str = ""
) -> IngestReport:
    """Append new web payments and refunds to the ledger, with their lifetime spend."""
    refresh_indexes(ledger)
    feed = _read_feed("billing", parse_billing_feed(deliveries))
    return _append_to_ledger(
        _get_new_billing_rows(feed, lookups, ledger), [feed], ledger, tag
    )


def ingest_feeds(
    store_deliveries: DataFrame,
    billing_deliveries: DataFrame,
    lookups: BillingLookups,
    ledger: Ledger,
) -> IngestReport:
    """Ingest both feeds in one commit, so that a row's history includes the other feed's earlier rows."""
    refresh_indexes(ledger)
    store_feed = _read_feed("store", parse_store_feed(store_deliveries))
    billing_feed = _read_feed("billing", parse_billing_feed(billing_deliveries))
    store_rows = _get_new_store_rows(store_feed, lookups.rules, ledger)
    billing_rows = _get_new_billing_rows(billing_feed, lookups, ledger)
    return _append_to_ledger(
        store_rows.unionByName(billing_rows), [store_feed, billing_feed], ledger
    )


class _ParsedFeed(NamedTuple):
    name: str
    events: DataFrame
    deliveries: int
    unreadable: int


def _read_feed(name: str, parsed_events: DataFrame) -> _ParsedFeed:
    """Materialize the feed so it is parsed only once, and count its total and malformed deliveries."""
    return _ParsedFeed(
        name, *measured(parsed_events, "count(*)", "count_if(NOT valid)")
    )


def _write_dead_letters(feeds: list[_ParsedFeed], ledger: Ledger) -> None:
    table = dead_letter_table(ledger)
    for feed in (feed for feed in feeds if feed.unreadable):
        invalid_rows = feed.events.filter("NOT valid").withColumn(
            "feed", F.lit(feed.name)
        )
        table.append(
            anti_join_history(invalid_rows, table.read(), ["feed", "ingest_id"])
        )
        log.warning(
            "%d %s deliveries are unreadable; see %s",
            feed.unreadable,
            feed.name,
            table.path,
        )


def _get_new_store_rows(
    feed: _ParsedFeed, rules: DataFrame, ledger: Ledger
) -> DataFrame:
    transactions = store_transactions(feed.events, rules)
    return deduplicate_against_keys(
        transactions, lookup_retry_keys(transactions, ledger), feed.deliveries
    )


def _get_new_billing_rows(
    feed: _ParsedFeed, lookups: BillingLookups, ledger: Ledger
) -> DataFrame:
    """Build new billing transactions, deduplicating first so a retry storm adds no billing lookups."""
    events = select_monetary_events(feed.events, lookups.user_keys)
    return build_billing_transactions(
        deduplicate_against_keys(
            events, lookup_retry_keys(events, ledger), feed.deliveries
        ),
        lookups,
    )


def _append_to_ledger(
    new_rows: DataFrame, feeds: list[_ParsedFeed], ledger: Ledger, tag: str = ""
) -> IngestReport:
    (rows, row_count), _ = run_concurrently(
        ledger.spark,
        lambda: measured(new_rows, "count(*)"),
        lambda: _write_dead_letters(feeds, ledger),
    )
    if row_count:
        ledger.append(
            with_history(
                rows, lookup_opening_balances(rows, ledger, row_count), row_count
            ),
            tag,
        )
    report = IngestReport(
        sum(feed.deliveries for feed in feeds),
        sum(feed.unreadable for feed in feeds),
        row_count,
    )
    log.info("%s: %s", ledger.path, report)
    return report
