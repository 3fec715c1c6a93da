"""Streaming queries over the payment feeds and the ledger. Each feed is expected to arrive in receipt order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subledger.functions.transactions import (
    ACCOUNT_KEY,
    HAS_ACCOUNT,
    IS_PRODUCTION_PAYMENT_OR_REFUND,
)
from subledger.jobs.ingest import ingest_feeds
from subledger.jobs.ledger_store import Ledger
from subledger.operators.dedupe import anti_join_history
from subledger.operators.ledger.activity import (
    PAGE_SIZE,
    get_latest_rows,
    get_feed_order,
)
from subledger.operators.ledger.billing import USER_KEYS, BillingLookups, join_invoices
from subledger.operators.ledger.deliveries import (
    IS_TRANSACTION,
    classify_billing_deliveries,
    classify_store_deliveries,
)
from subledger.operators.ledger.retries import RETRY_KEY, with_retry_key
from subledger.operators.ledger.schema import RECEIPT_ORDER
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.inputs import Inputs
from subledger.sources.schemas import (
    DELIVERIES_SCHEMA,
    BOOLEAN,
    INT,
    LONG,
    MONEY_TOTAL,
    STRING,
    TIME,
    build_struct,
)
from subledger.storage.followers import get_unprocessed_changes
from subledger.storage.scratch import checkpoint_rows
from subledger.storage.table import Table
from subledger.streaming.balances import compute_running_balances
from subledger.streaming.runner import Progress, stream_to_table
from subledger.streaming.sightings import TtlDeduplicator, deduplicate_by_key

_FEEDS = ("store", "billing")

FIRST_DELIVERIES_SCHEMA = build_struct(
    feed=STRING,
    ingest_id=LONG,
    received_at=TIME,
    transaction_type=STRING,
    original_transaction_id=STRING,
    purchased_at_ms=LONG,
    dedupe_key=STRING,
    price=MONEY_TOTAL,
)

# `spend` stays unrounded, since later batches add to it.
SUBSCRIPTION_STATE_SCHEMA = build_struct(
    original_transaction_id=STRING,
    is_sandbox=BOOLEAN,
    last_payment_at=TIME,
    last_issue_at=TIME,
    in_billing_issue=BOOLEAN,
    recoveries=LONG,
    payments=LONG,
    spend=MONEY_TOTAL,
)

_FEED_ENTRY_SCHEMA = build_struct(
    received_at=TIME, transaction_type=STRING, price=MONEY_TOTAL
)
ACTIVITY_FEED_SCHEMA = build_struct(
    build_struct(ingest_id=LONG, app_name=STRING, app_position=INT, position=INT),
    _FEED_ENTRY_SCHEMA,
)


def first_delivery_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the first delivery of each transaction."""
    return Table(spark, path, FIRST_DELIVERIES_SCHEMA)


def subscription_state_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the current balance of each store subscription."""
    return Table(spark, path, SUBSCRIPTION_STATE_SCHEMA, key=ACCOUNT_KEY)


def activity_feed_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding each app's latest payments and refunds."""
    return Table(spark, path, ACTIVITY_FEED_SCHEMA)


def pending_table(ledger: Ledger) -> Table:
    """Return the table, stored under the ledger's path, that buffers deliveries until the other feed catches up."""
    return Table(
        ledger.spark,
        f"{ledger.path}/pending",
        build_struct(DELIVERIES_SCHEMA, feed=STRING),
    )


def stream_ledger(
    inputs: Inputs,
    ledger: Ledger,
    progress: Progress,
    max_wait: timedelta | None = None,
    user_keys: Sequence[str] = USER_KEYS,
) -> StreamingQuery:
    """Append new transactions from both feeds to the ledger as their files arrive.

    A row's history spans both feeds, so a delivery is buffered until the other feed reaches its receipt time; call
    `flush_pending` when both are known to be complete. With `max_wait`, a delivery is also released once its own feed
    has advanced that far past it, so that an outage of one feed does not stall the other.

    The ledger deduplicates both retries and replayed batches. Lookup tables are reloaded for every batch.
    """
    pending = pending_table(ledger)
    sort_key_sql = (
        "array(unix_micros(received_at), ingest_id, if(feed = 'billing', 0, 1))"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        buffered = pending.read()
        new_deliveries = anti_join_history(batch, buffered, ["feed", "ingest_id"])
        candidates = buffered.unionByName(new_deliveries)
        high_water_marks = [
            row.place
            for row in candidates.groupBy("feed")
            .agg(F.expr(f"max({sort_key_sql}) AS place"))
            .collect()
        ]
        cutoffs = (
            [min(high_water_marks)] if len(high_water_marks) == len(_FEEDS) else []
        )
        if high_water_marks and max_wait is not None:
            cutoffs.append(
                [max(high_water_marks)[0] - max_wait // timedelta(microseconds=1) + 1]
            )
        if not cutoffs:
            pending.append(new_deliveries)
            return
        is_ready = F.expr(sort_key_sql) <= F.lit(max(cutoffs)).cast("array<long>")
        _ingest(candidates.filter(is_ready), inputs, ledger, user_keys)
        pending.replace(candidates.filter(~is_ready))

    store, billing = (
        inputs.stream(f"{feed}_feed").withColumn("feed", F.lit(feed)) for feed in _FEEDS
    )
    return progress.start(store.unionByName(billing), process_batch)


def flush_pending(
    inputs: Inputs, ledger: Ledger, user_keys: Sequence[str] = USER_KEYS
) -> None:
    """Ingest the deliveries buffered by `stream_ledger`. The stream must not be running."""
    pending = pending_table(ledger)
    if not pending.read().isEmpty():
        _ingest(pending.read(), inputs, ledger, user_keys)
        pending.replace(pending.rows_of())


def stream_first_deliveries(
    inputs: Inputs, table: Table, progress: Progress, remember: timedelta | None = None
) -> StreamingQuery:
    """Append transactions from both feeds, deduplicating retries without reading the ledger.

    Keys stay in Spark's state indefinitely unless `remember` sets a TTL. They then expire between one and two TTLs
    after their last delivery, by receipt time, and a retry after expiry is emitted again. A first delivery is never
    dropped for being late. Use `compute_delivery_lag_quantiles` to see how late retries arrive.
    """
    store = classify_store_deliveries(parse_store_feed(inputs.stream("store_feed")))
    billing = classify_billing_deliveries(
        parse_billing_feed(inputs.stream("billing_feed"))
    )
    unused_columns = ("valid", "other_feed", "is_sandbox")
    feeds = [
        with_retry_key(feed.filter(IS_TRANSACTION).drop(*unused_columns))
        for feed in (store, billing)
    ]

    def enrich_with_invoices(batch: DataFrame, current: DataFrame) -> DataFrame:
        return join_invoices(batch, inputs.read("billing_invoices")).withColumnRenamed(
            "origin", "feed"
        )

    if remember is None:
        first_deliveries = deduplicate_by_key(
            DataFrame.unionByName(*feeds), RETRY_KEY, RECEIPT_ORDER
        )
        return stream_to_table(
            table, first_deliveries, progress, enrich_with_invoices, Table.append
        )
    deduplicator = TtlDeduplicator(RETRY_KEY, RECEIPT_ORDER, remember)
    marked = deduplicator.with_verdicts(
        DataFrame.unionByName(*map(deduplicator.watermarked, feeds))
    )
    return stream_to_table(
        table,
        marked,
        progress,
        enrich_with_invoices,
        Table.append,
        lambda batch, _: deduplicator.first_rows(batch),
    )


def stream_subscription_state(
    inputs: Inputs, table: Table, progress: Progress
) -> StreamingQuery:
    """Upsert the lifetime spend and billing issue status of each store subscription in a batch.

    Deduplication keys and balances are both kept in Spark's state. The table is only a sink, so no batch scans it.
    """
    deliveries = (
        classify_store_deliveries(parse_store_feed(inputs.stream("store_feed")))
        .filter(f"{IS_TRANSACTION} AND {HAS_ACCOUNT}")
        .drop("valid", "other_feed", "invoice")
    )
    return stream_to_table(table, compute_running_balances(deliveries), progress)


def stream_activity_feed(
    ledger_rows: DataFrame, table: Table, progress: Progress, page_size: int = PAGE_SIZE
) -> StreamingQuery:
    """Publish each app's latest `page_size` payments and refunds after every batch of a stream of ledger rows.

    `position` is set on rows that are also among the latest across all apps. Input may be out of order or duplicated.
    """
    return stream_to_table(
        table,
        ledger_rows,
        progress,
        lambda batch, feed: _merge_into_activity_feed(batch, feed, page_size),
        Table.replace,
    )


def follow_ledger_activity(
    ledger: Ledger, table: Table, progress: Progress, page_size: int = PAGE_SIZE
) -> StreamingQuery:
    """Keep the `stream_activity_feed` output in sync with a ledger table, polling for completed commits on each trigger.

    Appended rows are merged incrementally. A ledger rebuild or repair causes a full refresh.
    """

    def refresh_feed(tick: DataFrame, batch_id: int) -> None:
        rows, appends, full_refresh, tag = get_unprocessed_changes(ledger, table)
        if full_refresh or appends:
            table.replace(
                _merge_into_activity_feed(
                    rows, table.rows_of() if full_refresh else table.read(), page_size
                ),
                tag,
            )

    return progress.start(
        ledger.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
        refresh_feed,
    )


def _ingest(
    deliveries: DataFrame, inputs: Inputs, ledger: Ledger, user_keys: Sequence[str]
) -> None:
    store, billing = (
        deliveries.filter(F.col("feed") == feed).drop("feed") for feed in _FEEDS
    )
    ingest_feeds(store, billing, BillingLookups.read(inputs, user_keys), ledger)


def _merge_into_activity_feed(
    ledger_rows: DataFrame, feed: DataFrame, page_size: int
) -> DataFrame:
    """Merge ledger rows into the activity feed and recompute the rankings."""
    columns = ("ingest_id", "app_name", *_FEED_ENTRY_SCHEMA.names)
    entries = (
        ledger_rows.filter(IS_PRODUCTION_PAYMENT_OR_REFUND)
        .select(*columns)
        .unionByName(feed.select(*columns))
    )
    # Filtering on the rank lets Spark keep only each app's latest rows in each task before the shuffle.
    app_position = F.dense_rank().over(
        Window.partitionBy("app_name").orderBy(*get_feed_order())
    )
    ranked = entries.withColumn("app_position", app_position)
    latest_per_app = checkpoint_rows(
        ranked.filter(F.col("app_position") <= page_size).distinct()
    )
    latest_overall = get_latest_rows(
        latest_per_app.select("received_at", "ingest_id"), page_size
    )
    return latest_per_app.join(
        F.broadcast(latest_overall), ["received_at", "ingest_id"], "left"
    )
