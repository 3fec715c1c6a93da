"""Idempotent loads of landed deliveries and raw events into typed tables."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.dates import utc_date
from subledger.functions.numbers import total
from subledger.operators.dedupe import anti_join_history
from subledger.sources.events import parse_app_events, scan_events
from subledger.sources.inputs import Inputs, invoice_table
from subledger.sources.schemas import (
    APP_EVENTS_SCHEMA,
    DELIVERIES_SCHEMA,
    LOADED_MONTH_COLUMN,
    REVENUE_EVENTS_SCHEMA,
    require_schema,
)
from subledger.storage.files import get_total_bytes
from subledger.storage.table import Table

_MIN_BUCKETS = 8
_BUCKET_BYTES = 128 << 20


def load_feed(
    deliveries: DataFrame, parse: Callable[[DataFrame], DataFrame], path: str
) -> Table:
    """Parse a payment feed's new deliveries with `parse` and append them to the table at `path`.

    One pass writes two partitions: `valid=true` holds the typed rows, and `valid=false` holds the malformed
    deliveries. Only malformed deliveries keep their raw `body`.
    """
    deliveries = require_schema(deliveries, DELIVERIES_SCHEMA)
    table = Table(
        deliveries.sparkSession, path, parse(deliveries).schema, partition_by=("valid",)
    )
    if table.commits():
        deliveries = anti_join_history(
            deliveries, table.read(), ["ingest_id"], deliveries.count()
        )
    table.append(parse(deliveries))
    return table


def load_revenue_events(events: DataFrame, table: Table) -> None:
    """Append new production lifecycle events, unchanged, to a table from `open_event_table`."""
    _append_events(
        _filter_new_events(require_schema(events, REVENUE_EVENTS_SCHEMA), table), table
    )


def load_app_events(events: DataFrame, table: Table) -> None:
    """Append new production behavioural events, with their JSON parsed, to a table from `open_event_table`."""
    _append_events(
        parse_app_events(
            _filter_new_events(require_schema(events, APP_EVENTS_SCHEMA), table)
        ),
        table,
    )


def load_invoices(inputs: Inputs, path: str, buckets: int | None = None) -> Inputs:
    """Write the invoice export as a new version of the `invoice_table` at `path`, and return inputs that use it.

    `buckets` defaults to one per 128 MB of the export, with a minimum of `_MIN_BUCKETS`.
    """
    export_bytes = get_total_bytes(inputs.spark, inputs.location("billing_invoices"))
    buckets = buckets or max(_MIN_BUCKETS, export_bytes // _BUCKET_BYTES)
    invoice_table(inputs.spark, path).replace(
        inputs.read_checked("billing_invoices"), buckets
    )
    return replace(inputs, locations={**inputs.locations, "billing_invoices": path})


def build_revenue_event_manifest(events: DataFrame) -> DataFrame:
    """Compute lifecycle event counts and sums per app, UTC day and name, to reconcile a load against its source."""
    group_columns = ("application_id", "day", "name")
    subscription_id = F.expr("nullif(original_transaction_id, '') AS subscription")
    amount_aggs = [total(name).alias(name) for name in ("price", "proceeds")]
    return (
        events.withColumn("day", utc_date("ts"))
        .groupBy(*group_columns, subscription_id)
        .agg(
            F.count("*").alias("events"),
            *amount_aggs,
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .groupBy(*group_columns)
        .agg(
            total("events").alias("events"),
            total("events", "subscription IS NULL").alias("unkeyed_events"),
            F.count("subscription").alias("subscriptions"),
            *amount_aggs,
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def _filter_new_events(events: DataFrame, table: Table) -> DataFrame:
    """Drop events already in `table`. Duplicates share a timestamp, so only the batch's date range is scanned."""
    events = scan_events(events)
    if not table.commits():
        return events
    since, until, row_count = events.agg(
        F.min(utc_date("ts")), F.max(utc_date("ts")) + 1, F.count("*")
    ).first()
    return anti_join_history(
        events,
        scan_events(table.read(), since=since, until=until),
        ["event_id"],
        row_count,
    )


def _append_events(events: DataFrame, table: Table) -> None:
    """Append distinct events, range-partitioned by time and sorted by app and name for data skipping."""
    table.append(
        events.distinct()
        .repartitionByRange("ts", "event_id")
        .withColumn(LOADED_MONTH_COLUMN, F.trunc(utc_date("ts"), "month"))
        .sortWithinPartitions(LOADED_MONTH_COLUMN, "application_id", "name", "ts")
    )
