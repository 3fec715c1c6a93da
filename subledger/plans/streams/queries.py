"""Each query starts a stream with empty state, processes all landed files and returns the output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from subledger.jobs.loads import load_invoices
from subledger.plans.catalog import query
from subledger.plans.ledger.queries import create_scratch_ledger
from subledger.session import is_local
from subledger.sources.inputs import Inputs
from subledger.storage.scratch import new_scratch_path
from subledger.storage.table import Table
from subledger.streaming import ledger, metrics
from subledger.streaming.runner import Progress


@query
def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both payment feeds into the ledger and return the new rows."""
    inputs = load_invoices(Inputs(spark, data_dir), new_scratch_path(spark, "invoices"))
    table = create_scratch_ledger(inputs)
    ledger.stream_ledger(
        inputs, table, _create_scratch_progress(spark)
    ).awaitTermination()
    ledger.flush_pending(inputs, table)
    return table.rows_of(*table.commits()).selectExpr(
        "origin AS feed",
        "ingest_id",
        "received_at",
        "transaction_type",
        "app_name",
        "product_id",
        "store",
        "price",
        "proceeds",
        "purchased_at_ms",
        "app_user_id",
        "original_transaction_id",
        "is_sandbox",
        "dedupe_key",
        "recovered_from_billing",
        "lifetime_spend",
        "lifetime_payments",
    )


@query
def stream_delivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions from both payment feeds, deduplicating retried deliveries."""
    return _run_stream_to_completion(
        spark, data_dir, ledger.stream_first_deliveries, ledger.first_delivery_table
    ).drop("received_at")


@query
def stream_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store subscription's lifetime spend and billing issue state using only feed deliveries."""
    states = _run_stream_to_completion(
        spark,
        data_dir,
        ledger.stream_subscription_state,
        ledger.subscription_state_table,
    )
    return states.selectExpr(
        "* EXCEPT (payments, spend)",
        "payments AS lifetime_payments",
        "round(spend, 2) AS lifetime_spend",
    )


@query
def stream_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 payments and refunds per app, with their rank across all apps."""
    ledger_stream = Inputs(spark, data_dir).stream("stored_ledger")
    table = ledger.activity_feed_table(spark, new_scratch_path(spark, "activity-feed"))
    ledger.stream_activity_feed(
        ledger_stream, table, _create_scratch_progress(spark)
    ).awaitTermination()
    return table.read()


@query
def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly payments, refunds, trial starts and net proceeds per app."""
    return _run_stream_to_completion(
        spark, data_dir, metrics.stream_hourly_revenue, metrics.hourly_revenue_table
    )


@query
def stream_install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact same-day install funnel per app for all dates."""
    return _run_stream_to_completion(
        spark, data_dir, metrics.stream_install_funnel, metrics.install_funnel_table
    )


@query
def stream_trial_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paywall trial's current status and when it took effect."""
    return _run_stream_to_completion(
        spark, data_dir, metrics.stream_trial_status, metrics.trial_status_table
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[Inputs, Table, Progress], StreamingQuery],
    open_table: Callable[[SparkSession, str], Table],
) -> DataFrame:
    table = open_table(spark, new_scratch_path(spark, start_stream.__name__))
    start_stream(
        Inputs(spark, data_dir), table, _create_scratch_progress(spark)
    ).awaitTermination()
    return table.read()


def _create_scratch_progress(spark: SparkSession) -> Progress:
    """Create a stream config with a new scratch path, using one partition per core in local mode.

    Spark never coalesces a stream's partitions, and a single machine gains nothing from more than one per core.
    """
    partitions = spark.sparkContext.defaultParallelism if is_local(spark) else None
    return Progress(new_scratch_path(spark, "progress"), partitions=partitions)
