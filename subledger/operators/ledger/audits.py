"""Ledger audits against the source feeds, the billing provider and the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import MICROS_PER_HOUR, utc_date
from subledger.functions.lifecycle import HAS_SUBSCRIPTION
from subledger.functions.numbers import quantiles
from subledger.functions.transactions import (
    IS_PAYMENT,
    IS_PRODUCTION_PAYMENT_OR_REFUND,
    IS_REFUND,
)
from subledger.operators.dedupe import anti_join_history
from subledger.operators.ledger.billing import select_monetary_events
from subledger.operators.ledger.deliveries import IS_TRANSACTION
from subledger.operators.ledger.retries import find_new_transactions
from subledger.sources.billing_exports import build_export_events
from subledger.sources.events import scan_lifecycle_events
from subledger.storage.scratch import checkpoint_rows

# Lookback window for the feed's baseline delivery rate before a gap.
BASELINE_HOURS = 7 * 24

# Outage threshold. One sale produces several deliveries, so a low-traffic period can fall a dozen short by chance.
MIN_MISSED_DELIVERIES = 25


def count_delivery_outcomes(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count classified deliveries by feed, UTC day and the outcome of ingesting them into `ledger`."""
    deliveries = checkpoint_rows(deliveries)
    added = find_new_transactions(deliveries.filter(IS_TRANSACTION), ledger)
    outcome_sql = """CASE
        WHEN NOT valid THEN 'invalid'
        WHEN other_feed THEN 'other_feed'
        WHEN transaction_type IS NULL THEN 'skipped'
        WHEN is_added THEN 'added'
        ELSE 'duplicate'
    END AS outcome"""
    return (
        deliveries.join(
            added.selectExpr("origin", "ingest_id", "true AS is_added"),
            ["origin", "ingest_id"],
            "left",
        )
        .groupBy(
            F.col("origin").alias("feed"),
            utc_date("received_at").alias("day"),
            F.expr(outcome_sql),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.min("ingest_id").alias("first_ingest_id"),
        )
    )


def compute_delivery_lag_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute purchase-to-delivery lag quantiles for payments per feed and week, including retries."""
    lags = deliveries.filter(f"{IS_PAYMENT} AND purchased_at_ms IS NOT NULL").select(
        F.col("origin").alias("feed"),
        F.trunc(utc_date("received_at"), "week").alias("week_start"),
        F.expr("try_subtract(unix_millis(received_at), purchased_at_ms) AS lag"),
    )
    return lags.groupBy("feed", "week_start").agg(
        F.count("*").alias("deliveries"),
        *quantiles("lag", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        F.max("lag").alias("max_ms"),
    )


def detect_feed_outages(
    deliveries: DataFrame, clock: Clock, min_missed: float = MIN_MISSED_DELIVERIES
) -> DataFrame:
    """Find delivery gaps of at least an hour, estimate the deliveries missed in each, and flag outages.

    The gap since a feed's last delivery is flagged `is_open` and measured up to the reporting time.
    `deliveries` needs only `feed` and `received_at`. It is aggregated by hour before the window is applied.
    """
    hourly_stats = deliveries.groupBy(
        "feed", F.expr("unix_seconds(received_at) DIV 3600 AS hour")
    ).agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    window = Window.partitionBy("feed").orderBy("hour")
    observed_hours = F.least(
        F.col("hour") - F.min("hour").over(window) + 1, F.lit(BASELINE_HOURS)
    )
    return (
        hourly_stats.select(
            "feed",
            F.col("last").alias("silent_from"),
            F.coalesce(F.lead("first").over(window), F.lit(clock.as_of)).alias(
                "silent_until"
            ),
            F.lead("first").over(window).isNull().alias("is_open"),
            (
                F.sum("deliveries").over(window.rangeBetween(1 - BASELINE_HOURS, 0))
                / observed_hours
            ).alias("hourly_rate"),
        )
        .selectExpr(
            "*",
            f"(unix_micros(silent_until) - unix_micros(silent_from)) / {MICROS_PER_HOUR} AS silent_hours",
            "silent_hours * hourly_rate AS missed_deliveries",
            f"missed_deliveries >= {min_missed} AS is_outage",
        )
        .filter("silent_hours >= 1")
    )


def reconcile_billing(
    invoices: DataFrame, charges: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find and classify payment and refund discrepancies between the provider's exports and the ledger."""
    key_exprs = ("dedupe_key", f"{IS_REFUND} AS is_refund")
    provider_rows = select_monetary_events(
        build_export_events(invoices, charges)
    ).selectExpr(*key_exprs, "price AS provider_price")
    ledger_rows = ledger.filter("dedupe_key IS NOT NULL").selectExpr(
        *key_exprs, "price AS ledger_price"
    )
    discrepancy_sql = """CASE
        WHEN ledger_rows = 0 THEN 'missing'
        WHEN provider_price IS NULL THEN 'unexpected'
        WHEN ledger_rows > 1 THEN 'doubled'
        WHEN provider_price != ledger_price THEN 'amount_differs'
    END AS problem"""
    return (
        provider_rows.unionByName(ledger_rows, allowMissingColumns=True)
        .groupBy("dedupe_key", "is_refund")
        .agg(
            F.sum("provider_price").alias("provider_price"),
            F.sum("ledger_price").alias("ledger_price"),
            F.count("ledger_price").alias("ledger_rows"),
        )
        .selectExpr(
            "dedupe_key",
            "is_refund",
            discrepancy_sql,
            "provider_price",
            "ledger_price",
            "ledger_rows",
        )
        .filter("problem IS NOT NULL")
    )


def find_warehouse_gaps(revenue_events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return warehouse payments and refunds with no ledger row matching their subscription, purchase time and kind."""
    columns = (
        "event_id",
        "application_id",
        "original_transaction_id",
        "name",
        "kind",
        "ts",
        "purchased_at_ms",
    )
    warehouse_rows = (
        scan_lifecycle_events(revenue_events.withColumn("listed_price", F.col("price")))
        .filter(
            f"(is_paid OR is_refund) AND {HAS_SUBSCRIPTION} AND purchased_at IS NOT NULL"
        )
        .selectExpr(
            "*",
            "if(is_refund, 'refund', 'payment') AS kind",
            "unix_millis(purchased_at) AS purchased_at_ms",
        )
        .selectExpr(*columns, "listed_price AS price")
        .distinct()
    )
    ledger_rows = ledger.filter(IS_PRODUCTION_PAYMENT_OR_REFUND).selectExpr(
        "*", f"if({IS_REFUND}, 'refund', 'payment') AS kind"
    )
    return anti_join_history(
        warehouse_rows,
        ledger_rows,
        ["original_transaction_id", "purchased_at_ms", "kind"],
    ).select(*columns, "price")
