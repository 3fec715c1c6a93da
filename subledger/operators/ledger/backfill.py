"""Backfill the ledger from the billing provider's exports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock, Instant, to_instant
from subledger.functions.numbers import count_where
from subledger.operators.ledger.billing import (
    BillingLookups,
    select_monetary_events,
    build_billing_transactions,
)
from subledger.sources.billing_exports import build_export_events

DEFAULT_LOOKBACK_DAYS = 180


def get_default_backfill_start(clock: Clock) -> datetime:
    """Return the start of the default backfill lookback window."""
    return clock.instant(-DEFAULT_LOOKBACK_DAYS)


def build_backfill_candidates(
    charges: DataFrame,
    lookups: BillingLookups,
    ledger: DataFrame,
    since: Instant,
    only_app: str | None = None,
) -> DataFrame:
    """Build ledger rows for invoices and charges created at or after `since`; `is_stored` flags existing rows.

    Rows are dated by invoice or charge creation time, so a recent refund of an older charge is excluded.
    `only_app` filters by app name, case-insensitively.
    """
    events = build_export_events(
        _filter_created_since(lookups.invoices, since),
        _filter_created_since(charges, since),
    )
    candidates = build_billing_transactions(
        select_monetary_events(events, lookups.user_keys), lookups
    ).withColumns(
        {
            "origin": F.lit("backfill"),
            "backfilled": F.lit(True),
            "recovered_from_billing": F.lit(False),
        }
    )
    if only_app:
        candidates = candidates.filter(F.lower("app_name") == F.lower(F.lit(only_app)))
    join_keys = ["dedupe_key", "transaction_type"]
    existing_keys = ledger.selectExpr(*join_keys, "true AS is_stored").distinct()
    return candidates.join(existing_keys, join_keys, "left").fillna(
        {"is_stored": False}
    )


def summarise_backfill(
    candidates: DataFrame, invoices: DataFrame, since: Instant
) -> DataFrame:
    """Count the rows a backfill would write and skip, overall (`only_app` = '') and for each app filter."""
    zero_invoices = _filter_created_since(invoices, since).filter(
        "status = 'paid' AND coalesce(amount_paid, 0) <= 0"
    )
    by_app_filter = candidates.selectExpr(
        "explode(array_distinct(array('', lower(app_name)))) AS only_app",
        "event_type",
        "is_stored",
    )
    overall = candidates.sparkSession.sql("SELECT '' AS only_app")
    return (
        by_app_filter.unionByName(overall, allowMissingColumns=True)
        .groupBy("only_app")
        .agg(
            count_where("NOT is_stored").alias("to_write"),
            count_where("NOT is_stored AND event_type = 'charge.refunded'").alias(
                "refunds"
            ),
            count_where("NOT is_stored AND event_type = 'charge.succeeded'").alias(
                "standalone_charges"
            ),
            count_where("is_stored").alias("skipped_duplicates"),
        )
        .withColumn("skipped_zero_invoices", zero_invoices.agg(F.count("*")).scalar())
    )


def _filter_created_since(df: DataFrame, since: Instant) -> DataFrame:
    return df.filter(F.col("created") >= F.ceil(F.lit(to_instant(since).timestamp())))
