"""Project both feeds' deliveries onto a narrow common schema, for operations that do not need app attribution."""

from pyspark.sql import DataFrame

from subledger.operators.ledger.billing import classify_billing_events
from subledger.operators.ledger.store import classify_store_events

IS_TRANSACTION = "transaction_type IS NOT NULL"

_COLUMNS = (
    "origin",
    "ingest_id",
    "received_at",
    "valid",
    "transaction_type",
    "original_transaction_id",
    "is_sandbox",
    "purchased_at_ms",
    "dedupe_key",
    "price",
)


def classify_store_deliveries(events: DataFrame) -> DataFrame:
    """Classify all parsed app-store deliveries."""
    return classify_store_events(events).selectExpr(
        *_COLUMNS, "other_feed", "STRING(NULL) AS invoice"
    )


def classify_billing_deliveries(events: DataFrame) -> DataFrame:
    """Classify all parsed billing deliveries. Resolving a charge's subscription still requires `join_invoices`."""
    return classify_billing_events(events).selectExpr(
        *_COLUMNS, "false AS other_feed", "invoice"
    )
