"""Ledger schema definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.sources.schemas import (
    BOOLEAN,
    LONG,
    MONEY_TOTAL,
    STORED_LEDGER_SCHEMA,
    STRING,
    build_struct,
)

AMOUNT_COLUMNS = ("price", "proceeds", "price_local")

# `origin` is 'stored', 'store', 'billing', 'backfill' or 'warehouse'. An `ingest_id` is unique only within its origin.
# Amount columns have enough precision for any minor-unit value the billing provider can send.
TRANSACTION_SCHEMA = build_struct(
    **{
        f.name: MONEY_TOTAL if f.name in AMOUNT_COLUMNS else f.dataType
        for f in STORED_LEDGER_SCHEMA
    },
    origin=STRING
)

LEDGER_SCHEMA = build_struct(
    TRANSACTION_SCHEMA,
    relabeled_from_legacy=BOOLEAN,
    recovered_from_billing=BOOLEAN,
    lifetime_spend=MONEY_TOTAL,
    lifetime_payments=LONG,
)

RECEIPT_ORDER = ("received_at", "ingest_id", "origin")

# Imported rows are backdated and sort after other rows with the same `received_at`.
IS_IMPORT = "origin IN ('backfill', 'warehouse')"


def tag_stored_transactions(stored_ledger: DataFrame) -> DataFrame:
    """Set `origin` to 'stored' on rows migrated from a pre-existing ledger."""
    return stored_ledger.withColumn("origin", F.lit("stored"))
