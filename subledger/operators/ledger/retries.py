"""Deduplicate redelivered transactions. Both providers retry, sometimes weeks later.

Billing rows are keyed by invoice or charge, and store rows by subscription and purchase time. Both keys include
the transaction type. A store row missing its subscription or purchase time is keyed by `origin` and `ingest_id`:
it is never treated as a retry, but reprocessing the same delivery is still idempotent.
"""

from pyspark.sql import DataFrame

from subledger.operators.dedupe import (
    keep_first_per_key,
    prefilter_by_batch_keys,
    anti_join_history,
)
from subledger.operators.ledger.schema import RECEIPT_ORDER

RETRY_KEY = ("key_id", "key_number", "key_kind", "transaction_type")

_OBJECT_KEY_SQL = "if(dedupe_key IS NOT NULL, named_struct('id', dedupe_key, 'number', 0L, 'kind', 'object'), NULL)"
_PURCHASE_KEY_SQL = """if(
    original_transaction_id != '' AND purchased_at_ms IS NOT NULL,
    named_struct('id', original_transaction_id, 'number', purchased_at_ms, 'kind', 'purchase'),
    named_struct('id', origin, 'number', ingest_id, 'kind', 'delivery')
)"""
_KEY_COLUMNS = ("key.id AS key_id", "key.number AS key_number", "key.kind AS key_kind")


def with_retry_key(df: DataFrame) -> DataFrame:
    """Add the `RETRY_KEY` columns to classified rows from either feed."""
    keyed = df.selectExpr(
        "*", f"coalesce({_OBJECT_KEY_SQL}, {_PURCHASE_KEY_SQL}) AS key"
    )
    return keyed.selectExpr("* EXCEPT (key)", *_KEY_COLUMNS)


def get_recorded_keys(ledger: DataFrame, *, across_feeds: bool = False) -> DataFrame:
    """Return all retry keys for the existing ledger rows.

    By default, store rows are not deduplicated against live billing rows, so feed processing order does not matter.
    Set `across_feeds` to enable cross-feed deduplication, which imports require.
    """
    keys_sql = f"array({_OBJECT_KEY_SQL}, if(origin = 'billing' AND NOT {across_feeds}, NULL, {_PURCHASE_KEY_SQL}))"
    return (
        ledger.selectExpr("transaction_type", f"explode({keys_sql}) AS key")
        .filter("key IS NOT NULL")
        .selectExpr(*_KEY_COLUMNS, "transaction_type")
    )


def find_new_transactions(
    batch: DataFrame, ledger: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return the first delivery of each transaction that is not already in the ledger.

    Pass an upper bound on the size of `batch` as `row_count`; if it is small, the ledger is not shuffled.
    """
    return deduplicate_against_keys(batch, get_recorded_keys(ledger), row_count)


def deduplicate_against_keys(
    batch: DataFrame, recorded_keys: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Deduplicate `batch` against the output of `get_recorded_keys`, or any subset that includes all matching keys."""
    keyed = with_retry_key(batch)
    candidate_keys = prefilter_by_batch_keys(recorded_keys, keyed, RETRY_KEY, row_count)
    return anti_join_history(
        keep_first_per_key(keyed, RETRY_KEY, RECEIPT_ORDER), candidate_keys, RETRY_KEY
    ).selectExpr(*batch.columns)
