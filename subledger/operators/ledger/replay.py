"""Recompute history columns made stale by backdated imports or late-arriving deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.transactions import ACCOUNT_KEY, HAS_ACCOUNT
from subledger.operators.dedupe import MAX_BROADCAST_KEYS
from subledger.operators.ledger.history import compute_balances, with_history
from subledger.operators.ledger.schema import IS_IMPORT, LEDGER_SCHEMA
from subledger.sources.schemas import build_struct

ROW_KEY = ("origin", "ingest_id")

# Maps each history column to the column that holds its value before correction.
OLD_HISTORY_COLUMN_NAMES = {
    "recovered_from_billing": "old_recovered",
    "lifetime_spend": "old_lifetime_spend",
    "lifetime_payments": "old_lifetime_payments",
}

_IDENTITY_COLUMNS = (*ROW_KEY, "received_at", "transaction_type", *ACCOUNT_KEY)

CORRECTION_SCHEMA = build_struct(
    **{name: LEDGER_SCHEMA[name].dataType for name in _IDENTITY_COLUMNS},
    **{
        name: LEDGER_SCHEMA[new].dataType
        for new, old in OLD_HISTORY_COLUMN_NAMES.items()
        for name in (old, new)
    },
)


def find_replay_starts(df: DataFrame, *, deliveries: bool = False) -> DataFrame:
    """Return the earliest `received_at` of each subscription's imported rows as `replay_from`.

    If `deliveries` is true, rows from the store and billing feeds are included as well.
    """
    trigger_rows = df.filter(
        f"({IS_IMPORT}) OR origin IN ('store', 'billing')" if deliveries else IS_IMPORT
    )
    return (
        trigger_rows.filter(HAS_ACCOUNT)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("received_at").alias("replay_from"))
    )


def get_affected_histories(
    ledger: DataFrame, replay_starts: DataFrame, start_count: int
) -> DataFrame:
    """Select replay columns for all rows of the affected subscriptions, shuffling only if `replay_starts` is large."""
    # A replay start is about 8x the size of a key hash. The rebalance adds a separate shuffle so the join can be split.
    replay_starts = (
        F.broadcast(replay_starts)
        if 8 * start_count <= MAX_BROADCAST_KEYS
        else replay_starts.hint("rebalance")
    )
    return ledger.select(
        *_IDENTITY_COLUMNS,
        "price",
        "dedupe_key",
        "backfilled",
        *OLD_HISTORY_COLUMN_NAMES,
    ).join(replay_starts, list(ACCOUNT_KEY))


def compute_corrections(
    histories: DataFrame, replay_row_count: int | None = None
) -> DataFrame:
    """Return the stale rows from `get_affected_histories` with their old and recomputed values.

    Rows before `replay_from` only contribute to the opening balance. `replay_row_count` counts the remaining rows.
    """
    replay_rows = histories.filter("received_at >= replay_from").withColumnsRenamed(
        OLD_HISTORY_COLUMN_NAMES
    )
    is_unchanged = " AND ".join(
        f"{new} <=> {old}" for new, old in OLD_HISTORY_COLUMN_NAMES.items()
    )
    recomputed = with_history(
        replay_rows,
        compute_balances(histories.filter("received_at < replay_from")),
        replay_row_count,
    )
    return recomputed.filter(f"NOT ({is_unchanged})").select(*CORRECTION_SCHEMA.names)


def with_corrections(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to ledger rows. Spark eliminates the join if the query uses no history columns."""
    join_keys = [*ROW_KEY, "original_transaction_id"]
    unique_corrections = corrections.groupBy(*join_keys).agg(
        F.first(F.struct(*OLD_HISTORY_COLUMN_NAMES)).alias("correction")
    )
    corrected_columns = {
        name: F.expr(f"if(correction IS NULL, {name}, correction.{name})")
        for name in OLD_HISTORY_COLUMN_NAMES
    }
    return (
        ledger.join(unique_corrections, join_keys, "left")
        .withColumns(corrected_columns)
        .select(*ledger.columns)
    )
