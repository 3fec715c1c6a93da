"""Table of purchases and refunds for all users, laid out for single-user lookups without a full scan.

Running totals are computed at read time, so a late-arriving event updates a user's subsequent totals without
rewriting any rows, even for a high-volume user such as the shared `guest`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.dedupe import deduplicate_events, anti_join_history
from subledger.operators.kpis.lifetime_value import (
    PURCHASE_SCHEMA,
    aggregate_purchases,
    purchases,
    with_running_totals,
)
from subledger.storage.lookups import SortedLayout, prune_by_batch_keys, filter_by_keys
from subledger.storage.scratch import measured
from subledger.storage.table import Table

log = logging.getLogger(__name__)


def purchase_table(spark: SparkSession, path: str) -> Table:
    """Return the table of unique purchases and refunds, sorted by user. Large users are split across files by time."""
    return Table(
        spark,
        path,
        PURCHASE_SCHEMA,
        layout=SortedLayout("user_id", ("ts", "event_id"), page_rows=500),
    )


def merge_purchases(events_df: DataFrame, table: Table) -> int:
    """Append the new purchases from a batch of behaviour events and return the number of rows added.

    Only this batch is parsed. Batches may overlap or arrive out of order, and replaying a batch writes nothing.
    """
    new_df = deduplicate_events(purchases(events_df), "user_id", "name").select(
        *PURCHASE_SCHEMA.names
    )
    new_df, n_added, min_ts, max_ts = measured(
        new_df, "count(*)", "min(unix_micros(ts))", "max(unix_micros(ts))"
    )
    if n_added and table.commits():
        # Duplicates have the same timestamp and user, so the history can be pruned on both.
        existing_df = table.read().filter(
            f"ts BETWEEN timestamp_micros({min_ts}) AND timestamp_micros({max_ts})"
        )
        new_df, n_added = measured(
            anti_join_history(
                new_df,
                prune_by_batch_keys(existing_df, "user_id", new_df),
                ["event_id"],
                n_added,
            ),
            "count(*)",
        )
    if n_added:
        table.append(new_df)
    log.info("%s: %d purchases added", table.path, n_added)
    return n_added


def get_user_history(table: Table, user_id: str) -> DataFrame:
    """Return a user's purchases with running lifetime value, or no rows for an unknown user."""
    return with_running_totals(filter_by_keys(table.read(), "user_id", [user_id]))


def get_user_lifetime_value(table: Table, user_id: str) -> DataFrame:
    """Return a single row with a user's lifetime value. Totals are zero for an unknown user."""
    user_df = table.spark.range(1).select(F.lit(user_id).alias("user_id"))
    return aggregate_purchases(
        filter_by_keys(table.read(), "user_id", [user_id]).unionByName(
            user_df, allowMissingColumns=True
        )
    )
