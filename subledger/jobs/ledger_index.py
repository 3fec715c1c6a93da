"""Secondary indexes that let incremental batches avoid a full ledger scan.

Two narrow tables under the ledger's directory hold its retry keys and subscription balances. Their files are sorted
by key, so a small batch reads one page per key. The indexes are refreshed lazily: the few unindexed appends are read
directly from the ledger, so lookups are always exact. Only `refresh_indexes` writes to them.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subledger.functions.dates import utc_date
from subledger.functions.transactions import ACCOUNT_KEY
from subledger.jobs.ledger_store import Ledger
from subledger.operators.dedupe import prefilter_by_batch_keys
from subledger.operators.ledger.history import BALANCE_SCHEMA, compute_balances
from subledger.operators.ledger.retries import get_recorded_keys, with_retry_key
from subledger.session import run_concurrently
from subledger.sources.schemas import INT, LONG, STRING, build_struct
from subledger.storage.followers import get_unprocessed_changes
from subledger.storage.lookups import SortedLayout, prune_by_batch_keys, filter_by_keys
from subledger.storage.table import Table

# An index is refreshed once it lags the ledger by this many appends.
MAX_UNSEEN_APPENDS = 8

_SUBSCRIPTION_COLUMN = "original_transaction_id"
_WEEK_MS = 7 * 86_400_000
_WEEKS = 256

# Each key is packed into one string, so a lookup takes two reads instead of five. A batch's purchases fall within the
# last week or two, so even a batch that is too large for point lookups scans only a few shards.
_PACK_KEY_EXPRS = (
    "concat_ws(char(31), key_kind, transaction_type, key_number, key_id) AS retry_key",
    "xxhash64(retry_key) AS key_hash",
    f"if(key_kind = 'purchase', pmod(key_number DIV {_WEEK_MS}, {_WEEKS}), -1) AS shard",
)
_UNPACK_KEY_EXPRS = (
    "parts[0] AS key_kind",
    "parts[1] AS transaction_type",
    "BIGINT(parts[2]) AS key_number",
    "parts[3] AS key_id",
)


class _LedgerIndex(NamedTuple):
    name: str
    schema: StructType
    derive: Callable[[DataFrame], DataFrame]
    layout: SortedLayout
    partition_by: tuple[str, ...] = ()

    def table(self, ledger: Ledger) -> Table:
        path = f"{ledger.path}/{self.name}"
        return Table(
            ledger.spark,
            path,
            self.schema,
            partition_by=self.partition_by,
            layout=self.layout,
        )


def _build_key_index_rows(rows: DataFrame) -> DataFrame:
    return get_recorded_keys(rows).selectExpr(*_PACK_KEY_EXPRS).distinct()


def _build_balance_index_rows(rows: DataFrame) -> DataFrame:
    epoch_day = F.unix_date(utc_date("received_at"))
    return compute_balances(
        rows, F.min(epoch_day).alias("first_day"), F.max(epoch_day).alias("last_day")
    )


_KEY_INDEX = _LedgerIndex(
    "key_index",
    build_struct(key_hash=LONG, retry_key=STRING, shard=LONG),
    _build_key_index_rows,
    SortedLayout("key_hash"),
    ("shard",),
)
_BALANCE_INDEX = _LedgerIndex(
    "balance_index",
    build_struct(BALANCE_SCHEMA, first_day=INT, last_day=INT),
    _build_balance_index_rows,
    SortedLayout(_SUBSCRIPTION_COLUMN),
)


def refresh_indexes(ledger: Ledger, *, fully: bool = False) -> None:
    """Refresh indexes that lag far behind, or that lag at all if `fully`. Only the ledger's writer may call this.

    By default a ledger with no appends is not indexed, since it may never receive a second batch.
    """
    if fully or not all(commit.full for commit in ledger.commits()):
        min_appends = 1 if fully else MAX_UNSEEN_APPENDS
        run_concurrently(
            ledger.spark,
            *(
                partial(_refresh_index, ledger, index, min_appends)
                for index in (_KEY_INDEX, _BALANCE_INDEX)
            ),
        )


def lookup_retry_keys(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """Return a subset of the ledger's retry keys that includes every match for `rows`, regardless of age."""
    index_rows, unindexed_rows = _open(ledger, _KEY_INDEX)
    if index_rows is None:
        return get_recorded_keys(unindexed_rows)
    batch_keys = with_retry_key(rows).selectExpr(*_PACK_KEY_EXPRS)
    shards = [shard for (shard,) in batch_keys.select("shard").distinct().collect()]
    candidate_keys = prune_by_batch_keys(
        index_rows.filter(F.col("shard").isin(shards)), "key_hash", batch_keys
    )
    unpacked_keys = candidate_keys.selectExpr(
        "split(retry_key, char(31), 4) AS parts"
    ).selectExpr(*_UNPACK_KEY_EXPRS)
    return get_recorded_keys(unindexed_rows).unionByName(unpacked_keys)


def lookup_opening_balances(
    rows: DataFrame, ledger: Ledger, row_count: int
) -> DataFrame:
    """Return partial balances that sum to the ledger's totals for the subscriptions in `rows`."""
    index_rows, unindexed_rows = _open(ledger, _BALANCE_INDEX)
    recent_balances = compute_balances(
        prefilter_by_batch_keys(unindexed_rows, rows, ACCOUNT_KEY, row_count)
    )
    if index_rows is None:
        return recent_balances
    indexed_balances = prune_by_batch_keys(
        index_rows.select(*BALANCE_SCHEMA.names), _SUBSCRIPTION_COLUMN, rows
    )
    return recent_balances.unionByName(
        prefilter_by_batch_keys(indexed_balances, rows, ACCOUNT_KEY, row_count)
    )


def read_subscription_rows(ledger: Ledger, subscription: str) -> DataFrame:
    """Read one subscription's ledger rows, pruning partitions by its lifetime and data pages by its id."""
    index_rows, unindexed_rows = _open(ledger, _BALANCE_INDEX)
    partitions = ledger.partitions()
    if index_rows is not None:
        balances = filter_by_keys(
            index_rows.unionByName(_build_balance_index_rows(unindexed_rows)),
            _SUBSCRIPTION_COLUMN,
            [subscription],
        )
        day_ranges = balances.select("first_day", "last_day").dropna().collect()
        partitions = [
            partition
            for partition in partitions
            if any(partition.meets(*day_range) for day_range in day_ranges)
        ]
    return ledger.corrected(
        filter_by_keys(ledger.rows_in(partitions), _SUBSCRIPTION_COLUMN, [subscription])
    )


def _open(ledger: Ledger, index: _LedgerIndex) -> tuple[DataFrame | None, DataFrame]:
    """Return the index rows (None if never built or invalidated by a ledger rewrite) and the unindexed ledger rows."""
    table = index.table(ledger)
    changes = get_unprocessed_changes(ledger, table)
    return None if changes.whole else table.read(), changes.rows


def _refresh_index(ledger: Ledger, index: _LedgerIndex, min_appends: int) -> None:
    table = index.table(ledger)
    changes = get_unprocessed_changes(ledger, table)
    if changes.whole or changes.appends >= min_appends:
        write = table.replace if changes.whole else table.append
        write(index.derive(changes.rows), changes.tag)
