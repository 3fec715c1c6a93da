"""Point lookups in large Parquet tables, using predicate pushdown to avoid a full scan.

The table is written sorted by its key, with small pages and a Bloom filter. A filter on literal keys then skips
files and row groups using min/max statistics and Bloom filters, and reads one page per key from the rest.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.text import quoted
from subledger.storage.files import estimate_size_bytes

# Parquet tests each page against every key in a filter, so larger key sets are split across several filters.
KEYS_PER_FILTER = 2_048
MAX_FILTERS = 16
# A key lookup reads little data, but takes as long as scanning about half this many bytes.
BYTES_PER_PROBE = 1 << 20

# Spark pushes longer IN lists down to Parquet as a set, for which the page index uses only the min and max values.
_KEYS_PER_IN_LIST = 10


@dataclass(frozen=True)
class SortedLayout:
    """A file layout for lookups by the column `key`. `then` lists secondary sort columns, which also split skewed keys.

    With `ranges`, each write is range-partitioned so its files' key ranges don't overlap, at the cost of a shuffle.
    A lookup reads `page_rows` rows per key; wide tables benefit from larger pages, which compress better.
    """

    key: str
    then: tuple[str, ...] = ()
    ranges: bool = True
    page_rows: int = 100

    def arrange(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Sort the rows for writing, range-partitioning them first if `ranges` is set."""
        sort_columns = [*partition_by, self.key, *self.then]
        return (
            rows.repartitionByRange(*sort_columns) if self.ranges else rows
        ).sortWithinPartitions(*sort_columns)

    def options(self) -> dict[str, str]:
        """Return the Parquet writer options.

        Dictionary encoding is disabled for the key because a lookup would have to read the whole dictionary.
        """
        return {
            f"parquet.bloom.filter.enabled#{self.key}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.candidates.number#{self.key}": "8",
            f"parquet.enable.dictionary#{self.key}": "false",
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.block.size": str(32 << 20),
        }


def mark_sorted(rows: DataFrame, key: str) -> DataFrame:
    """Record in the metadata of `key` that the files use a `SortedLayout`, for operators that also take unsorted tables."""
    return rows.withMetadata(key, {"sorted": True})


def is_sorted(rows: DataFrame, key: str) -> bool:
    """Return whether `key` was flagged by `mark_sorted`, meaning point lookups are efficient."""
    return rows.schema[key].metadata.get("sorted", False)


def filter_by_keys(
    rows: DataFrame, key: str, values: Collection[str | int]
) -> DataFrame:
    """Filter to rows whose `key` is in a small set of `values`, using a predicate that lets Parquet skip pages."""
    literals = [
        quoted(value) if isinstance(value, str) else f"{value}L"
        for value in sorted(values)
    ]
    if not literals:
        return rows.filter("false")
    in_clauses = [
        f"{key} IN ({', '.join(chunk)})"
        for chunk in batched(literals, _KEYS_PER_IN_LIST)
    ]
    # Spark evaluates the full list first, as a hash set, so most rows short-circuit before the chunked IN clauses.
    return rows.filter(
        f"{key} IN ({', '.join(literals)}) AND ({' OR '.join(in_clauses)})"
    )


def prune_by_batch_keys(
    rows: DataFrame, key: str, batch: DataFrame, max_filters: int = MAX_FILTERS
) -> DataFrame:
    """Apply `filter_by_keys` for the keys in `batch`, or return all `rows` if a full scan is cheaper.

    The key limit scales with table size, from the capacity of one filter up to that of `max_filters`. Each
    filter covers a contiguous key range, so it skips the row groups that hold the other filters' keys.
    """
    max_keys = min(
        max(estimate_size_bytes(rows) // BYTES_PER_PROBE, KEYS_PER_FILTER),
        max_filters * KEYS_PER_FILTER,
    )
    keys = sorted(
        value
        for (value,) in batch.select(key)
        .filter(F.isnotnull(key))
        .distinct()
        .take(max_keys + 1)
    )
    if len(keys) > max_keys:
        return rows
    key_chunks = list(batched(keys, KEYS_PER_FILTER)) or [()]
    return reduce(
        DataFrame.union, (filter_by_keys(rows, key, chunk) for chunk in key_chunks)
    )
