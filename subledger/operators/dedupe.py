"""Deduplication operators. Inputs that may be heavily duplicated are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.sources.schemas import is_loaded

# Maximum batch size for broadcasting key hashes: 16 MB at 8 bytes per hash.
MAX_BROADCAST_KEYS = 2_000_000

# The minimum support that Spark's `freqItems` accepts.
_MIN_SHARE = 1e-4


def deduplicate_events(
    events: DataFrame, *extra_keys: str, gather_by: str | None = None
) -> DataFrame:
    """Keep one row per `event_id`; rows with the same id are exact duplicates. Loaded tables are already deduplicated.

    `extra_keys` are added to the grouping key without affecting the result. Pass the string columns that are used
    downstream: with only fixed-width values left to aggregate, Spark can use hash instead of sort aggregation.

    With `gather_by`, the same shuffle also co-locates rows by that column, so a later aggregation on it
    shuffles one row per value. Callers should exclude rows with hot keys in that column (see `crowded`).
    """
    if is_loaded(events):
        return events
    if gather_by is None:
        return events.dropDuplicates(["event_id", *extra_keys])
    # After a repartition, `dropDuplicates` would hold every row in two hash tables within the same task.
    dedup_window = Window.partitionBy(
        *dict.fromkeys([gather_by, "event_id", *extra_keys])
    ).orderBy("event_id")
    numbered = events.repartition(gather_by).withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    return numbered.filter("_copy = 1").drop("_copy")


def crowded(rows: DataFrame, column: str) -> Column:
    """Return a predicate for nulls and hot keys in `column`: values with over 10% of a shuffle partition's rows.

    False positives are possible. Detection takes one pass over the column and finds at most 10,000 values.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        rows.select(column)
        .dropna()
        .freqItems([column], max(0.1 / num_partitions, _MIN_SHARE))
        .first()[0]
    )
    return F.isnull(column) | F.col(column).isin(hot_keys)


def keep_first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per `key`, sorted by `order_by` with the remaining columns as tie-breakers.

    Each column is shuffled once, and the result stays partitioned by `key`, so a join on it needs no second shuffle.
    """
    value_columns = [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in key
    ]
    first_rows = rows.groupBy(*key).agg(F.min(F.struct(*value_columns)).alias("_first"))
    return first_rows.select(*key, "_first.*").select(*rows.columns)


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: Sequence[str], batch_size: int | None
) -> DataFrame:
    """Filter a large table to a superset of the rows that share a key with a small batch.

    This lets an incremental batch scan the history without shuffling it. If `batch_size` is unknown or
    exceeds `MAX_BROADCAST_KEYS`, the history is returned unfiltered.
    """
    if batch_size is None or batch_size > MAX_BROADCAST_KEYS:
        return history
    key_hashes = batch.select(F.xxhash64(*key).alias("_key_hash"))
    return history.join(
        F.broadcast(key_hashes), F.xxhash64(*key) == F.col("_key_hash"), "left_semi"
    )


def anti_join_history(
    batch: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `history`. `batch_size` is an upper bound on the batch's row count."""
    existing_keys = prefilter_by_batch_keys(
        history.select(*key), batch, key, batch_size
    ).distinct()
    return batch.join(existing_keys, list(key), "left_anti")
