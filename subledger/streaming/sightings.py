"""Streaming deduplication and first-occurrence detection using Spark's state store.

`dropDuplicates` would keep an arbitrary row within a micro-batch, and shuffle all duplicates of a key to one
task. An aggregation avoids both. It tracks the earliest and latest batch in which a key occurred, and the key
is new when both are the current batch. Batches are identified by `current_timestamp()`, which is constant
within a micro-batch and unchanged on replay.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.operators.dedupe import keep_first_per_key
from subledger.storage.scratch import checkpoint_rows

_MICROSECOND = timedelta(microseconds=1)


def with_batch_marker(stream: DataFrame) -> DataFrame:
    """Add the `batch_time` column required by `first_seen_flag`."""
    return stream.withColumn("batch_time", F.current_timestamp())


def first_seen_flag(condition: str = "true") -> Column:
    """Return an aggregate that is null until a row meets `condition`, true in that batch, and false afterwards."""
    filter_clause = f"FILTER (WHERE {condition})"
    return F.expr(
        " AND ".join(
            f"{agg_func}(batch_time) {filter_clause} = current_timestamp()"
            for agg_func in ("min", "max")
        )
    )


def deduplicate_by_key(
    stream: DataFrame, key_columns: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Emit one row per key: the first by `order_columns` in the batch where the key first appears."""
    value_columns = [
        name for name in stream.columns if name not in (*key_columns, *order_columns)
    ]
    aggregates = (
        F.min(F.struct(*order_columns, *value_columns)).alias("first"),
        first_seen_flag().alias("is_new"),
    )
    return (
        with_batch_marker(stream)
        .groupBy(*key_columns)
        .agg(*aggregates)
        .filter("is_new")
        .select(*key_columns, "first.*")
    )


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, no matter how far apart its duplicates arrive."""
    return (
        with_batch_marker(stream)
        .groupBy(*stream.columns)
        .agg(first_seen_flag().alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class TtlDeduplicator:
    """Like `deduplicate_by_key`, but keys expire between one and two TTLs (`remember`) after their last row.

    Spark's state holds one row per key and sliding window of twice the TTL, evicted by a watermark on the first column
    of `order`. A row is a duplicate if its key was already seen in the window that ends soonest after it.
    A watermark also drops late data, so the input rows bypass the stateful aggregation and are unioned with its
    seen-key markers. A row with no matching marker is treated as new.
    """

    key: Sequence[str]
    order: Sequence[str]
    remember: timedelta

    def watermarked(self, stream: DataFrame) -> DataFrame:
        """Add the watermark that expires a source's keys. With several sources, the slowest sets the watermark."""
        return stream.withWatermark(self.order[0], _format_interval(self.remember))

    def with_verdicts(self, stream: DataFrame) -> DataFrame:
        """Union the stream with a `known_in` marker row for each incoming key and window seen in an earlier batch."""
        windows = (
            with_batch_marker(stream)
            .groupBy(*self.key, self._windows())
            .agg(first_seen_flag().alias("is_new"))
        )
        seen_markers = windows.filter("NOT is_new").select(
            *self.key, F.col("span.start").alias("known_in")
        )
        return stream.unionByName(seen_markers, allowMissingColumns=True)

    def first_rows(self, batch: DataFrame) -> DataFrame:
        """Return the deduplicated rows of a batch produced by `with_verdicts`."""
        batch = checkpoint_rows(batch)
        join_keys = [*self.key, "known_in"]
        windowed = (
            batch.filter("known_in IS NULL")
            .select("*", self._windows())
            .withColumn("known_in", F.col("span.start"))
        )
        earliest = keep_first_per_key(windowed, join_keys, self.order).filter(
            F.col(self.order[0]) >= self._middle("span")
        )
        return earliest.join(
            batch.filter("known_in IS NOT NULL").select(*join_keys), join_keys, "anti"
        ).drop("known_in", "span")

    def _windows(self) -> Column:
        return F.window(
            self.order[0],
            _format_interval(2 * self.remember),
            _format_interval(self.remember),
        ).alias("span")

    def _middle(self, window_column: str) -> Column:
        return F.timestamp_micros(
            F.unix_micros(f"{window_column}.start") + self.remember // _MICROSECOND
        )


def _format_interval(duration: timedelta) -> str:
    return f"{duration // _MICROSECOND} microseconds"
