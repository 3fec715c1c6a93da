"""Write a stream to a table, applying each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from subledger.storage.table import Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    If `every` is set to an interval such as "1 minute", the query runs until stopped. Otherwise it processes the
    available data and terminates, which suits scheduled runs. `partitions` overrides the session's number of
    shuffle partitions. Choose it with care: a stream keeps the number it first started with.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its id to `process_batch`. A restart may replay the last one."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        # A query copies the session config on start, so the override can be reverted right afterwards.
        conf = stream.sparkSession.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, self.partitions or original_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def stream_to_table(
    table: Table,
    stream: DataFrame,
    config: Progress,
    compute_updates: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda batch, current: batch,
    write: Callable[[Table, DataFrame, str], object] = Table.upsert,
    admit: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
) -> StreamingQuery:
    """For each micro-batch, `write` the rows that `compute_updates` derives from it and the table's current rows.

    `admit` runs first: it takes the batch and its id, and returns the rows to process.

    Commits are tagged with their batch id, which makes replays idempotent. The tags also detect a mismatch between
    the table and the checkpoint, which would otherwise lose or double-count rows.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        last_tag = table.last_tag()
        if batch_id == 0 and last_tag in (None, tag):
            table.replace(compute_updates(admit(batch, batch_id), table.rows_of()), tag)
        elif last_tag == f"batch-{batch_id - 1}":
            write(table, compute_updates(admit(batch, batch_id), table.read()), tag)
        elif last_tag == tag:
            # Spark commits its state only as the batch is consumed, so even a replayed batch must be read in full.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the table {table.path} does not belong to the checkpoint {config.checkpoint}"
            )

    return config.start(stream, process_batch)
