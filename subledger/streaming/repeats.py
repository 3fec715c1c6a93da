"""Streaming deduplication for large rows. Shuffles ids, whereas a state store would shuffle every full row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.operators.dedupe import MAX_BROADCAST_KEYS
from subledger.sources.schemas import LONG, build_struct
from subledger.storage.scratch import measured
from subledger.storage.table import Table

SEEN_IDS_SCHEMA = build_struct(id=LONG, batch_id=LONG)


def unseen_rows(
    path: str, id_column: str, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Return one row for each integer id not seen in an earlier micro-batch. Rows with a null id are all kept.

    Ids are stored with their batch id in a table at `path`, so a replayed batch returns the same rows. Each batch
    reads only its own id range from that table, and shuffles only the rows duplicated within the batch.
    """
    seen_ids_table = Table(batch.sparkSession, path, SEEN_IDS_SCHEMA)
    row_id = batch[id_column]
    id_counts, min_id, max_id = measured(
        batch.filter(row_id.isNotNull()).groupBy(row_id.alias("id")).count(),
        "min(id)",
        "max(id)",
    )
    previous_ids = seen_ids_table.read().filter(
        F.col("id").between(min_id, max_id) & (F.col("batch_id") < batch_id)
    )
    duplicate_ids, num_duplicate_ids = measured(
        id_counts.join(previous_ids.dropDuplicates(["id"]), "id", "left").filter(
            "count > 1 OR batch_id IS NOT NULL"
        ),
        "count(*)",
    )
    write = seen_ids_table.append if batch_id else seen_ids_table.replace
    write(id_counts.withColumn("batch_id", F.lit(batch_id)))
    if not num_duplicate_ids:
        return batch
    if num_duplicate_ids <= MAX_BROADCAST_KEYS:
        duplicate_ids = F.broadcast(duplicate_ids)
    in_batch_duplicates = batch.join(
        duplicate_ids.filter("batch_id IS NULL"), row_id == duplicate_ids["id"], "semi"
    )
    return batch.join(duplicate_ids, row_id == duplicate_ids["id"], "anti").unionByName(
        in_batch_duplicates.dropDuplicates([id_column])
    )
