"""Utilities for checkpointing between job phases and handling skewed joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.storage.scratch import measured, new_scratch_path

BROADCAST_BYTES = 32 << 20

_ENABLED_SETTINGS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def checkpoint_with_metrics(df: DataFrame, *aggregates: str) -> tuple:
    """Checkpoint `df` to shared storage and return it along with the value of each SQL aggregate.

    Shuffle files upstream of a reliable checkpoint are never needed again, so immediate cleanup is enabled. This
    limits disk usage to that of the job's largest phase rather than the sum of all phases. AQE skew join handling is
    enabled for the checkpoint regardless of the session's settings.
    """
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _ENABLED_SETTINGS}
    try:
        for name in _ENABLED_SETTINGS:
            conf.set(name, "true")
        return measured(df, *aggregates)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def staged(df: DataFrame) -> DataFrame:
    """Checkpoint `df` using `checkpoint_with_metrics` and return only the DataFrame."""
    return checkpoint_with_metrics(df, "count(*)")[0]


def materialize_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back so that later steps benefit from column pruning.

    `path` must be a new directory, and defaults to one in shared scratch storage.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_join_hint(
    lookup_df: DataFrame,
    n_bytes: int | None,
    broadcast_threshold: int = BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast the lookup side of a join if its measured size is within the threshold; otherwise rebalance it."""
    return (
        F.broadcast(lookup_df)
        if (n_bytes or 0) <= broadcast_threshold
        else splittable(lookup_df)
    )


def splittable(per_key: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to potentially skewed data.

    Otherwise Spark reuses the aggregate's partitioning for the join and cannot split skewed partitions.
    """
    return per_key.hint("rebalance")
