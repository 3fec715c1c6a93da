"""Intermediate data lives in the shared folder named by `spark.checkpoint.dir`, so it outlives executors."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subledger.session import is_local


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def measured(df: DataFrame, *aggregates: str) -> tuple:
    """Checkpoint `df` and return it, followed by the value of each SQL aggregate, computed in the same pass."""
    observation = Observation()
    metrics = {
        f"value_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    df = checkpoint_rows(
        df.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
        )
    )
    return df, *map(observation.get.get, metrics)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="subledger-"))
    return sc.getCheckpointDir()
