"""Input table locations and their batch and streaming readers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from subledger.sources.events import open_event_table
from subledger.sources.schemas import (
    BILLING_INVOICES_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    LOADED_TABLE_SCHEMAS,
    require_schema,
)
from subledger.storage.buckets import BucketedTable
from subledger.storage.files import is_file

_JSON_SUFFIXES = (".json", ".jsonl")

# These tables hold JSON, which costs far more to parse than to shuffle. A batch read with fewer partitions than
# cores is repartitioned across all cores first. Streaming parallelism is determined by the file splits.
_PAYLOAD_TABLES = ("app_events", "billing_feed", "spend_reports", "store_feed")


def invoice_table(spark: SparkSession, path: str) -> BucketedTable:
    """Open the loaded `billing_invoices` table, bucketed by ID for joining refunds to their invoices."""
    return BucketedTable(spark, path, BILLING_INVOICES_SCHEMA, "id")


@dataclass(frozen=True)
class Inputs:
    """The input tables of a run.

    A table is read from `<folder>/<name>.parquet` unless `locations` overrides it with another file or directory.
    Locations ending in `.json` or `.jsonl` are read as JSON Lines, and all others as Parquet.
    `files_per_batch` limits the number of files in each streaming micro-batch.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if unknown_tables := sorted(set(self.locations) - set(INPUT_TABLE_SCHEMAS)):
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")

    def location(self, table: str) -> str:
        """Return the path of a table's file or directory."""
        if table in self.locations:
            return self.locations[table].rstrip("/")
        if self.folder is None:
            raise ValueError(f"no location given for the table {table}")
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Event and invoice locations may point to loaded tables."""
        if (
            table in LOADED_TABLE_SCHEMAS
            and (
                loaded_table := open_event_table(
                    self.spark, self.location(table), table
                )
            ).commits()
        ):
            return loaded_table.read()
        bucketed_df = (
            invoice_table(self.spark, self.location(table)).read()
            if table == "billing_invoices"
            else None
        )
        if bucketed_df is not None:
            return bucketed_df
        reader = self.spark.read.schema(INPUT_TABLE_SCHEMAS[table])
        return self._spread(
            table,
            reader.load(self.location(table), self._format(table), mode="FAILFAST"),
        )

    def read_checked(self, table: str) -> DataFrame:
        """Like `read`, but fail fast if a Parquet column is missing or has the wrong type."""
        if self._format(table) == "parquet":
            require_schema(
                self.spark.read.parquet(self.location(table)),
                INPUT_TABLE_SCHEMAS[table],
            )
        return self.read(table)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        location = self.location(table)
        if is_file(self.spark, location):
            # File streams accept only directories and globs, so turn the file name into a glob.
            parent_dir, separator, file_name = location.rpartition("/")
            location = f"{parent_dir}{separator}{{{file_name}}}"
        return reader.load(location, self._format(table), mode="FAILFAST")

    def _spread(self, table: str, df: DataFrame) -> DataFrame:
        if table not in _PAYLOAD_TABLES:
            return df
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
        )

    def _format(self, table: str) -> str:
        return "json" if self.location(table).endswith(_JSON_SUFFIXES) else "parquet"
