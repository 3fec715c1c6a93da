"""A bucketed Spark lookup table: joins on its key never shuffle it, and filters benefit from bucket pruning."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subledger.functions.text import quoted
from subledger.storage.files import exists, list_matching_names, qualify_path
from subledger.storage.lookups import SortedLayout, mark_sorted

_FOLDER_NAME_PATTERN = re.compile(
    r"bucketed-(?P<version>\d+)-(?P<buckets>\d+)-(?P<id>\w+)"
)


@dataclass(frozen=True)
class BucketedTable:
    """A table at `path`, bucketed and sorted by `key`. Each version's directory name encodes its bucket count.

    This lets a session register the table in its own catalog without a shared metastore.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    def replace(self, df: DataFrame, num_buckets: int) -> None:
        """Write a new version with one file per bucket. Readers see the previous version until the write completes."""
        version = (
            max(
                (int(dir_match["version"]) for dir_match in self._attempts()), default=0
            )
            + 1
        )
        dir_match = _FOLDER_NAME_PATTERN.fullmatch(
            f"bucketed-{version:09d}-{num_buckets}-{uuid4().hex}"
        )
        options = SortedLayout(self.key).options() | {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        writer = (
            df.select(*self.schema.names)
            .repartition(num_buckets, self.key)
            .write.options(**options)
        )
        writer.bucketBy(num_buckets, self.key).sortBy(self.key).saveAsTable(
            _catalog_name(dir_match), "parquet", path=self._location(dir_match)
        )

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        committed = (
            attempt
            for attempt in reversed(self._attempts())
            if exists(self.spark, f"{self.path}/{attempt[0]}/_SUCCESS")
        )
        if (dir_match := next(committed, None)) is None:
            return None
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_catalog_name(dir_match)} ({self.schema.toDDL()}) USING parquet
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {dir_match["buckets"]} BUCKETS
            LOCATION {quoted(self._location(dir_match))}"""
        )
        return mark_sorted(self.spark.table(_catalog_name(dir_match)), self.key)

    def _attempts(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _FOLDER_NAME_PATTERN.fullmatch,
                    list_matching_names(self.spark, f"{self.path}/bucketed-*"),
                ),
            )
        )

    def _location(self, dir_match: re.Match) -> str:
        """Return a fully qualified path, since the catalog resolves relative paths against its warehouse directory."""
        return qualify_path(self.spark, f"{self.path}/{dir_match[0]}")


def _catalog_name(dir_match: re.Match) -> str:
    return f"subledger_{dir_match['id']}"
