"""Ledger storage layout: partitioned by received date, sorted by subscription, with a separate corrections table."""

import dataclasses
from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.clock import to_instant
from subledger.functions.dates import utc_date
from subledger.operators.ledger.activity import (
    PAGE_SIZE,
    Cursor,
    get_activity_page,
    get_transactions_after,
    build_page,
)
from subledger.operators.ledger.replay import (
    CORRECTION_SCHEMA,
    ROW_KEY,
    with_corrections,
)
from subledger.operators.ledger.schema import LEDGER_SCHEMA, tag_stored_transactions
from subledger.sources.schemas import DATE, build_struct
from subledger.storage.files import list_matching_names
from subledger.storage.followers import parse_source_version
from subledger.storage.lookups import SortedLayout
from subledger.storage.table import Commit, Table

# The partition column: the inclusive upper bound on the UTC received date of a partition's rows.
RECEIVED_BY = "received_by"

_SUBSCRIPTION_LAYOUT = SortedLayout(
    "original_transaction_id",
    ("received_at", "ingest_id"),
    ranges=False,
    page_rows=2_000,
)
_DAY = timedelta(days=1)
_EPOCH = date(1970, 1, 1)


class Partition(NamedTuple):
    """The `files` of one commit that hold rows received from `first_day` through `last_day`."""

    first_day: date
    last_day: date
    files: Commit

    def meets(self, first_epoch_day: int, last_epoch_day: int) -> bool:
        """Return whether the partition overlaps an inclusive range of days since the Unix epoch."""
        return (self.first_day - _EPOCH).days <= last_epoch_day and first_epoch_day <= (
            self.last_day - _EPOCH
        ).days


@dataclasses.dataclass(frozen=True)
class Ledger(Table):
    """The ledger table.

    Writes are partitioned by month, so a backfill over a long date range produces few files. Compaction
    partitions by day. `read` applies corrections; `rows_of` returns the rows as originally written.
    """

    daily: bool = False

    def read(self, version: int | None = None) -> DataFrame:
        """Read the ledger with corrections applied, optionally as of `version`."""
        return self.corrected(super().read(version), version)

    def compact(self) -> Commit:
        """Rewrite the ledger, with corrections applied, into daily partitions whose files each hold a range of ids."""
        range_layout = dataclasses.replace(self.layout, ranges=True)
        return Table.compact(dataclasses.replace(self, daily=True, layout=range_layout))

    def corrections(self, version: int | None = None) -> Table:
        """Open the table of replay corrections since the last full rewrite, which incorporated all earlier ones."""
        base_version = next(
            (commit.version for commit in self.commits(version) if commit.full), 0
        )
        return Table(
            self.spark,
            f"{self.path}/corrections/since-{base_version}",
            CORRECTION_SCHEMA,
            ROW_KEY,
            layout=self.layout,
        )

    def corrected(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Apply corrections to the given ledger rows."""
        corrections = self.corrections(version)
        correction_versions = [
            commit.version
            for commit in corrections.commits()
            if version is None or parse_source_version(commit.tag) <= version
        ]
        return (
            with_corrections(rows, corrections.read(correction_versions[-1]))
            if correction_versions
            else rows
        )

    def partitions(self) -> list[Partition]:
        """List the active commits' partitions from their directory names. An unpartitioned commit counts as one."""
        partitions = []
        for commit in self.commits():
            dir_names = list_matching_names(
                self.spark, f"{commit.path}/{RECEIVED_BY}=*"
            ) or [""]
            date_ranges = list(map(_parse_partition_date_range, dir_names))
            is_daily = any(first_day == last_day for first_day, last_day in date_ranges)
            for dir_name, (first_day, last_day) in zip(dir_names, date_ranges):
                files = dataclasses.replace(commit, path=f"{commit.path}/{dir_name}")
                partitions.append(
                    Partition(
                        last_day if is_daily and last_day < date.max else first_day,
                        last_day,
                        files,
                    )
                )
        return partitions

    def rows_in(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without corrections. Seed rows are included until the first full rewrite."""
        rows = self.rows_of(*(partition.files for partition in partitions))
        return (
            rows
            if any(commit.full for commit in self.commits())
            else rows.unionByName(super().read(0))
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        received_date = utc_date("received_at")
        return (
            super()
            ._conform(rows)
            .withColumn(
                RECEIVED_BY, received_date if self.daily else F.last_day(received_date)
            )
        )


def ledger_table(
    spark: SparkSession, path: str, seed_rows: DataFrame | None = None
) -> Ledger:
    """Open the ledger at `path`. Its initial `seed_rows` are read in place until the first full rewrite."""
    seed = None if seed_rows is None else tag_stored_transactions(seed_rows)
    schema = build_struct(LEDGER_SCHEMA, **{RECEIVED_BY: DATE})
    return Ledger(
        spark,
        path,
        schema,
        partition_by=(RECEIVED_BY,),
        seed=seed,
        layout=_SUBSCRIPTION_LAYOUT,
    )


def read_ledger_page(
    ledger: Ledger, cursor: Cursor | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the same page as `get_activity_page`, scanning only the newest partitions needed.

    The number of partition dates scanned doubles at each step, until the page is filled with rows newer than any
    remaining partition can hold. Backdated rows are partitioned by their own date, so they appear on the right page.
    """
    max_date = date.max if cursor is None else cursor.day
    partitions = [
        partition
        for partition in ledger.partitions()
        if partition.first_day <= max_date
    ]
    end_dates = sorted(
        {min(partition.last_day, max_date) for partition in partitions}, reverse=True
    )
    num_dates = 1
    while num_dates < len(end_dates):
        rows = ledger.rows_in(
            partition
            for partition in partitions
            if partition.last_day > end_dates[num_dates]
        )
        eligible_rows = get_transactions_after(
            rows.filter(
                F.col("received_at") >= to_instant(end_dates[num_dates] + _DAY)
            ),
            cursor,
        )
        if eligible_rows.limit(page_size).count() == page_size:
            return build_page(eligible_rows, page_size)
        num_dates *= 2
    return get_activity_page(ledger.rows_in(partitions), cursor, page_size)


def _parse_partition_date_range(folder: str) -> tuple[date, date]:
    """Parse a partition's date range. A month-end date may cover the whole month; an invalid date is unbounded."""
    try:
        last_day = date.fromisoformat(folder.partition("=")[2])
        return (
            last_day.replace(day=1) if (last_day + _DAY).day == 1 else last_day
        ), last_day
    except (ValueError, OverflowError):
        return date.min, date.max
