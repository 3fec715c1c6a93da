"""Versioned Parquet tables with atomic, crash-safe commits.

Every write goes to a new numbered directory and is committed only once Spark writes its `_SUCCESS`
marker. Nothing is overwritten, renamed or deleted, so this works on object stores, readers never see
partial writes, and earlier versions stay readable. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subledger.storage.files import exists, list_matching_names, get_total_bytes
from subledger.storage.lookups import SortedLayout

_FOLDER_NAME_PATTERN = re.compile(
    r"commit=(?P<version>\d+)\.(?P<kind>full|part|from(?P<first>\d+))\.(?P<tag>[\w-]*)\.\w+"
)

# Once readers would have to open this many commits, the next write first compacts the newest of them.
MAX_LIVE_COMMITS = 16


@dataclass(frozen=True)
class Commit:
    """A completed write that supersedes the commits from `first_version` on. `tag` identifies the step that wrote it."""

    version: int
    first_version: int
    tag: str
    path: str

    @property
    def full(self) -> bool:
        """Whether this commit is a full snapshot of the table."""
        return self.first_version == 0


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at `path`.

    With a `key`, a row replaces any earlier row with the same key. `seed` is the table's content
    before its first commit, which lets a table start from existing data without copying it. With a `layout`,
    the files are optimized for lookups by key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    seed: DataFrame | None = None
    layout: SortedLayout | None = None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        commits = self.commits(version)
        if commits and (commits[0].full or self.seed is None):
            base_df = self.rows_of(commits[0])
            deltas = commits[1:]
        elif self.seed is not None:
            base_df = self._conform(self.seed)
            deltas = commits
        else:
            return self.rows_of()
        if not deltas:
            return base_df
        return (
            self._overlay(base_df, self._net_rows(deltas))
            if self.key
            else base_df.unionByName(self.rows_of(*deltas))
        )

    def rows_of(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits."""
        if not commits:
            return self._conform(self.spark.range(1).filter("false"))
        return self._scan(commits).drop("commit")

    def append(self, rows: DataFrame, tag: str = "") -> Commit:
        """Append rows, filling any missing schema columns with null."""
        if len(commits := self.commits()) >= MAX_LIVE_COMMITS:
            self._merge_newest(commits)
        return self._write(rows, "part", tag)

    def replace(self, rows: DataFrame, tag: str = "") -> Commit:
        """Write a new version of the whole table. `rows` may be derived from the current version."""
        return self._write(rows, "full", tag)

    def upsert(self, rows: DataFrame, tag: str = "") -> Commit:
        """Insert or replace rows by key, leaving other keys unchanged. `rows` must have one row per key."""
        if not self.key:
            raise ValueError(f"the table at {self.path} has no key to upsert by")
        return self.append(rows, tag)

    def compact(self) -> Commit:
        """Rewrite the table as a single commit to avoid merging on read. The latest tag is preserved."""
        return self.replace(self.read(), self.last_tag() or "")

    def commits(self, version: int | None = None) -> list[Commit]:
        """Return the live commits as of `version` (the latest by default), oldest first."""
        live_commits = []
        upper_bound = float("inf") if version is None else version + 1
        for commit in reversed(self._attempts()):
            if commit.version < upper_bound and self._is_finished(commit):
                live_commits.append(commit)
                upper_bound = commit.first_version
        return live_commits[::-1]

    def appended(self, after: int, through: int) -> list[Commit]:
        """Return the append commits in the version range (`after`, `through`], including any since compacted."""
        appends = (
            commit
            for commit in self._attempts()
            if after < commit.first_version == commit.version <= through
        )
        return list(filter(self._is_finished, appends))

    def last_tag(self) -> str | None:
        """Return the tag of the latest commit, or None if there are no commits."""
        commits = self.commits()
        return commits[-1].tag if commits else None

    def has_tag(self, tag: str) -> bool:
        """Return whether a write with `tag` has ever been committed."""
        return any(
            commit.tag == tag and self._is_finished(commit)
            for commit in self._attempts()
        )

    def _merge_newest(self, commits: list[Commit]) -> None:
        """Compact the newer half of the commits, plus each preceding commit no larger than the merged total.

        This size-tiered compaction keeps write amplification low.
        """
        sizes = [get_total_bytes(self.spark, commit.path) for commit in commits]
        start = len(commits) // 2
        while start > 1 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if self.key and self.seed is None and sizes[0] <= sum(sizes[1:]):
            self.compact()
        else:
            merged_df = self._net_rows(commits[start:]).hint(
                "rebalance", *self.partition_by
            )
            self._write(
                merged_df, f"from{commits[start].first_version}", commits[-1].tag
            )

    def _write(self, rows: DataFrame, kind: str, tag: str) -> Commit:
        version = max((attempt.version for attempt in self._attempts()), default=0) + 1
        dir_name = f"commit={version:09d}.{kind}.{tag}.{uuid4().hex[:8]}"
        if not (dir_match := _FOLDER_NAME_PATTERN.fullmatch(dir_name)):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        commit = self._commit(dir_match)
        rows = self._conform(rows)
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.layout:
            rows = self.layout.arrange(rows, self.partition_by)
            options = options | self.layout.options()
        rows.write.options(**options).partitionBy(*self.partition_by).parquet(
            commit.path
        )
        return commit

    def _net_rows(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, keeping only the latest row per key if the table has a key."""
        if not self.key:
            return self.rows_of(*commits)
        latest_row = F.max_by(
            F.struct(*(name for name in self.schema.names if name not in self.key)),
            "commit",
        )
        latest_df = self._scan(commits).groupBy(*self.key).agg(latest_row.alias("row"))
        return latest_df.select(*self.key, "row.*").select(*self.schema.names)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(commit.path for commit in commits))

    def _conform(self, rows: DataFrame) -> DataFrame:
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def _overlay(self, old: DataFrame, new: DataFrame) -> DataFrame:
        return new.unionByName(old.join(new, list(self.key), "left_anti"))

    def _attempts(self) -> list[Commit]:
        """List all write attempts, committed or not, oldest first."""
        dir_names = list_matching_names(self.spark, f"{self.path}/commit=*")
        return [
            self._commit(dir_match)
            for dir_match in map(_FOLDER_NAME_PATTERN.fullmatch, dir_names)
            if dir_match
        ]

    def _commit(self, name: re.Match) -> Commit:
        first_version = (
            0 if name["kind"] == "full" else int(name["first"] or name["version"])
        )
        return Commit(
            int(name["version"]), first_version, name["tag"], f"{self.path}/{name[0]}"
        )

    def _is_finished(self, commit: Commit) -> bool:
        return exists(self.spark, f"{commit.path}/_SUCCESS")
