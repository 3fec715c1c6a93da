"""Incremental reads for derived tables, which record the last processed source version in their commit tags."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from subledger.storage.table import Table


class ChangeSet(NamedTuple):
    """Source changes to process and then commit with `tag`.

    `rows` holds the appended rows and `appends` counts their commits. If `whole` is true, the target
    needs a full refresh and `rows` is the entire source.
    """

    rows: DataFrame
    appends: int
    whole: bool
    tag: str


def parse_source_version(tag: str) -> int:
    """Parse the processed source version from a derived table's commit tag, which may have an extra prefix."""
    return int(tag.rpartition("-")[2])


def get_unprocessed_changes(source: Table, target: Table) -> ChangeSet:
    """Return the committed changes to `source` that `target` has not processed yet."""
    last_tag = target.last_tag()
    processed_version = parse_source_version(last_tag) if last_tag else None
    changes = get_changes_since(source, processed_version)
    if processed_version is not None and processed_version > parse_source_version(
        changes.tag
    ):
        raise RuntimeError(f"the table {target.path} does not follow {source.path}")
    return changes


def get_changes_since(source: Table, processed_version: int | None) -> ChangeSet:
    """Return the changes committed to `source` after `processed_version`, or the whole table if it is None."""
    commits = source.commits()
    version = commits[-1].version if commits else 0
    if processed_version is None or any(
        commit.full and commit.version > processed_version for commit in commits
    ):
        return ChangeSet(source.read(version), 0, True, f"source-{version}")
    append_commits = source.appended(processed_version, version)
    return ChangeSet(
        source.rows_of(*append_commits), len(append_commits), False, f"source-{version}"
    )
