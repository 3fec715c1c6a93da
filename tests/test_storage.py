"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from subledger.sources.schemas import LONG, STRING, build_struct
from subledger.storage import table as table_module
from subledger.storage.followers import get_unprocessed_changes
from subledger.storage.scratch import measured, new_scratch_path
from subledger.storage.table import Table
from tests.comparing import values

SCHEMA = build_struct(id=LONG, text=STRING)


@pytest.fixture
def rows(spark):
    return lambda start, stop, text: spark.range(start, stop).selectExpr(
        "id", f"'{text}' AS text"
    )


def test_table_starts_from_seed_and_supports_time_travel(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, seed=rows(0, 1, "seed"))
    append_commit = table.append(rows(1, 2, "appended"))
    table.replace(table.read().filter("id > 0"))
    assert values(table.read(), "text") == ["appended"]
    assert values(table.read(append_commit.version), "text") == ["appended", "seed"]
    assert values(table.read(0), "text") == ["seed"]


def test_uncommitted_writes_are_not_visible(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(0, 1, "kept"))
    Path(table.replace(rows(1, 2, "stopped"), "step").path, "_SUCCESS").unlink()
    with pytest.raises(PySparkException):
        table.append(
            spark.range(2).selectExpr("id", "raise_error('executor lost') AS text")
        )
    table.append(rows(2, 3, "later"))
    assert values(table.read(), "text") == ["kept", "later"]
    assert not table.has_tag("step")


def test_upserts_replace_by_key_and_trigger_compaction(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LIVE_COMMITS", 3)
    table = Table(spark, str(tmp_path), SCHEMA, key=("id",))
    for start, text in enumerate("abc"):
        table.upsert(rows(start, 4, text))
    assert values(table.read(), "text", by="id") == list("abcc")
    table.upsert(rows(3, 5, "d"), "last")
    assert values(table.read(), "text", by="id") == list("abcdd")
    assert [(commit.full, commit.tag) for commit in table.commits()] == [
        (True, ""),
        (False, "last"),
    ]


def test_small_upserts_are_merged_without_rewriting_a_large_base(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LIVE_COMMITS", 3)
    table = Table(spark, str(tmp_path), SCHEMA, key=("id",))
    base_commit = table.replace(rows(0, 20_000, "base"))
    for start, text in enumerate("abcd"):
        table.upsert(rows(start, 4, text))
    assert (table.commits()[0], len(table.commits())) == (base_commit, 3)
    assert values(table.read().filter("id < 5"), "text", by="id") == [*"abcd", "base"]


def test_read_after_200_appends_limits_file_existence_checks(
    spark, tmp_path, rows, monkeypatch
):
    table, downstream_table = (
        Table(spark, f"{tmp_path}/{name}", SCHEMA) for name in ("table", "follower")
    )
    first_commit = table.append(rows(0, 1, "old").coalesce(1))
    for version in range(2, 200):
        copytree(
            first_commit.path, first_commit.path.replace("000000001", f"{version:09d}")
        )
    downstream_table.replace(table.rows_of(), "source-198")
    table.append(rows(1, 2, "new"))

    checked_paths = []
    monkeypatch.setattr(
        table_module,
        "exists",
        lambda spark, path: checked_paths.append(path) or Path(path).exists(),
    )
    assert table.read().count() == 200
    assert len(checked_paths) == 3
    assert values(get_unprocessed_changes(table, downstream_table).rows, "text") == [
        "new",
        "old",
    ]


def test_compaction_preserves_rows_and_latest_tag(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, seed=rows(0, 1, "seed"))
    table.append(rows(1, 2, "appended"), "batch-7")
    table.compact()
    assert values(Table(spark, str(tmp_path), SCHEMA).read(), "text") == [
        "appended",
        "seed",
    ]
    assert table.has_tag("batch-7")


def test_collects_metrics_for_empty_dataframe(spark):
    assert measured(spark.range(9).filter("id < 0").distinct(), "count(*)", "max(id)")[
        1:
    ] == (0, None)


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_shared_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(spark, "ledger").startswith("hdfs:///shared/ledger-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "ledger")
