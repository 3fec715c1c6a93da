"""Tests for batch key lookups on a sorted table."""

import pytest

from subledger.sources.schemas import LONG, STRING, build_struct
from subledger.storage import lookups
from subledger.storage.files import get_total_bytes
from subledger.storage.lookups import SortedLayout, prune_by_batch_keys
from subledger.storage.table import Table
from tests.comparing import values

NUM_ROWS = 1_000_000


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> Table:
    table = Table(
        spark,
        str(tmp_path_factory.mktemp("sorted")),
        build_struct(id=LONG, text=STRING),
        layout=SortedLayout("id"),
    )
    table.append(
        spark.range(NUM_ROWS).selectExpr("id", "sha2(STRING(id), 512) AS text")
    )
    return table


@pytest.fixture(autouse=True)
def scaled_down(monkeypatch):
    """Lower the lookup thresholds so a 100 MB table uses multiple filters, as a multi-gigabyte table would."""
    monkeypatch.setattr(lookups, "KEYS_PER_FILTER", 40)
    monkeypatch.setattr(lookups, "BYTES_PER_PROBE", 256 << 10)


def test_multi_filter_lookup_reads_under_ten_percent_of_table(spark, table, bytes_read):
    keys_df = spark.range(0, NUM_ROWS + 50_000, 5_000)
    batch_df = keys_df.union(keys_df).union(spark.sql("SELECT BIGINT(NULL)"))
    assert values(prune_by_batch_keys(table.read(), "id", batch_df), "id") == list(
        range(0, NUM_ROWS, 5_000)
    )
    assert (
        bytes_read(lambda: prune_by_batch_keys(table.read(), "id", batch_df).collect())
        < get_total_bytes(spark, table.path) / 10
    )


def test_pruning_is_skipped_when_key_count_exceeds_probe_or_filter_limit(spark, table):
    df = table.read()
    assert prune_by_batch_keys(df, "id", spark.range(600)) is df
    assert prune_by_batch_keys(df, "id", spark.range(81), max_filters=2) is df
    assert prune_by_batch_keys(df, "id", spark.range(80), max_filters=2).count() == 80


def test_empty_batch_returns_no_rows(spark, table):
    assert prune_by_batch_keys(table.read(), "id", spark.range(0)).isEmpty()
