"""Tests that ledger pagination and lookups prune partitions and return the same rows as a full scan."""

from operator import itemgetter
from pathlib import Path

import pytest

from subledger.jobs.ingest import ingest_store_feed
from subledger.jobs.ledger_index import read_subscription_rows
from subledger.jobs.ledger_store import read_ledger_page, ledger_table
from subledger.jobs.maintenance import compact_ledger
from subledger.operators.ledger.activity import Cursor
from subledger.operators.ledger.schema import LEDGER_SCHEMA, tag_stored_transactions
from subledger.storage.table import Table
from tests.builders import at, ledger_row, corrupt_files, make_store_delivery
from tests.comparing import values

# Three rows per day for twelve days. Each subscription spans three days.
ROWS = [
    ledger_row("renewal", -day, 1, original_transaction_id=f"s{day // 3}")
    for day in range(12)
    for _ in range(3)
]


@pytest.fixture
def rows_of(given):
    return lambda rows: tag_stored_transactions(
        given(stored_ledger=rows).read("stored_ledger")
    )


@pytest.fixture
def compacted(spark, tmp_path, rows_of):
    ledger = ledger_table(spark, str(tmp_path), rows_of(ROWS[0::2]))
    ledger.append(rows_of(ROWS[1::2]))
    assert compact_ledger(ledger).days == 12
    return ledger


def list_partition_files(ledger, *days_ago: int) -> list[Path]:
    commit_dir = Path(ledger.commits()[0].path)
    return [
        file
        for day in days_ago
        for file in commit_dir.glob(f"received_by={at(-day).date()}/*.parquet")
    ]


def collect_paginated_ids(
    ledger, page_size: int, cursor: Cursor | None = None, pages: int = 99
) -> list[int]:
    ids = []
    while pages and (
        page := values(
            read_ledger_page(ledger, cursor, page_size),
            "received_at",
            "ingest_id",
            by="position",
        )
    ):
        ids += [ingest_id for _, ingest_id in page]
        cursor, pages = Cursor(*page[-1]), pages - 1
    return ids


def get_ids_newest_first(rows: list[dict]) -> list[int]:
    return [
        row["ingest_id"]
        for row in sorted(
            rows, key=itemgetter("received_at", "ingest_id"), reverse=True
        )
    ]


def test_pagination_covers_seed_and_appended_rows(spark, tmp_path, rows_of):
    late_rows = [ledger_row("refund", day) for day in (-400, -45, 0.4, 60)]
    ledger = ledger_table(spark, str(tmp_path), rows_of(ROWS[0::2]))
    excluded_rows = [
        ledger_row("cancellation", 1),
        ledger_row("renewal", 1, is_sandbox=True),
    ]
    ledger.append(rows_of(ROWS[1::2] + late_rows + excluded_rows))
    assert collect_paginated_ids(ledger, 11) == get_ids_newest_first(ROWS + late_rows)


def test_pagination_covers_backdated_rows_appended_after_compaction(compacted, rows_of):
    late_rows = [ledger_row("refund", day) for day in (-400, -20, -4, -1.2, -0.5)]
    compacted.append(rows_of(late_rows))
    assert collect_paginated_ids(compacted, 7) == get_ids_newest_first(ROWS + late_rows)


def test_pagination_reads_only_required_partitions(compacted):
    corrupt_files(list_partition_files(compacted, 2, 3, 4, 5, 8, 9, 10, 11))
    assert (
        collect_paginated_ids(compacted, 5, pages=1) == get_ids_newest_first(ROWS)[:5]
    )
    cursor = Cursor(ROWS[19]["received_at"], ROWS[19]["ingest_id"])
    assert (
        collect_paginated_ids(compacted, 4, cursor, pages=1)
        == get_ids_newest_first(ROWS)[20:24]
    )


def test_subscription_lookup_and_ingest_skip_unneeded_partitions(compacted, given):
    corrupt_files(list_partition_files(compacted, *range(9)))
    retry = make_store_delivery(
        "renewal",
        40,
        1,
        originalTransactionId="s0",
        purchasedAt=ROWS[0]["purchased_at_ms"],
    )
    inputs = given(
        store_feed=[
            retry,
            make_store_delivery("renewal", 40, 1, originalTransactionId="s3"),
        ]
    )
    assert (
        ingest_store_feed(
            inputs.read("store_feed"), inputs.read("label_rules"), compacted
        ).added
        == 1
    )
    assert values(read_subscription_rows(compacted, "s3"), "lifetime_spend") == [
        None
    ] * 9 + [10]
    assert read_subscription_rows(compacted, "nobody's \\ ${id}").isEmpty()


def test_lookups_stay_correct_after_interrupted_compaction(
    spark, tmp_path, rows_of, stopped_before
):
    ledger = ledger_table(spark, f"{tmp_path}/ledger")
    append_commit = ledger.append(rows_of(ROWS))
    for failure_point, commits_unchanged in [
        ("/ledger", True),
        ("/balance_index", False),
    ]:
        with stopped_before(failure_point):
            compact_ledger(ledger)
        assert (
            ledger.commits() == [append_commit],
            read_subscription_rows(ledger, "s1").count(),
        ) == (commits_unchanged, 9)


def test_unpartitioned_ledger_supports_pagination_and_compaction(
    spark, tmp_path, rows_of
):
    Table(spark, str(tmp_path), LEDGER_SCHEMA).append(rows_of(ROWS[:6]))
    ledger = ledger_table(spark, str(tmp_path))
    assert collect_paginated_ids(ledger, 4) == get_ids_newest_first(ROWS[:6])
    assert compact_ledger(ledger).days == 2
