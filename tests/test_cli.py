"""End-to-end CLI tests, from argument parsing to output tables."""

import json

import pytest

from subledger.cli.main import main
from subledger.streaming.ledger import activity_feed_table
from tests.builders import (
    app,
    charge,
    make_revenue_event,
    ledger_row,
    rule,
    spend_page,
    make_store_delivery,
)
from tests.comparing import values


@pytest.fixture
def run(given, capsys):
    inputs = given(
        stored_ledger=[ledger_row("new_subscription", -9, 1)],
        store_feed=[make_store_delivery("renewal", -2.000001, 2)],
        billing_charges=[charge("ch_1", 300)],
        revenue_events=[make_revenue_event("initial_purchase", -9, 5)],
        spend_reports=[spend_page(0, ("Notes", "2024-06-22", "", "10"))],
        label_rules=[rule("spend", "notes", 1)],
        apps=[app(1)],
    )

    def run_command(command_line: str):
        assert (
            main(
                [
                    *command_line.split(),
                    "--data",
                    inputs.folder,
                    "--as-of",
                    "2024-07-01T12:00Z",
                ]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_query_writes_selected_app_and_geo(spark, run, tmp_path):
    run(f"query roas_cohorts --app 1 --geo all --out {tmp_path}/out")
    assert values(
        spark.read.parquet(f"{tmp_path}/out"), "age_days", "spend", "proceeds"
    ) == [(9, 10, 5)]


def test_ledger_ingest_backfill_pagination_and_streaming(spark, run, tmp_path):
    ledger_option = f"--ledger {tmp_path}/ledger"
    stream_command = f"stream-activity {ledger_option} --table {tmp_path}/feed --checkpoint {tmp_path}/progress"
    run(stream_command)
    assert run(f"ingest store {ledger_option}") == {
        "deliveries": 1,
        "unreadable": 0,
        "added": 1,
    }
    assert (
        run(f"backfill {ledger_option} --since 2024-06-01")["standalone_charges"] == 1
    )

    page = run(f"activity {ledger_option}")
    assert [row["price"] for row in page] == [3, 2, 1]
    next_page = run(
        f"activity {ledger_option} --after {page[1]['received_at']} {page[1]['ingest_id']}"
    )
    assert [row["price"] for row in next_page] == [1]

    run(stream_command)
    assert values(
        activity_feed_table(spark, f"{tmp_path}/feed").read(), "price", by="position"
    ) == [3, 2, 1]


def test_sync_cohorts_prints_report(run, tmp_path):
    report = run(
        f"sync-cohorts --spend {tmp_path}/spend --table {tmp_path}/snapshots --apps retention="
    )
    assert report["spend"]["rows_written"] == 1
    assert report["published"] == {"churn": 3, "refund": 3, "roas": 3, "proas": 3}


@pytest.mark.parametrize(
    "line",
    [
        "backfill --ledger x --since soon",
        "query trial_cohorts --geo US",
        "list --zone Nowhere/Land",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2


def test_ledger_replay_compaction_and_lookup(spark, run, tmp_path):
    ledger_option = f"--ledger {tmp_path}/ledger"
    run(f"backfill {ledger_option} --since 2024-06-01")
    assert run(f"replay {ledger_option}") == {
        "subscriptions": 1,
        "replayed": 1,
        "corrected": 0,
    }
    assert run(f"replay {ledger_option} --deliveries") == {
        "subscriptions": 1,
        "replayed": 1,
        "corrected": 0,
    }
    assert run(f"compact {ledger_option}") == {
        "version": 2,
        "merged_commits": 1,
        "days": 2,
    }
    run(f"subscription s1 {ledger_option} --out {tmp_path}/rows")
    assert values(spark.read.parquet(f"{tmp_path}/rows"), "price") == [1]
    run(f"query activity_feed {ledger_option} --out {tmp_path}/page")
    assert values(spark.read.parquet(f"{tmp_path}/page"), "position", "price") == [
        (1, 3),
        (2, 1),
    ]


def test_spend_cohort_and_purchase_table_commands(spark, run, tmp_path):
    assert (
        run(f"remap-spend --spend {tmp_path}/spend --out {tmp_path}/moved")[
            "rows_written"
        ]
        == 1
    )
    run(
        f"merge-cohorts --spend {tmp_path}/spend --state {tmp_path}/state --out {tmp_path}/changes"
    )
    roas = spark.read.parquet(f"{tmp_path}/changes").filter("report = 'roas'")
    assert values(roas, "slice", "change", "new_usd") == [
        ("US", "added", 5),
        ("all", "added", 5),
    ]

    assert run(f"merge-purchases --table {tmp_path}/purchases") == {"added": 0}
    assert (
        run(f"user nobody --table {tmp_path}/purchases --out {tmp_path}/history")[
            "total"
        ]
        == 0
    )
