"""Tests that streaming output matches batch SQL over the full input after incremental loads, restarts and replays."""

import os
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subledger.jobs.ingest import dead_letter_table
from subledger.jobs.ledger_store import ledger_table
from subledger.jobs.maintenance import rebuild_ledger, repair_ledger
from subledger.operators.ledger.billing import BillingLookups
from subledger.plans.catalog import build_equivalent_sql
from subledger.sources.inputs import Inputs
from subledger.streaming import ledger, metrics
from subledger.streaming.repeats import unseen_rows
from subledger.streaming.runner import Progress
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    at,
    make_billing_delivery,
    make_revenue_event,
    invoice,
    ledger_row,
    make_store_delivery,
    write_table,
    write_tables,
)
from tests.comparing import assert_same_table, connect_duckdb, values

FEEDS = ("store_feed", "billing_feed")


class LandingZone:
    """Test input tables, some of which are written incrementally between runs of a streaming query."""

    def __init__(
        self, spark, base_dir: Path, tables: dict[str, list[dict]], *streamed: str
    ):
        self.folder = base_dir
        self.tables = tables
        self.streamed = streamed
        locations = {table: str(base_dir / table) for table in streamed}
        self.inputs = Inputs(spark, write_tables(base_dir / "whole", tables), locations)
        self.progress = Progress(str(base_dir / "progress"))
        self.out = str(base_dir / "out")
        self.cuts = dict.fromkeys(FEEDS, (-30, -5))

    def pieces(self, table: str) -> list[list[dict]]:
        """Split a table into batches: deliveries by receipt time, other rows out of order and with duplicates."""
        rows = self.tables.get(table, [])
        if table in FEEDS:
            intervals = pairwise([-999, *self.cuts[table], 999])
            return [
                [row for row in rows if at(start) <= row["received_at"] < at(end)]
                for start, end in intervals
            ]
        return [rows[0::3], rows[1::3], rows[2::3] + rows[0::6]]

    def run(self, start_query) -> StreamingQuery:
        """Restart the query per batch, deleting the second batch's commit to simulate a crash and force a replay."""
        for batch_index in range(3):
            for table in self.streamed:
                write_table(
                    self.folder / table / f"{batch_index}.parquet",
                    table,
                    self.pieces(table)[batch_index],
                )
            query = start_query(self.progress)
            query.awaitTermination()
            if batch_index == 1:
                for commit_file in Path(self.progress.checkpoint, "commits").glob(
                    "*1*"
                ):
                    commit_file.unlink()
        return query

    def assert_result(self, query_name: str, result_df) -> None:
        expected = connect_duckdb(self.inputs.folder).sql(
            build_equivalent_sql(query_name)
        )
        assert_same_table(result_df.select(*expected.columns), expected)


@pytest.fixture
def landing(spark, tmp_path, tiny_slices):
    return partial(LandingZone, spark, tmp_path, generate_edge_case_tables(seed=3))


@pytest.mark.parametrize(
    ("name", "start", "open_table", "streamed"),
    [
        (
            "stream_hourly_revenue",
            metrics.stream_hourly_revenue,
            metrics.hourly_revenue_table,
            ["revenue_events"],
        ),
        (
            "stream_trial_status",
            metrics.stream_trial_status,
            metrics.trial_status_table,
            ["revenue_events"],
        ),
        (
            "stream_delivery_dedupe",
            ledger.stream_first_deliveries,
            ledger.first_delivery_table,
            FEEDS,
        ),
        (
            "stream_install_funnel",
            metrics.stream_install_funnel,
            metrics.install_funnel_table,
            ["app_events", "revenue_events"],
        ),
    ],
)
def test_streaming_tables_match_batch_sql(
    spark, landing, name, start, open_table, streamed
):
    zone = landing(*streamed)
    table = open_table(spark, zone.out)
    zone.run(partial(start, zone.inputs, table))
    zone.assert_result(name, table.read())


def test_deduplicates_pages_without_shuffling_new_pages(spark, tmp_path):
    def deduplicate_batch(batch_id: int, *report_ids: int | None):
        pages_df = spark.createDataFrame(
            [(report_id, "{}") for report_id in report_ids],
            "report_id long, body string",
        )
        return unseen_rows(str(tmp_path), "report_id", pages_df, batch_id)

    def collect_ids(pages_df) -> list[int | None]:
        return [row.report_id for row in pages_df.orderBy("report_id").collect()]

    assert collect_ids(deduplicate_batch(0, 1, 2, 2)) == [1, 2]
    assert collect_ids(deduplicate_batch(1)) == []
    for _attempt in range(2):
        assert collect_ids(deduplicate_batch(2, None, None, 1, 1, 3, 4, 4)) == [
            None,
            None,
            3,
            4,
        ]
    new_pages_df = deduplicate_batch(3, 5, 6)
    assert (
        "Exchange" not in new_pages_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_ids(new_pages_df) == [5, 6]


def test_subscription_state_matches_batch_sql(spark, landing):
    zone = landing("store_feed")
    table = ledger.subscription_state_table(spark, zone.out)
    zone.run(partial(ledger.stream_subscription_state, zone.inputs, table))
    state_df = table.read().selectExpr(
        "*", "payments AS lifetime_payments", "round(spend, 2) AS lifetime_spend"
    )
    zone.assert_result("stream_subscription_state", state_df)


def test_activity_feed_matches_batch_sql(spark, landing):
    zone = landing("stored_ledger")
    table = ledger.activity_feed_table(spark, zone.out)
    zone.run(
        lambda config: ledger.stream_activity_feed(
            zone.inputs.stream("stored_ledger"), table, config
        )
    )
    zone.assert_result("stream_activity_feed", table.read())


def test_ledger_matches_batch_sql(spark, landing):
    zone = landing(*FEEDS)
    table = ledger_table(spark, zone.out, zone.inputs.read("stored_ledger"))
    zone.cuts["billing_feed"] = (-45, -20)
    zone.run(partial(ledger.stream_ledger, zone.inputs, table))
    ledger.flush_pending(zone.inputs, table)
    zone.assert_result(
        "stream_ledger",
        table.read().filter("origin != 'stored'").withColumnRenamed("origin", "feed"),
    )
    dead_letter_keys = values(dead_letter_table(table).read(), "feed", "ingest_id")
    assert len(dead_letter_keys) == len(set(dead_letter_keys)) > 0


def test_rejects_checkpoint_reuse_with_different_table(spark, tmp_path):
    zone = LandingZone(spark, tmp_path, {}, "revenue_events")

    def write_input_and_run(name: str) -> None:
        write_table(
            tmp_path / "revenue_events" / f"{name}.parquet",
            "revenue_events",
            [make_revenue_event("renewal", -1, 5)],
        )
        table = metrics.hourly_revenue_table(spark, f"{zone.out}-{name}")
        metrics.stream_hourly_revenue(
            zone.inputs, table, zone.progress
        ).awaitTermination()

    write_input_and_run("first")
    with pytest.raises(StreamingQueryException, match="does not belong"):
        write_input_and_run("second")


def test_deduplication_keys_expire_after_ttl(spark, tmp_path):
    days = (-31, -30.5, -29.5, -3)
    retries = [make_store_delivery("renewal", day, purchasedAt=1) for day in days]
    billing_rows = [make_billing_delivery("invoice.paid", invoice("in_1", 100), -3)]
    zone = LandingZone(
        spark,
        tmp_path,
        {"store_feed": retries[::-1], "billing_feed": billing_rows},
        *FEEDS,
    )
    table = ledger.first_delivery_table(spark, zone.out)
    last_query = zone.run(
        partial(
            ledger.stream_first_deliveries,
            zone.inputs,
            table,
            remember=timedelta(days=2),
        )
    )
    assert values(table.read().filter("feed = 'store'"), "received_at") == [
        at(-31),
        at(-3),
    ]
    assert last_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4

    late_rows = [
        make_store_delivery("renewal", -200),
        make_store_delivery("renewal", -201, originalTransactionId=""),
    ]
    write_table(tmp_path / "store_feed" / "late.parquet", "store_feed", late_rows)
    ledger.stream_first_deliveries(
        zone.inputs, table, zone.progress, timedelta(days=2)
    ).awaitTermination()
    assert values(table.read().filter("feed = 'store'"), "received_at") == [
        at(-201),
        at(-200),
        at(-31),
        at(-3),
    ]


def test_ttl_bounds_state_size_and_output_is_independent_of_batch_boundaries(
    spark, tmp_path
):
    def make_daily_feeds(day: int) -> dict[str, list[dict]]:
        store_rows = [
            make_store_delivery("renewal", day + 0.1, purchasedAt=purchase_index + 100)
            for purchase_index in (day, day - 1)
        ]
        store_rows += [make_store_delivery("renewal", day + 0.2, purchasedAt=1)] * (
            day in (0, 7)
        )
        billing_row = make_billing_delivery(
            "invoice.paid", invoice(f"in_{day}", 100), day
        )
        return {"store_feed": store_rows, "billing_feed": [billing_row]}

    zone = LandingZone(spark, tmp_path, {}, *FEEDS)
    outputs = []
    for day in range(8):
        for feed, rows in make_daily_feeds(day).items():
            write_table(tmp_path / feed / f"{day}.parquet", feed, rows)
            os.utime(tmp_path / feed / f"{day}.parquet", (day + 1, day + 1))
    for files_per_batch in (None, 1):
        table = ledger.first_delivery_table(spark, f"{zone.out}-{files_per_batch}")
        inputs = replace(zone.inputs, files_per_batch=files_per_batch)
        config = Progress(f"{table.path}-at", None, 2)
        query = ledger.stream_first_deliveries(
            inputs, table, config, remember=timedelta(days=1)
        )
        query.awaitTermination()
        outputs.append(values(table.read(), "feed", "ingest_id"))

    # Nine purchases and eight invoices are emitted once. The purchase retried a week later (past the TTL) is emitted twice.
    assert outputs[0] == outputs[1] and len(outputs[0]) == 9 + 8 + 2
    state_sizes = [
        progress["stateOperators"][0]["numRowsTotal"]
        for progress in query.recentProgress
    ]
    assert state_sizes[0] < state_sizes[5] == state_sizes[6]


def test_deliveries_are_buffered_for_lagging_feed_until_max_wait(spark, tmp_path):
    zone = LandingZone(spark, tmp_path, {}, *FEEDS)
    billing_row = make_billing_delivery(
        "invoice.paid", invoice("in_1", 1000, subscription="s1"), -8
    )
    write_table(tmp_path / "billing_feed" / "0.parquet", "billing_feed", [billing_row])
    for batch_index, days in enumerate([[-9, -7], [-4, -1]]):
        store_rows = [make_store_delivery("renewal", day, 1) for day in days]
        write_table(
            tmp_path / "store_feed" / f"{batch_index}.parquet", "store_feed", store_rows
        )
        os.utime(
            tmp_path / "store_feed" / f"{batch_index}.parquet",
            (batch_index + 1, batch_index + 1),
        )
    table = ledger_table(spark, zone.out)
    inputs = replace(zone.inputs, files_per_batch=1)
    query = ledger.stream_ledger(
        inputs, table, zone.progress, max_wait=timedelta(days=3)
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    assert values(table.read(), "lifetime_spend", by="received_at") == [1, 11, 12, 13]
    assert values(ledger.pending_table(table).read(), "received_at") == [at(-1)]


def test_activity_feed_reflects_rebuilds_and_repairs_and_ignores_uncommitted_writes(
    spark, given, tmp_path
):
    stored_rows = [
        ledger_row("renewal", -9, 1),
        ledger_row("renewal", -8, 2, store="WEBPAY", backfilled=True),
    ]
    inputs = given(
        stored_ledger=stored_rows, store_feed=[make_store_delivery("renewal", -7, 3)]
    )
    table = ledger_table(spark, f"{tmp_path}/ledger", inputs.read("stored_ledger"))
    feed_table = ledger.activity_feed_table(spark, f"{tmp_path}/feed")

    def refresh_feed_prices() -> list[float]:
        ledger.follow_ledger_activity(
            table, feed_table, Progress(f"{tmp_path}/progress")
        ).awaitTermination()
        return values(feed_table.read(), "price", by="position")

    Path(
        table.append(table.read().withColumn("ingest_id", F.lit(0))).path, "_SUCCESS"
    ).unlink()
    assert refresh_feed_prices() == [2, 1]
    rebuild_ledger(
        inputs.read("store_feed"),
        inputs.read("billing_feed"),
        BillingLookups.read(inputs),
        table,
    )
    assert refresh_feed_prices() == [3, 2, 1]
    repair_ledger(inputs.read("label_rules"), table)
    assert refresh_feed_prices() == [3, 1]
