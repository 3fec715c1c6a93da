"""Tests for balances in keyed state: segment merging, a single hot key, and many small subscriptions."""

from decimal import Decimal
from functools import reduce
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from subledger.operators.ledger.deliveries import classify_store_deliveries
from subledger.sources.feeds import parse_store_feed
from subledger.sources.inputs import Inputs
from subledger.streaming.balances import NEVER, Stretch, build_segments
from subledger.streaming.ledger import (
    stream_subscription_state,
    subscription_state_table,
)
from subledger.streaming.runner import Progress
from tests.builders import corrupt_files, make_store_delivery, write_table, write_tables
from tests.comparing import assert_matches_sql, values

EVENT_TYPES = ["renewal", "initial_purchase", "billing_issue", "cancellation"]


@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from(EVENT_TYPES)), max_size=12),
    st.integers(0, 12),
)
def test_segment_merge_is_independent_of_split_point_even_with_tied_timestamps(
    deliveries, split_index
):
    deliveries.sort(key=lambda delivery: delivery[0])
    paid_at = NEVER
    issue_at = NEVER
    recoveries = 0
    segments = []
    for ts, event_type in deliveries:
        is_payment = event_type in EVENT_TYPES[:2]
        is_issue = event_type == "billing_issue"
        recoveries += event_type == "renewal" and issue_at > paid_at
        paid_at = ts if is_payment else paid_at
        issue_at = ts if is_issue else issue_at
        times = ts if is_payment else NEVER, ts if is_issue else NEVER
        segments.append(
            Stretch(
                *times,
                event_type == "renewal",
                times[1],
                payments=is_payment,
                spend=Decimal(is_payment),
            )
        )

    left, right, merged = (
        reduce(Stretch.then, part, Stretch())
        for part in (segments[:split_index], segments[split_index:], segments)
    )
    assert left.then(right) == merged
    assert (
        merged.recoveries
        + (merged.opens_with_renewal and merged.issue_before_opening != NEVER)
        == recoveries
    )


def test_hot_placeholder_key_is_preaggregated_and_batches_do_not_read_output_table(
    spark, tmp_path
):
    rng, days_per_second = Random(6), 1 / 86_400
    deliveries = [
        make_store_delivery(
            rng.choice(EVENT_TYPES),
            n // 100 * days_per_second,
            1.5,
            originalTransactionId="0",
            purchasedAt=n % 2500,
        )
        for n in range(3000)
    ]
    inputs = Inputs(spark, locations={"store_feed": f"{tmp_path}/feed"})
    table = subscription_state_table(spark, f"{tmp_path}/states")
    for batch_index, batch_rows in enumerate([deliveries[:1550], deliveries[1550:]]):
        write_table(
            tmp_path / "feed" / f"{batch_index}.parquet", "store_feed", batch_rows[::-1]
        )
        query = stream_subscription_state(
            inputs, table, Progress(f"{tmp_path}/progress")
        )
        query.awaitTermination()
        if batch_index == 0:
            corrupt_files(tmp_path.glob("states/*/*.parquet"))

    latest_commit_df = table.rows_of(table.commits()[-1])
    result_df = latest_commit_df.withColumnsRenamed(
        {"payments": "lifetime_payments", "spend": "lifetime_spend"}
    )
    assert_matches_sql(
        "stream_subscription_state",
        result_df,
        write_tables(tmp_path / "all", {"store_feed": deliveries}),
    )
    assert (
        build_segments(
            classify_store_deliveries(parse_store_feed(inputs.read("store_feed")))
        ).count()
        == 3
    )


def test_subscriptions_share_state_buckets_but_track_and_emit_separate_balances(
    spark, tmp_path
):
    subscription_keys = [(f"s{n // 2}", n % 2 == 1) for n in range(5000)]
    batches = [
        ("billing_issue", subscription_keys),
        ("renewal", subscription_keys[::7]),
        ("renewal", subscription_keys[::5]),
    ]
    inputs = Inputs(spark, locations={"store_feed": f"{tmp_path}/feed"})
    table = subscription_state_table(spark, f"{tmp_path}/states")
    deliveries, state_update_counts = [], []
    for batch_index, (event_type, updated_keys) in enumerate(batches):
        batch_rows = [
            make_store_delivery(
                event_type,
                batch_index + is_sandbox / 2,
                n / 4,
                originalTransactionId=key,
                environment="SANDBOX" if is_sandbox else None,
            )
            for n, (key, is_sandbox) in enumerate(updated_keys)
        ]
        deliveries += batch_rows
        write_table(
            tmp_path / "feed" / f"{batch_index}.parquet", "store_feed", batch_rows
        )
        query = stream_subscription_state(
            inputs, table, Progress(f"{tmp_path}/progress")
        )
        query.awaitTermination()
        state_update_counts += [
            op.numRowsUpdated
            for op in query.lastProgress.stateOperators
            if "Pandas" in op.operatorName
        ]
        assert values(table.rows_of(table.commits()[-1]), *table.key) == sorted(
            updated_keys
        )
        assert state_update_counts[batch_index] <= len(updated_keys)

    result_df = table.read().withColumnsRenamed(
        {"payments": "lifetime_payments", "spend": "lifetime_spend"}
    )
    assert_matches_sql(
        "stream_subscription_state",
        result_df,
        write_tables(tmp_path / "all", {"store_feed": deliveries}),
    )
    assert state_update_counts[0] < 0.9 * len(subscription_keys)
