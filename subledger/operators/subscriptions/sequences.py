"""Reports based on the sequence of events within a subscription."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.dates import MICROS_PER_HOUR
from subledger.functions.lifecycle import SUBSCRIPTION_KEY, plan_name
from subledger.functions.numbers import count_where
from subledger.operators.dedupe import deduplicate_events
from subledger.operators.subscriptions.facts import select_subscription_events
from subledger.operators.windows import SplitWindow, max_of, sum_of
from subledger.storage.scratch import checkpoint_rows


def find_billing_issue_episodes(revenue_events: DataFrame) -> DataFrame:
    """Group billing issues with no payment between them into episodes, each with its recovery payment, if any."""
    events = select_subscription_events(
        revenue_events, once=False, where="is_paid OR name = 'billing_issue'"
    )
    event_window = SplitWindow.fit(events, SUBSCRIPTION_KEY, ["ts", "event_id"])
    # An episode's issues and its recovery payment share the same count of prior payments, so group on that count.
    prior_payment_count = sum_of(F.col("is_paid").cast("int"))
    episodes = (
        event_window.apply(
            deduplicate_events(events, *SUBSCRIPTION_KEY),
            earlier={"run": prior_payment_count},
        )
        .groupBy(*SUBSCRIPTION_KEY, "run")
        .agg(
            F.min("ts").alias("opened_at"),
            count_where("NOT is_paid").alias("issues"),
            F.expr("max(ts) FILTER (WHERE is_paid) AS recovered_at"),
            F.expr("max(proceeds) FILTER (WHERE is_paid) AS recovered_proceeds"),
        )
        .filter("issues > 0")
    )
    episode_window = SplitWindow(SUBSCRIPTION_KEY, ["run"])
    if event_window.is_split:
        episodes = checkpoint_rows(episodes)
        episode_window = SplitWindow.fit(episodes, SUBSCRIPTION_KEY, ["run"])
    return episode_window.apply(
        episodes, earlier={"earlier_episodes": sum_of(F.lit(1))}
    ).selectExpr(
        *SUBSCRIPTION_KEY,
        "earlier_episodes + 1 AS episode",
        "opened_at",
        "issues",
        "recovered_at",
        "recovered_proceeds",
        f"(unix_micros(recovered_at) - unix_micros(opened_at)) / {MICROS_PER_HOUR} AS hours_to_recover",
    )


def plan_switches(revenue_events: DataFrame) -> DataFrame:
    """Count product switches between consecutive payments and sum the resulting change in proceeds."""
    payment_columns = (
        "purchased_at",
        "event_id",
        "product_id",
        "is_annual",
        "proceeds",
    )
    is_valid_payment = "is_paid AND purchased_at IS NOT NULL AND product_id != ''"
    payments = select_subscription_events(
        revenue_events, once=False, where=is_valid_payment
    )
    previous_payment = max_of(F.struct(*payment_columns))
    return (
        SplitWindow.fit(payments, SUBSCRIPTION_KEY, ["purchased_at", "event_id"])
        .apply(
            deduplicate_events(payments, *SUBSCRIPTION_KEY, "product_id"),
            earlier={"previous": previous_payment},
        )
        .filter("previous.product_id != product_id")
        .groupBy(
            "application_id",
            F.col("previous.product_id").alias("from_product"),
            F.col("product_id").alias("to_product"),
            plan_name("previous.is_annual").alias("from_plan"),
            plan_name("is_annual").alias("to_plan"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("original_transaction_id").alias("subscriptions"),
            F.expr("sum(proceeds - previous.proceeds) AS proceeds_change"),
        )
    )
