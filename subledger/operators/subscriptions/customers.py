"""Identity resolution for customers who have multiple user ids after restores and reinstalls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.lifecycle import (
    HAS_SUBSCRIPTION,
    PLACEHOLDER_SUBSCRIPTION,
    PLACEHOLDER_USER,
    SUBSCRIPTION_KEY,
)
from subledger.operators.components import connected_components
from subledger.operators.dedupe import deduplicate_events
from subledger.operators.windows import SplitWindow, min_of, sum_of
from subledger.sources.events import scan_lifecycle_events
from subledger.storage.scratch import checkpoint_rows


def resolve_customer_identities(revenue_events: DataFrame) -> DataFrame:
    """Map each user to a customer, defined as a connected component of users linked by shared subscriptions.

    The customer id is the component's smallest user id. Placeholder user and subscription ids create no links.
    """
    events = scan_lifecycle_events(revenue_events).filter(
        f"app_user_id NOT IN ('', '{PLACEHOLDER_USER}')"
    )
    user_subs = checkpoint_rows(
        deduplicate_events(events, "app_user_id", "original_transaction_id")
        .groupBy("app_user_id", *SUBSCRIPTION_KEY)
        .agg(F.sum("net").alias("net"))
    )
    valid_subs = user_subs.filter(
        f"{HAS_SUBSCRIPTION} AND original_transaction_id != '{PLACEHOLDER_SUBSCRIPTION}'"
    )
    # An edge from each user to the subscription's smallest user id connects them all without generating every pair.
    edges = SplitWindow.fit(valid_subs, SUBSCRIPTION_KEY, ["app_user_id"]).apply(
        valid_subs, whole={"first": min_of("app_user_id")}
    )
    roots = connected_components(
        edges.select("app_user_id", "first")
    ).withColumnRenamed("node", "app_user_id")
    users = (
        user_subs.unionByName(roots, allowMissingColumns=True)
        .groupBy("app_user_id")
        .agg(
            F.expr("coalesce(min(root), app_user_id) AS customer_id"),
            F.sum("net").alias("net"),
        )
    )
    return (
        SplitWindow.fit(
            roots.withColumnRenamed("root", "customer_id"),
            ["customer_id"],
            ["app_user_id"],
        )
        .apply(
            users,
            whole={"customer_users": sum_of(F.lit(1)), "customer_net": sum_of("net")},
        )
        .drop("net")
    )
