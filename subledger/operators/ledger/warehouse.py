"""Recover missing store deliveries from the lifecycle events in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Instant
from subledger.functions.lifecycle import HAS_SUBSCRIPTION, SUBSCRIPTION_KEY
from subledger.operators.ledger.store import IS_RECORDED, store_transactions
from subledger.sources.events import scan_events

# In the warehouse, web sales use the billing provider's price ids as product ids.
_IS_WEB_PRODUCT = "product_id RLIKE '^(live:|test:)?price_'"


def build_warehouse_transactions(
    revenue_events: DataFrame,
    rules: DataFrame,
    since: Instant | None,
    until: Instant | None,
) -> DataFrame:
    """Build the ledger rows expected from the store feed for events in [`since`, `until`), including duplicates.

    The event's timestamp and id become `received_at` and `ingest_id`. Subscriptions that ever had a web product are
    excluded because the billing feed covers them.
    """
    web_subscriptions = (
        scan_events(revenue_events)
        .filter(_IS_WEB_PRODUCT)
        .select(*SUBSCRIPTION_KEY)
        .distinct()
    )
    deliveries = (
        scan_events(revenue_events, since=since, until=until)
        .filter(f"{HAS_SUBSCRIPTION} AND purchased_at IS NOT NULL")
        # Filter out web product events early, since the anti join would drop them anyway.
        .filter(f"application_id IS NULL OR NOT ({_IS_WEB_PRODUCT}) <=> true")
        # A dedicated shuffle on each side lets Spark split join partitions skewed by a hot subscription id.
        .join(web_subscriptions.hint("rebalance"), list(SUBSCRIPTION_KEY), "left_anti")
        .selectExpr(
            "event_id AS ingest_id",
            "ts AS received_at",
            "true AS valid",
            "name AS event_type",
            "upper(period_type) AS period_type",
            "unix_millis(purchased_at) AS purchased_at_ms",
            *(
                "product_id",
                "price",
                "proceeds",
                "is_trial_conversion",
                "country_code",
                "app_user_id",
            ),
            "original_transaction_id",
            "price AS price_local",
            *(
                f"STRING(NULL) AS {name}"
                for name in ("bundle_id", "currency", "store", "environment")
            ),
        )
        # Spark can push this filter below the join, unlike the one in `store_transactions`.
        .filter(IS_RECORDED)
    )
    lineage_columns = {
        "origin": F.lit("warehouse"),
        "backfilled": F.lit(True),
        "recovered_from_billing": F.lit(False),
    }
    return store_transactions(deliveries, rules).withColumns(lineage_columns)
