"""Transform parsed app-store deliveries into ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.payloads import evaluate_once
from subledger.functions.text import first_non_empty
from subledger.functions.transactions import WEB_STORE
from subledger.operators.labels import with_rule_match
from subledger.operators.ledger.schema import TRANSACTION_SCHEMA

# Web sales arrive in both feeds. They are recorded only from the billing feed to avoid double counting.
_IS_WEB_SALE = f"upper(store) <=> '{WEB_STORE}'"

_TRANSACTION_TYPE_SQL = f"""CASE
    WHEN {_IS_WEB_SALE} THEN NULL
    WHEN price < 0 THEN 'refund'
    WHEN event_type = 'initial_purchase' AND NOT period_type <=> 'TRIAL' THEN 'new_subscription'
    WHEN event_type = 'renewal' AND (is_trial_conversion OR period_type IN ('TRIAL', 'INTRO'))
        THEN 'trial_to_paid'
    WHEN event_type = 'non_renewing_purchase' THEN 'one_time_purchase'
    WHEN event_type IN ('renewal', 'billing_issue', 'cancellation', 'expiration') THEN event_type
END"""

# Whether a parsed delivery produces a ledger row.
IS_RECORDED = f"({_TRANSACTION_TYPE_SQL}) IS NOT NULL"

_TEXT_DEFAULTS = {
    "bundle_id": "",
    "product_id": "",
    "currency": "USD",
    "store": "UNKNOWN",
    "environment": "PRODUCTION",
    "country_code": "",
    "app_user_id": "",
    "original_transaction_id": "",
}


def classify_store_events(events: DataFrame) -> DataFrame:
    """Derive each parsed delivery's `transaction_type` and fill missing values with defaults.

    The type is null for events excluded from the ledger: free trial starts, unknown events, malformed
    payloads, and web sales. Web sales also have `other_feed` set.
    """
    return events.selectExpr(
        "'store' AS origin",
        "ingest_id",
        "received_at",
        "valid",
        f"{_IS_WEB_SALE} AS other_feed",
        "event_type",
        f"{evaluate_once(_TRANSACTION_TYPE_SQL)} AS transaction_type",
        "purchased_at_ms",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("price", "proceeds", "price_local")
        ),
        *(
            f"{first_non_empty(name, default=default)} AS {name}"
            for name, default in _TEXT_DEFAULTS.items()
        ),
        "is_trial_conversion <=> true AS is_trial_conversion",
        "environment <=> 'SANDBOX' AS is_sandbox",
        "CAST(NULL AS STRING) AS dedupe_key",
        "CAST(NULL AS BOOLEAN) AS backfilled",
    )


def with_store_app(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `app_name` and the matching `rule_id` based on `bundle_id` and `product_id`.

    If no rule matches, the name is inferred from the ids, so a new app is reported before it has a rule.
    """
    matched = with_rule_match(
        df, F.expr("lower(bundle_id || product_id)"), rules, "store"
    )
    fallback_sql = first_non_empty("product_id", "bundle_id", default="Unknown")
    return matched.selectExpr(
        "* EXCEPT (rule_result)",
        f"coalesce(rule_result, get(split(product_id, '[.]'), 2), {fallback_sql}) AS app_name",
    )


def store_transactions(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert parsed app-store deliveries into ledger rows, without deduplicating retries."""
    transactions = classify_store_events(events).filter("transaction_type IS NOT NULL")
    return with_store_app(transactions, rules).selectExpr(*TRANSACTION_SCHEMA.names)


def summarise_store_app_attribution(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the app name, matching rule and delivery count for each bundle and product in the feed."""
    products = (
        events.filter("valid")
        .selectExpr(
            "coalesce(bundle_id, '') AS bundle_id",
            "coalesce(product_id, '') AS product_id",
        )
        .groupBy("bundle_id", "product_id")
        .agg(F.count("*").alias("deliveries"))
    )
    return with_store_app(products, rules).select(
        "bundle_id", "product_id", "app_name", "rule_id", "deliveries"
    )
