"""Subscription lifecycle event definitions shared by all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBSCRIPTION_KEY = ("application_id", "original_transaction_id")
OVER_SUBSCRIPTION = f"OVER (PARTITION BY {', '.join(SUBSCRIPTION_KEY)})"
HAS_SUBSCRIPTION = "original_transaction_id != ''"

# Placeholders for unknown ids. Unrelated users share these values.
PLACEHOLDER_SUBSCRIPTION = "0"
PLACEHOLDER_USER = "guest"

# Optional skew flag column on events. False means all of the subscription's events are known to fit in one task.
IS_SKEWED = "is_crowded"

# In order of precedence: a trial takes the highest-precedence status across its events.
TRIAL_STATUSES = ("converted", "cancelled", "in_billing_retry", "expired", "pending")

_FILL_DEFAULT_EXPRS = (
    "* EXCEPT (price, proceeds, is_refund, is_trial_conversion, paywall_id)",
    "coalesce(price, 0) AS price",
    "coalesce(proceeds, 0) AS proceeds",
    "is_refund <=> true AS is_refund",
    "is_trial_conversion <=> true AS is_trial_conversion",
    "coalesce(paywall_id, 0) AS paywall_id",
)

_EVENT_FLAG_EXPRS = (
    "name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change') AS is_charge",
    "is_charge AND NOT is_refund AND proceeds > 0 AS is_paid",
    # Most refunds arrive as cancellation events, and some have positive amounts.
    "is_charge OR is_refund AS moves_money",
    "CASE WHEN is_refund THEN -abs(proceeds) WHEN is_charge THEN proceeds ELSE 0 END AS net",
    "name = 'initial_purchase' AS is_start",
    "lower(period_type) <=> 'trial' AS in_trial",
    "is_start AND in_trial AND paywall_id > 0 AS is_paywall_trial",
    "name = 'renewal' AND is_trial_conversion AS is_conversion",
    "name = 'billing_issue' OR cancel_reason <=> 'BILLING_ERROR' AS is_billing_failure",
    "name IN ('cancellation', 'expiration') OR is_billing_failure AS is_loss",
    "cancel_reason <=> 'UNSUBSCRIBE' AS is_unsubscribe",
    # An expiration is the delayed result of a churn signal, not a signal itself.
    "name IN ('cancellation', 'billing_issue') AS is_leave_signal",
    "name = 'expiration' AS is_expiration",
    "name = 'renewal' AND NOT is_refund AND price > 0 AS is_priced_renewal",
    "(product_id ILIKE '%annual%' OR product_id ILIKE '%year%') <=> true AS is_annual",
    "(product_id ILIKE '%week%') <=> true AS is_week_product",
    """CASE
        WHEN is_conversion THEN 0
        WHEN in_trial AND name = 'cancellation' THEN 1
        WHEN in_trial AND name = 'billing_issue' THEN 2
        WHEN in_trial AND name = 'expiration' THEN 3
    END AS trial_outcome""",
)


def with_event_flags(events: DataFrame) -> DataFrame:
    """Fill null flags and amounts in lifecycle events, and add event classification columns.

    The derived flags and `net` are never null. `trial_outcome` is an index into `TRIAL_STATUSES`, or null
    if the event does not determine a trial outcome. Unused flags are pruned from the query plan.
    """
    return events.selectExpr(*_FILL_DEFAULT_EXPRS).selectExpr("*", *_EVENT_FLAG_EXPRS)


def plan_name(is_annual: str) -> Column:
    """Map a boolean column to 'annual' or 'weekly'. All non-annual products count as weekly."""
    return F.expr(
        f"CASE WHEN {is_annual} THEN 'annual' WHEN NOT {is_annual} THEN 'weekly' END"
    )


def trial_status(outcome: Column | str) -> Column:
    """Map a `trial_outcome` to its status name, defaulting to 'pending' when null."""
    return F.get(
        F.lit(list(TRIAL_STATUSES)),
        F.coalesce(outcome, F.lit(TRIAL_STATUSES.index("pending"))),
    )
