"""SQL predicates and amount expressions for classifying and summing ledger transactions."""

from subledger.functions.text import sql_in

# The store name that both feeds use for the web billing provider's sales.
WEB_STORE = "WEBPAY"

# History is tracked per subscription, separately for sandbox and production purchases.
ACCOUNT_KEY = ("original_transaction_id", "is_sandbox")
HAS_ACCOUNT = "original_transaction_id != ''"

SUBSCRIPTION_PAYMENT_TYPES = ("new_subscription", "trial_to_paid", "renewal")
PAYMENT_TYPES = (*SUBSCRIPTION_PAYMENT_TYPES, "one_time_purchase")

IS_SUBSCRIPTION_PAYMENT = sql_in("transaction_type", SUBSCRIPTION_PAYMENT_TYPES)
IS_PAYMENT = sql_in("transaction_type", PAYMENT_TYPES)
IS_REFUND = "transaction_type = 'refund'"
IS_PAYMENT_OR_REFUND = sql_in("transaction_type", (*PAYMENT_TYPES, "refund"))
IS_PRODUCTION_PAYMENT_OR_REFUND = f"NOT is_sandbox AND {IS_PAYMENT_OR_REFUND}"
IS_WEB_ROW = f"store = '{WEB_STORE}'"


def signed_amount(amount: str) -> str:
    """Build a SQL expression for the signed amount: unchanged for payments, always negative for refunds, else 0."""
    return f"CASE WHEN {IS_PAYMENT} THEN {amount} WHEN {IS_REFUND} THEN -abs({amount}) ELSE 0 END"
