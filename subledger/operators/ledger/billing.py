"""Transform live or exported web billing events into ledger rows.

Amounts are the provider's minor units divided by 100 in every currency, without conversion or fees.
A refund uses the key and timestamp of its charge, so the ledger keeps only the first refund per charge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.payloads import evaluate_once
from subledger.functions.text import first_non_empty
from subledger.functions.transactions import WEB_STORE
from subledger.operators.dedupe import prefilter_by_batch_keys
from subledger.operators.labels import with_rule_match
from subledger.operators.ledger.schema import AMOUNT_COLUMNS, TRANSACTION_SCHEMA
from subledger.sources.inputs import Inputs
from subledger.sources.schemas import MONEY_TOTAL
from subledger.storage.lookups import is_sorted, prune_by_batch_keys
from subledger.storage.scratch import measured

_FIRST_LINE_SQL = "get(lines.data, 0)"
_PRICE_ID_SQL = first_non_empty(
    f"{_FIRST_LINE_SQL}.price.id", f"{_FIRST_LINE_SQL}.plan.id"
)
_PRODUCT_SQL = first_non_empty(
    f"{_FIRST_LINE_SQL}.price.product", f"{_FIRST_LINE_SQL}.plan.product"
)

# Metadata keys that identify the app and the user, in priority order.
APP_KEYS = ("origin_app_id", "app_id")
USER_KEYS = ("account_uid", "app_user_id", "handle")

# Number of salt values per invoice, to reduce skew in the charge-to-invoice join.
_INVOICE_SALT_BUCKETS = 1024

_INVOICE_TYPE_SQL = f"""CASE
    WHEN billing_reason IN ('manual', 'subscription_threshold') THEN 'one_time_purchase'
    WHEN NOT billing_reason <=> 'subscription_create' THEN 'renewal'
    WHEN {_FIRST_LINE_SQL}.period IS NOT NULL AND {_FIRST_LINE_SQL}.plan.trial_period_days != 0 THEN 'trial_to_paid'
    WHEN subscription_details.metadata.offer_kind = 'trial' THEN 'trial_to_paid'
    ELSE 'new_subscription'
END"""

# A charge that has an invoice is counted through that invoice.
_IS_SALE = "event_type = 'charge.succeeded' AND status = 'succeeded' AND amount != 0 AND nvl(invoice, '') = ''"

_TRANSACTION_TYPE_SQL = f"""CASE
    WHEN event_type IN ('invoice.paid', 'invoice.payment_succeeded') AND amount_paid > 0 THEN {_INVOICE_TYPE_SQL}
    WHEN is_sale THEN if(metadata.plan != '', 'new_subscription', 'one_time_purchase')
    WHEN event_type = 'charge.refunded' THEN 'refund'
END"""

_PRICE_SQL = """CASE
    WHEN event_type = 'charge.refunded' THEN -abs(0.01 * if(amount_refunded != 0, amount_refunded, nvl(amount, 0)))
    ELSE 0.01 * if(kind = 'invoice', amount_paid, amount)
END"""

# Output column -> (invoice expression, charge expression).
_DETAIL_EXPRESSIONS = {
    "country_code": (
        "upper(nvl(account_country, ''))",
        "upper(nvl(billing_details.address.country, ''))",
    ),
    "original_transaction_id": (
        first_non_empty("subscription", "customer", "dedupe_key", default=""),
        first_non_empty("customer", "dedupe_key", default=""),
    ),
    "price_id": (_PRICE_ID_SQL, "NULL"),
    "product": (_PRODUCT_SQL, "NULL"),
    "period": (f"{_FIRST_LINE_SQL}.period", "NULL"),
    "description": ("NULL", "description"),
    "invoice": ("NULL", first_non_empty("invoice")),
}


@dataclass(frozen=True)
class BillingLookups:
    """Lookup tables for attributing a billing event to its subscription, product and app.

    `user_keys` lists the metadata keys that identify the user, in priority order.
    """

    invoices: DataFrame
    products: DataFrame
    apps: DataFrame
    rules: DataFrame
    user_keys: Sequence[str] = USER_KEYS

    @classmethod
    def read(cls, inputs: Inputs, user_keys: Sequence[str] = USER_KEYS) -> Self:
        """Read the four lookup tables from a run's inputs."""
        return cls(
            *map(
                inputs.read,
                ("billing_invoices", "billing_products", "apps", "label_rules"),
            ),
            user_keys,
        )


def classify_billing_events(
    events: DataFrame, user_keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Derive each billing event's `transaction_type` and price, and flatten invoices and charges to a common schema.

    The type is null for non-monetary events and for events whose amount is reported by another event.
    """
    flattened = events.selectExpr(
        "*",
        "substring_index(event_type, '.', 1) AS kind",
        f"{_IS_SALE} AS is_sale",
        "if(kind = 'invoice', coalesce(subscription_details.metadata, metadata), metadata) AS stated",
    ).selectExpr(
        "'billing' AS origin",
        "ingest_id",
        "received_at",
        "valid",
        "event_type",
        "kind",
        "dedupe_key",
        "purchased_at_ms",
        "is_sandbox",
        "customer",
        f"{_TRANSACTION_TYPE_SQL} AS transaction_type",
        f"{_PRICE_SQL} AS price",
        "if(currency != '', upper(currency), 'USD') AS currency",
        "if(is_sale AND metadata.plan != '', 'charge:' || metadata.plan, NULL) AS plan_product_id",
        *(
            f"if(kind = 'invoice', {invoice_sql}, {charge_sql}) AS {name}"
            for name, (invoice_sql, charge_sql) in _DETAIL_EXPRESSIONS.items()
        ),
        f"{_coalesce_metadata_values('stated', APP_KEYS)} AS stated_app",
        f"{_coalesce_metadata_values('stated', user_keys)} AS stated_user",
    )
    return flattened.withColumn(
        "transaction_type", F.expr(evaluate_once("transaction_type"))
    )


def select_monetary_events(
    events: DataFrame, user_keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Classify billing events and keep only payments and refunds."""
    return classify_billing_events(events, user_keys).filter(
        "transaction_type IS NOT NULL"
    )


def join_invoices(
    classified_events: DataFrame,
    invoices: DataFrame,
    user_keys: Sequence[str] = USER_KEYS,
) -> DataFrame:
    """Assign each charge to its invoice's subscription, and add the invoice details as `invoice_*` columns.

    The join is salted to avoid skew: each invoice is replicated once per distinct salt among its charges, which spreads
    a hot key across tasks. Rows without an invoice are salted too.

    Invoices from an `invoice_table` are never shuffled, and a small batch reads only the matching buckets and pages.
    """
    salted = classified_events.withColumn(
        "salt", F.pmod(F.xxhash64("ingest_id"), F.lit(_INVOICE_SALT_BUCKETS))
    )
    salted, charge_count = measured(salted, "count(invoice)")
    batch_keys = salted.filter("invoice IS NOT NULL").selectExpr(
        "invoice AS invoice_id", "salt AS invoice_salt"
    )
    invoice_details = invoices.selectExpr(
        "id AS invoice_id",
        "subscription AS invoice_subscription",
        f"{_PRICE_ID_SQL} AS invoice_price_id",
        f"{_PRODUCT_SQL} AS invoice_product",
        "subscription_details.metadata IS NOT NULL AS invoice_has_metadata",
        f"{_coalesce_metadata_values('subscription_details.metadata', APP_KEYS)} AS invoice_stated_app",
        f"{_coalesce_metadata_values('subscription_details.metadata', user_keys)} AS invoice_stated_user",
    )
    if is_sorted(invoices, "id"):
        # The table is hash-bucketed, so each additional key range filter would rescan every bucket.
        invoice_details = prune_by_batch_keys(
            invoice_details, "invoice_id", batch_keys, max_filters=1
        )
    salted_invoices = batch_keys.distinct().join(
        prefilter_by_batch_keys(
            invoice_details, batch_keys, ["invoice_id"], charge_count
        ),
        "invoice_id",
    )
    subscription_sql = first_non_empty(
        "invoice_subscription", "original_transaction_id", default=""
    )
    return (
        salted.join(
            salted_invoices,
            F.expr("invoice = invoice_id AND salt = invoice_salt"),
            "left",
        )
        .withColumn("original_transaction_id", F.expr(subscription_sql))
        .drop("salt", "invoice_salt")
    )


def with_billing_attribution(
    classified_events: DataFrame, lookups: BillingLookups
) -> DataFrame:
    """Resolve each event's subscription, user, product and app. A failed lookup never drops a row.

    The app is resolved from the metadata app id, falling back to a keyword rule on the product name, then to that name.
    """
    products = lookups.products.selectExpr("id AS product", "name AS product_name")
    apps = lookups.apps.selectExpr(
        "STRING(application_id) AS stated_app", "app_name AS stated_app_name"
    )
    invoice_overrides = {
        name: f"coalesce(invoice_{name}, {name})" for name in ("price_id", "product")
    } | {
        name: f"if(invoice_has_metadata, invoice_{name}, {name})"
        for name in ("stated_app", "stated_user")
    }
    enriched = (
        join_invoices(classified_events, lookups.invoices, lookups.user_keys)
        .withColumns({name: F.expr(expr) for name, expr in invoice_overrides.items()})
        .join(products, "product", "left")
        .join(apps, "stated_app", "left")
        .withColumn(
            "name", F.expr("nvl(if(product IS NULL, description, product_name), '')")
        )
    )
    return with_rule_match(
        enriched, F.lower("name"), lookups.rules, "billing"
    ).selectExpr(
        "*",
        f"{first_non_empty('stated_user', 'customer', default='')} AS app_user_id",
        f"{first_non_empty('price_id', 'name', default='')} AS product_id",
        f"{first_non_empty('stated_app_name', 'rule_result', 'name', default='Web')} AS app_name",
    )


def build_billing_transactions(
    monetary_events: DataFrame, lookups: BillingLookups
) -> DataFrame:
    """Convert the output of `select_monetary_events` into attributed ledger rows."""
    derived_columns = {
        "product_id": "coalesce(plan_product_id, product_id)",
        **dict.fromkeys(AMOUNT_COLUMNS, f"CAST(price AS {MONEY_TOTAL.simpleString()})"),
        "store": f"'{WEB_STORE}'",
        "environment": "if(is_sandbox, 'SANDBOX', 'PRODUCTION')",
        "is_trial_conversion": "transaction_type = 'trial_to_paid'",
        "backfilled": "CAST(NULL AS BOOLEAN)",
    }
    return with_billing_attribution(monetary_events, lookups).selectExpr(
        *(
            f"{derived_columns.get(name, name)} AS {name}"
            for name in TRANSACTION_SCHEMA.names
        )
    )


def _coalesce_metadata_values(metadata_column: str, keys: Sequence[str]) -> str:
    return first_non_empty(*(f"{metadata_column}.`{key}`" for key in keys))
