"""Derive billing recoveries and lifetime spend from each subscription's ledger history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.transactions import (
    ACCOUNT_KEY,
    HAS_ACCOUNT,
    IS_PAYMENT,
    IS_SUBSCRIPTION_PAYMENT,
    signed_amount,
)
from subledger.operators.ledger.billing import (
    BillingLookups,
    select_monetary_events,
    build_billing_transactions,
)
from subledger.operators.ledger.retries import find_new_transactions
from subledger.operators.ledger.schema import IS_IMPORT
from subledger.operators.ledger.store import store_transactions
from subledger.operators.windows import MergeableAggregate, SplitWindow, max_of, sum_of
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.schemas import (
    BOOLEAN,
    LONG,
    MONEY_TOTAL,
    STRING,
    TIME,
    build_struct,
)
from subledger.storage.scratch import checkpoint_rows

# A billing issue stays open until a subscription payment is received at or after it.
HAS_OPEN_ISSUE = "coalesce(last_issue_at > last_payment_at, last_issue_at IS NOT NULL)"
IS_RECOVERY = (
    f"transaction_type = 'renewal' AND dedupe_key IS NULL AND {HAS_OPEN_ISSUE}"
)

BALANCE_SCHEMA = build_struct(
    original_transaction_id=STRING,
    is_sandbox=BOOLEAN,
    last_payment_at=TIME,
    last_issue_at=TIME,
    payments=LONG,
    spend=MONEY_TOTAL,
)

_HISTORY_ORDER = ("received_at", "is_import", "ingest_id", "origin")


def build_balance_aggregates() -> dict[str, MergeableAggregate]:
    """Return the four mergeable aggregates that define a subscription's balance over any range of its history."""
    return {
        "last_payment_at": max_of(
            F.expr(f"if({IS_SUBSCRIPTION_PAYMENT}, received_at, NULL)")
        ),
        "last_issue_at": max_of(
            F.expr("if(transaction_type = 'billing_issue', received_at, NULL)")
        ),
        "payments": sum_of(F.expr(f"if({IS_PAYMENT}, 1, 0)")),
        "spend": sum_of(F.expr(signed_amount("price"))),
    }


def compute_balances(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each subscription's balance and any `extra_aggs` over all its ledger rows."""
    return (
        ledger.filter(HAS_ACCOUNT)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, agg in build_balance_aggregates().items()
            ),
            *extra_aggs,
        )
    )


def with_prior_balance(
    df: DataFrame, opening_balances: DataFrame | None, row_count: int | None = None
) -> DataFrame:
    """Add the running balance before each row: `opening_balances` plus the rows received earlier."""
    df = df.withColumn("is_import", F.expr(IS_IMPORT))
    aggs = build_balance_aggregates()
    deltas = df.withColumn(
        "step", F.struct(*(agg.value.alias(name) for name, agg in aggs.items()))
    )
    window = SplitWindow.fit(df, ACCOUNT_KEY, _HISTORY_ORDER, row_count)
    if opening_balances is not None:
        # Opening balances have a null `received_at`, so they sort first. A union avoids join skew on hot keys.
        opening_rows = opening_balances.select(
            *ACCOUNT_KEY, F.struct(*aggs).alias("step")
        )
        if window.is_split:
            opening_rows = checkpoint_rows(opening_rows)
        deltas = deltas.unionByName(opening_rows, allowMissingColumns=True)
    running_balances = window.apply(
        deltas,
        earlier={
            name: agg._replace(value=f"step.{name}") for name, agg in aggs.items()
        },
    )
    return running_balances.filter("received_at IS NOT NULL").drop("step", "is_import")


def with_history(
    df: DataFrame,
    opening_balances: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Set `recovered_from_billing`, `lifetime_spend` and `lifetime_payments` on ledger rows.

    A row's history consists of its subscription's earlier rows in `df` and its `opening_balances` (possibly
    several). A store renewal is a recovery if it resolves an open billing issue. Payments get lifetime totals
    that include the current row; backfilled payments get null totals but still count toward later rows.
    """
    has_totals = f"{HAS_ACCOUNT} AND {IS_PAYMENT} AND NOT backfilled <=> true"
    return (
        with_prior_balance(df, opening_balances, row_count)
        .withColumns(
            {
                "recovered_from_billing": F.expr(f"{HAS_ACCOUNT} AND {IS_RECOVERY}"),
                "lifetime_spend": F.expr(
                    f"if({has_totals}, round(spend + price, 2), NULL)"
                ),
                "lifetime_payments": F.expr(f"if({has_totals}, payments + 1, NULL)"),
            }
        )
        .drop(*build_balance_aggregates())
    )


def merge_deliveries(
    ledger: DataFrame,
    store_feed: DataFrame,
    billing_feed: DataFrame,
    lookups: BillingLookups,
) -> DataFrame:
    """Merge new transactions from both feeds into `ledger` and recompute the history columns for every row."""
    new_store_rows = find_new_transactions(
        store_transactions(parse_store_feed(store_feed), lookups.rules), ledger
    )
    new_billing_events = find_new_transactions(
        select_monetary_events(parse_billing_feed(billing_feed), lookups.user_keys),
        ledger,
    )
    new_rows = checkpoint_rows(
        new_store_rows.unionByName(
            build_billing_transactions(new_billing_events, lookups)
        )
    )
    return with_history(ledger.unionByName(new_rows, allowMissingColumns=True))
