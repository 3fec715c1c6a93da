"""Ledger queries: the paginated activity feed and daily aggregates."""

from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import DEFAULT_ZONE
from subledger.functions.dates import local_date, utc_date
from subledger.functions.numbers import round_to_cents, count_where, total
from subledger.functions.transactions import (
    HAS_ACCOUNT,
    IS_PAYMENT,
    IS_PRODUCTION_PAYMENT_OR_REFUND,
    IS_REFUND,
    signed_amount,
)
from subledger.operators.windows import SplitWindow, min_of, sum_of

PAGE_SIZE = 60

ACTIVITY_COLUMNS = (
    "ingest_id",
    "received_at",
    "transaction_type",
    "app_name",
    "product_id",
    "price",
    "price_local",
    "currency",
    "store",
    "country_code",
    "app_user_id",
)

_DAILY_COUNTS = {
    "new_subscriptions": "new_subscription",
    "trial_conversions": "trial_to_paid",
    "renewals": "renewal",
    "one_time_purchases": "one_time_purchase",
    "refunds": "refund",
}


class Cursor(NamedTuple):
    """Keyset pagination cursor holding the collected sort key of a page's last row."""

    received_at: datetime
    ingest_id: int

    @property
    def day(self) -> date:
        """The UTC date of `received_at`."""
        return self.received_at.astimezone(UTC).date()


def get_feed_order() -> list[Column]:
    """Return the sort order of the activity feed, newest first."""
    return [F.desc("received_at"), F.desc("ingest_id")]


def get_latest_rows(df: DataFrame, size: int) -> DataFrame:
    """Return the latest `size` rows with their `position`. Each task emits only its local top N."""
    latest = df.orderBy(*get_feed_order()).limit(size)
    return latest.select(
        F.row_number().over(Window.orderBy(*get_feed_order())).alias("position"), "*"
    )


def get_transactions_after(ledger: DataFrame, cursor: Cursor | None) -> DataFrame:
    """Return production payments and refunds after `cursor` in feed order, or all of them if it is None."""
    transactions = ledger.filter(IS_PRODUCTION_PAYMENT_OR_REFUND)
    received_at = F.col("received_at")
    if cursor is None:
        return transactions
    transactions = transactions.filter(received_at <= cursor.received_at)
    return transactions.filter(
        (received_at < cursor.received_at) | (F.col("ingest_id") < cursor.ingest_id)
    )


def build_page(transactions: DataFrame, size: int) -> DataFrame:
    """Build an activity feed page from the latest `size` transactions."""
    return get_latest_rows(transactions.selectExpr(*ACTIVITY_COLUMNS), size)


def get_activity_page(
    ledger: DataFrame, cursor: Cursor | None = None, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the page of production payments and refunds after `cursor`, or the first page if it is None.

    If the 24 hours before the cursor fill the page, older ledger data is not scanned. Otherwise the page's oldest
    timestamp is computed first, so that the wide columns are read only from files that overlap the page's time range.
    """
    transactions = get_transactions_after(ledger, cursor)
    received_at = F.col("received_at")
    if cursor is not None:
        last_day = transactions.filter(
            received_at >= cursor.received_at - timedelta(days=1)
        )
        if last_day.limit(size).count() == size:
            return build_page(last_day, size)
    timestamps = (
        transactions.select(received_at)
        .orderBy(received_at.desc())
        .limit(size)
        .select(F.unix_micros(received_at))
        .collect()
    )
    oldest = timestamps[-1][0] if timestamps else None
    return build_page(
        (
            transactions
            if oldest is None
            else transactions.filter(f"received_at >= timestamp_micros({oldest})")
        ),
        size,
    )


def paginate_activity(ledger: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return every production payment and refund with its page, its position, and the cursor that fetches that page."""
    display_columns = ("received_at", "transaction_type", "app_name", "price")
    transactions = ledger.filter(IS_PRODUCTION_PAYMENT_OR_REFUND).selectExpr(
        "ingest_id",
        *display_columns,
        "-unix_micros(received_at) AS time_reversed",
        "~ingest_id AS id_reversed",
    )
    ranked = SplitWindow.fit(transactions, [], ["time_reversed", "id_reversed"]).apply(
        transactions,
        earlier={
            "newer_rows": sum_of(F.lit(1)),
            "previous": min_of(F.struct("received_at", "ingest_id")),
        },
    )
    return (
        ranked.selectExpr(
            "*",
            f"newer_rows DIV {size} + 1 AS page",
            f"INT(newer_rows % {size} + 1) AS position",
        )
        .withColumn(
            "cursor",
            F.first("previous").over(Window.partitionBy("page").orderBy("position")),
        )
        .selectExpr(
            "ingest_id",
            "page",
            "position",
            "cursor.received_at AS cursor_received_at",
            "cursor.ingest_id AS cursor_ingest_id",
            *display_columns,
        )
    )


def aggregate_daily_revenue(ledger: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Aggregate production sales, refunds and proceeds by local received date, app and store."""
    return (
        ledger.filter(IS_PRODUCTION_PAYMENT_OR_REFUND)
        .groupBy(local_date("received_at", zone).alias("day"), "app_name", "store")
        .agg(
            *(
                count_where(f"transaction_type = '{txn_type}'").alias(name)
                for name, txn_type in _DAILY_COUNTS.items()
            ),
            count_where("recovered_from_billing").alias("recoveries"),
            round_to_cents(total("price", IS_PAYMENT)).alias("gross"),
            round_to_cents(total("abs(price)", IS_REFUND)).alias("refunded"),
            round_to_cents(total(signed_amount("proceeds"))).alias("net_proceeds"),
        )
    )


def build_ledger_manifest(ledger: DataFrame) -> DataFrame:
    """Compute row counts, amounts and retry key counts per UTC received date, to reconcile the ledger after a rewrite.

    `newer_movements` is the offset at which the day starts in the activity feed.
    """
    store_key = "original_transaction_id, transaction_type, purchased_at_ms"
    daily_totals = ledger.groupBy(utc_date("received_at").alias("day")).agg(
        F.count("*").alias("row_count"),
        total("price").alias("price"),
        F.max("received_at").alias("last_received_at"),
        count_where(IS_PRODUCTION_PAYMENT_OR_REFUND).alias("movements"),
        F.count_distinct("dedupe_key", "transaction_type").alias("billing_keys"),
        F.expr(
            f"count(DISTINCT {store_key}) FILTER (WHERE {HAS_ACCOUNT}) AS store_keys"
        ),
    )
    offset_sql = (
        "sum(movements) OVER (ORDER BY day DESC) - movements AS newer_movements"
    )
    return daily_totals.selectExpr(
        "* EXCEPT (billing_keys, store_keys)", offset_sql, "billing_keys", "store_keys"
    )
