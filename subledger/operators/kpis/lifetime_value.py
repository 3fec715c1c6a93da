"""Lifetime value (LTV) per user across all apps."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.dates import utc_date
from subledger.functions.numbers import count_where, quantiles, ratio, total
from subledger.functions.slices import explode_slices
from subledger.functions.text import quoted
from subledger.operators.dedupe import deduplicate_events
from subledger.operators.windows import SplitWindow, sum_of
from subledger.sources.events import scan_events, with_purchase_columns
from subledger.sources.schemas import (
    LONG,
    MONEY_TOTAL,
    STRING,
    TIME,
    is_loaded,
    build_struct,
)

PURCHASE_SCHEMA = build_struct(
    event_id=LONG,
    user_id=STRING,
    application_id=LONG,
    name=STRING,
    ts=TIME,
    price=MONEY_TOTAL,
)

_VALUE_EVENTS = ("initial_purchase", "renewal", "non_renewing_purchase", "refund")
# For up to this many users, searching the raw JSON for their ids is cheaper than parsing it.
_MAX_SEARCHED_USERS = 32


def purchases(app_events: DataFrame, users: Collection[str] | None = None) -> DataFrame:
    """Return production purchases and refunds for all known users, or only `users`, without deduplicating."""
    events = scan_events(app_events, names=_VALUE_EVENTS)
    if (
        users is not None
        and len(users) <= _MAX_SEARCHED_USERS
        and not is_loaded(events)
    ):
        # Ids appear verbatim in the JSON unless escaped, so also keep any payload that contains a backslash.
        events = events.filter(
            " OR ".join(f"contains(props, {quoted(term)})" for term in ("\\", *users))
        )
    events = (
        with_purchase_columns(events)
        .withColumn("user_id", F.col("original_app_user_id"))
        .filter("user_id != ''")
    )
    return (
        events if users is None else events.filter(F.col("user_id").isin(list(users)))
    )


def user_lifetime_value(
    app_events: DataFrame, users: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate purchases and apply `aggregate_purchases` for all known users, or only `users`."""
    return aggregate_purchases(
        deduplicate_events(purchases(app_events, users), "user_id", "name")
    )


def aggregate_purchases(purchase_events: DataFrame) -> DataFrame:
    """Compute gross, refunded and net spend per user.

    Behaviour events report refunds with a positive price, so the amount is subtracted as is.
    """
    return (
        purchase_events.groupBy("user_id")
        .agg(
            total("price", "name != 'refund'").alias("gross"),
            total("price", "name = 'refund'").alias("refunded"),
            count_where("name != 'refund' AND price > 0").alias("payment_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .selectExpr(
            "user_id",
            "gross",
            "refunded",
            "gross - refunded AS total",
            "payment_count",
            "first_seen",
            "last_seen",
        )
    )


def with_running_totals(purchase_events: DataFrame) -> DataFrame:
    """Add each purchase's `position` in the user's history and the user's running totals, including that purchase."""
    increments = {
        "position": F.lit(1),
        "gross": F.expr("if(name = 'refund', 0, nvl(price, 0))"),
        "refunded": F.expr("if(name = 'refund', nvl(price, 0), 0)"),
        "payment_count": F.expr("if(name != 'refund' AND price > 0, 1, 0)"),
    }
    user_window = SplitWindow.fit(purchase_events, ["user_id"], ["ts", "event_id"])
    return (
        user_window.apply(
            purchase_events,
            earlier={name: sum_of(increment) for name, increment in increments.items()},
        )
        .withColumns(
            {name: F.col(name) + increment for name, increment in increments.items()}
        )
        .selectExpr(
            "event_id",
            "user_id",
            "position",
            "application_id",
            "name",
            "ts",
            "price",
            "gross",
            "refunded",
            "gross - refunded AS total",
            "payment_count",
        )
    )


def compute_lifetime_value_quantiles(lifetime_values: DataFrame) -> DataFrame:
    """Compute the mean and approximate quantiles of lifetime value, by month of first purchase and overall."""
    return (
        lifetime_values.withColumn("first_day", utc_date("first_seen"))
        .select(
            explode_slices("left(STRING(first_day), 7)").alias("cohort"),
            "total",
            F.expr("DOUBLE(total) AS value"),
        )
        .groupBy("cohort")
        .agg(
            F.count("*").alias("users"),
            ratio("sum(total)", "count(*)").alias("mean_total"),
            *quantiles("value", p50=0.5, p90=0.9, p99=0.99),
        )
    )
