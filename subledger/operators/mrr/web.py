"""The MRR of web subscriptions, from the billing provider's exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.dates import SECONDS_PER_DAY
from subledger.functions.numbers import total
from subledger.functions.transactions import IS_SUBSCRIPTION_PAYMENT
from subledger.operators.ledger.billing import select_monetary_events
from subledger.operators.mrr.periods import build_monthly_price_sql, usual_days
from subledger.sources.billing_exports import build_export_events

HAS_PERIOD = f"(try_subtract(ends, starts) >= {SECONDS_PER_DAY}) <=> true"


def extract_web_payments(invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Return production subscription payments that were not fully refunded, with their periods in epoch seconds.

    An invoice uses the period of its first line item. A plan charge's period starts at the time of the charge, and its
    length is inferred from the plan name.
    """
    refunded_ids = (
        charges.filter("refunded AND invoice != ''")
        .selectExpr("invoice AS id")
        .distinct()
    )
    events = build_export_events(
        invoices.join(refunded_ids, "id", "left_anti"),
        charges.filter("NOT refunded <=> true"),
    )
    plan_seconds = f"{usual_days('plan_product_id')} * {SECONDS_PER_DAY}"
    return (
        select_monetary_events(events)
        .filter(f"{IS_SUBSCRIPTION_PAYMENT} AND NOT is_sandbox")
        .selectExpr(
            "original_transaction_id",
            "dedupe_key",
            "price",
            "if(kind = 'invoice', period.starts, purchased_at_ms DIV 1000) AS starts",
            f"if(kind = 'invoice', period.ends, starts + {plan_seconds}) AS ends",
        )
    )


def with_web_mrr(store_mrr: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the web subscription count and web MRR at 00:00 UTC to the store portfolio's daily `mrr`.

    Each subscription contributes its most recently started payment until that period ends. Payments without a period
    are skipped. Only start and end deltas are summed, so the running totals process at most one row per calendar day.
    """

    def ceil_to_epoch_day(seconds: str) -> str:
        return f"({seconds} DIV {SECONDS_PER_DAY} + INT({seconds} % {SECONDS_PER_DAY} > 0))"

    monthly_price_sql = build_monthly_price_sql(
        "price", "ends - starts", SECONDS_PER_DAY
    )
    next_start = F.lead("first").over(
        Window.partitionBy("original_transaction_id").orderBy("first")
    )
    deltas = (
        payments.filter(HAS_PERIOD)
        .groupBy(
            "original_transaction_id", F.expr(f"{ceil_to_epoch_day('starts')} AS first")
        )
        .agg(
            F.expr(
                f"max(struct(starts, dedupe_key, ends, {monthly_price_sql} AS value)) AS latest"
            )
        )
        .withColumn(
            "until", F.least(F.expr(ceil_to_epoch_day("latest.ends")), next_start)
        )
        .selectExpr("latest.value", "stack(2, first, 1, until, -1) AS (number, sign)")
    )
    window = Window.orderBy("number")
    return (
        deltas.unionByName(
            store_mrr.selectExpr("unix_date(day) AS number", "day", "mrr"),
            allowMissingColumns=True,
        )
        .groupBy("number")
        .agg(
            F.max("day").alias("day"),
            F.max("mrr").alias("store_mrr"),
            total("sign").alias("started"),
            total("sign * value").alias("added"),
        )
        .select(
            "day",
            "store_mrr",
            F.sum("started").over(window).alias("web_subscriptions"),
            F.sum("added").over(window).alias("web_mrr"),
        )
        .filter("day IS NOT NULL")
        .selectExpr("*", "store_mrr + web_mrr AS mrr", "12 * mrr AS arr")
    )
