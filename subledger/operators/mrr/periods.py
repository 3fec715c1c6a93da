"""The MRR of each recurring payment and the time intervals it applies to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.dates import MICROS_PER_DAY
from subledger.functions.lifecycle import PLACEHOLDER_SUBSCRIPTION, SUBSCRIPTION_KEY
from subledger.operators.dedupe import deduplicate_events
from subledger.operators.windows import SplitWindow, min_of
from subledger.sources.events import scan_lifecycle_events
from subledger.storage.scratch import measured

DAYS_PER_MONTH = 30.4375

# How long the stores keep a subscription entitled while they retry a failed payment.
GRACE_DAYS = 16

_IS_PAYMENT = "is_paid AND price > 0 AND name != 'non_renewing_purchase'"
_SIGNAL_CONDITIONS = {
    "payment": _IS_PAYMENT,
    "refund": "is_refund",
    "issue": "name = 'billing_issue'",
    "expiry": "is_expiration",
}


def usual_days(product_col: str) -> str:
    """Return SQL that infers the billing period in days from a product's name."""
    is_annual = f"{product_col} ILIKE '%annual%' OR {product_col} ILIKE '%year%'"
    return f"CASE WHEN {is_annual} THEN 365 WHEN {product_col} ILIKE '%month%' THEN 30 ELSE 7 END"


def build_monthly_price_sql(price: str, period_length: str, units_per_day: int) -> str:
    """Return SQL that normalizes a price to a month, rounding half up to cents with integer division.

    `units_per_day` gives the unit of `period_length`, such as 86,400 for seconds.
    """
    doubled_cents_factor = int(200 * DAYS_PER_MONTH * units_per_day)
    return f"(({price}) * {doubled_cents_factor}BD + ({period_length})) DIV (2BD * ({period_length})) * 0.01"


def build_mrr_periods(revenue_events: DataFrame) -> DataFrame:
    """Return one row per payment and `part` of its period, with its `mrr` over [`starts_at`, `ends_at`).

    A period with an expiry at least a day after the purchase is 'active' until a refund and then 'refunded'. After the
    expiry it is 'in_grace' from a billing issue until an expiration or refund, for at most `GRACE_DAYS`. Any other
    period is 'undated', with its length inferred from the product name. The subscription's next payment truncates every
    interval. A payment without a valid subscription id cannot be matched to other events and is 'unidentified'.
    """
    relevant_events = scan_lifecycle_events(revenue_events).filter(
        " OR ".join(_SIGNAL_CONDITIONS.values())
    )
    relevant_events = relevant_events.selectExpr(
        "*",
        *(f"{sql} AS has_{name}" for name, sql in _SIGNAL_CONDITIONS.items()),
        f"{usual_days('product_id')} AS usual_days",
    )
    events, identified_count = measured(
        deduplicate_events(relevant_events, *SUBSCRIPTION_KEY).selectExpr(
            "event_id",
            *SUBSCRIPTION_KEY,
            "price",
            *(f"has_{name}" for name in _SIGNAL_CONDITIONS),
            "NOT has_payment AS is_signal",
            f"nvl(original_transaction_id, '') NOT IN ('', '{PLACEHOLDER_SUBSCRIPTION}') AS identified",
            f"(unix_micros(expiration_at) - unix_micros(purchased_at) >= {MICROS_PER_DAY}) <=> true AS dated",
            "unix_micros(if(has_payment, nvl(purchased_at, ts), ts)) AS at",
            f"if(dated, unix_micros(expiration_at), at + usual_days * {MICROS_PER_DAY}) AS period_end",
        ),
        "count_if(identified)",
    )
    identified_events = events.filter("identified")
    window = SplitWindow.fit(
        identified_events,
        SUBSCRIPTION_KEY,
        ["at", "is_signal", "event_id"],
        identified_count,
    )
    next_event_times = {
        f"next_{name}": min_of(F.expr(f"if(has_{name}, at, NULL)"))
        for name in _SIGNAL_CONDITIONS
    }
    return (
        window.apply(identified_events, later=next_event_times)
        .unionByName(events.filter("NOT identified"), allowMissingColumns=True)
        .filter("has_payment")
        .selectExpr(
            "event_id",
            *SUBSCRIPTION_KEY,
            f"{build_monthly_price_sql('price', 'period_end - at', MICROS_PER_DAY)} AS mrr",
            f"""stack(3,
                CASE WHEN NOT identified THEN 'unidentified' WHEN dated THEN 'active' ELSE 'undated' END,
                    at, least(period_end, next_payment, if(dated, next_refund, NULL)),
                'refunded', if(dated, next_refund, NULL), least(period_end, next_payment),
                'in_grace', if(dated AND next_issue IS NOT NULL, greatest(period_end, next_issue), NULL),
                    least(period_end + {GRACE_DAYS * MICROS_PER_DAY}, next_payment, next_expiry, next_refund)
            ) AS (part, starts, ends)""",
        )
        .filter("starts < ends")
        .selectExpr(
            "event_id",
            "part",
            *SUBSCRIPTION_KEY,
            "timestamp_micros(starts) AS starts_at",
            "timestamp_micros(ends) AS ends_at",
            "mrr",
        )
    )
