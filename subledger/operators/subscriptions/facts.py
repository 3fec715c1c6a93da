"""The subscription fact table: one row per subscription, from a single aggregation of its lifecycle events.

Reports select from this table, and Spark prunes the aggregates they do not use. They rely on three different
definitions of churn:

- `lost_day`: the day of the first signal of intent to leave, provided no renewal followed it.
- `churn_age`: the number of days from the first payment until the subscription stopped.
- `alive` and `auto_renew_on`: whether further revenue can be expected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import event_sort_key, local_date, utc_date
from subledger.functions.lifecycle import HAS_SUBSCRIPTION, SUBSCRIPTION_KEY, plan_name
from subledger.functions.numbers import build_agg_columns
from subledger.functions.slices import ALL, GEOS
from subledger.operators.dedupe import deduplicate_events
from subledger.sources.events import scan_lifecycle_events

# Lookback period for install cohort reports.
COHORT_DAYS = 180

# Each dict maps a fact name to its SQL aggregate over the output of `select_subscription_events`.
SIGNUP_AGGREGATES = {
    "signed_up_at": "min(purchased_at) FILTER (WHERE is_start)",
    "signup_is_annual": "min_by(is_annual, purchase_order) FILTER (WHERE is_start)",
    "first_leave_at": "min(ts) FILTER (WHERE is_leave_signal)",
    "last_renewal_at": "max(ts) FILTER (WHERE is_priced_renewal)",
    "first_refund_at": "min(ts) FILTER (WHERE is_refund)",
}

STATE_AGGREGATES = {
    "signup_paywall_id": "min_by(paywall_id, purchase_order) FILTER (WHERE is_start)",
    "signup_is_trial": "min_by(in_trial, purchase_order) FILTER (WHERE is_start)",
    "first_paid_at": "min(purchased_at) FILTER (WHERE is_paid)",
    "last_paid_at": "max(purchased_at) FILTER (WHERE is_paid)",
    "paid_through": "max(expiration_at) FILTER (WHERE is_paid)",
    "first_weekly_price": "min_by(proceeds, purchase_order) FILTER (WHERE is_paid AND is_week_product)",
    "last_price": "max_by(proceeds, purchase_order) FILTER (WHERE is_paid AND purchased_at IS NOT NULL)",
    "first_loss_at": "min(purchased_at) FILTER (WHERE is_loss)",
    "last_loss_at": "max(purchased_at) FILTER (WHERE is_loss)",
    "last_failure_at": "max(purchased_at) FILTER (WHERE is_billing_failure)",
    "first_unsubscribe_at": "min(purchased_at) FILTER (WHERE is_unsubscribe)",
    "unsubscribed": "bool_or(is_unsubscribe)",
    "expired": "bool_or(is_expiration)",
}

# Unlike min and max, these aggregates need deduplicated input to avoid double counting.
TOTAL_AGGREGATES = {
    "events": "count(*)",
    "net": "sum(net)",
    "gross": "coalesce(sum(price) FILTER (WHERE is_charge AND NOT is_refund AND price > 0), 0)",
    "refunded": "coalesce(-sum(price) FILTER (WHERE is_refund), 0)",
}

# A subscription belongs to each geo it was charged in. Its acquisition time there uses only that geo's charges.
_ANCHOR_AGGREGATES = {
    "acquired_at": "coalesce(min(install_date) {among}, min(purchased_at) {among})",
    "is_annual": "min_by(is_annual, purchase_order) {among}",
    "paying": "bool_or(is_paid) {among}",
}


def select_subscription_events(
    revenue_events: DataFrame,
    *,
    once: bool,
    where: str = "true",
    geos: Sequence[str] = GEOS,
) -> DataFrame:
    """Select production subscription events, with their lifecycle flags and an `anchors_<geo>` flag per geo.

    Events are filtered by the SQL predicate `where`. If `once` is true, they are then deduplicated,
    at the cost of a shuffle.
    """
    events = (
        scan_lifecycle_events(revenue_events)
        .filter(f"{HAS_SUBSCRIPTION} AND ({where})")
        .selectExpr(
            "*",
            f"is_charge AS anchors_{ALL}",
            *(
                f"is_charge AND country_code <=> '{geo}' AS anchors_{geo}"
                for geo in geos
                if geo != ALL
            ),
        )
    )
    return deduplicate_events(events, *SUBSCRIPTION_KEY) if once else events


def aggregate_subscriptions(
    events: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute named SQL aggregates per subscription. They may order events by `purchase_order`."""
    return (
        events.withColumn("purchase_order", event_sort_key("purchased_at"))
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(*build_agg_columns(aggregates))
    )


def build_signup_columns() -> dict[str, Column]:
    """Build the UTC date and plan columns derived from `SIGNUP_AGGREGATES`."""
    renewed_after_leave = F.expr(
        "(unix_seconds(last_renewal_at) > unix_seconds(first_leave_at)) <=> true"
    )
    return {
        "signup_day": utc_date("signed_up_at"),
        "signup_plan": plan_name("signup_is_annual"),
        "lost_day": F.when(~renewed_after_leave, utc_date("first_leave_at")),
        "first_refund_day": utc_date("first_refund_at"),
    }


def subscription_facts(
    revenue_events: DataFrame,
    clock: Clock,
    *,
    totals: bool = True,
    geos: Sequence[str] = GEOS,
) -> DataFrame:
    """Build the subscription fact table. `totals=False` omits `TOTAL_AGGREGATES` and saves one of the two shuffles.

    `signup_*` facts come from the first initial purchase, including free trials. `cohort_day` (the install date)
    and `start_day` (the first payment date) are in the reporting time zone.
    """
    geo_aggregates = {
        f"{name}_{geo}": template.format(among=f"FILTER (WHERE anchors_{geo})")
        for geo in geos
        for name, template in _ANCHOR_AGGREGATES.items()
    }
    aggregates = (
        SIGNUP_AGGREGATES
        | STATE_AGGREGATES
        | geo_aggregates
        | (TOTAL_AGGREGATES if totals else {})
    )
    events = select_subscription_events(revenue_events, once=totals, geos=geos)
    return with_verdicts(aggregate_subscriptions(events, aggregates), clock)


def with_verdicts(aggregated: DataFrame, clock: Clock) -> DataFrame:
    """Derive date, plan and status columns from the aggregates. Only `alive` depends on the reporting time."""
    facts = aggregated.selectExpr(
        "*",
        f"paying_{ALL} <=> true AS paying",
        "(last_paid_at > last_loss_at) <=> true AS recovered",
        "last_loss_at IS NULL OR recovered AS renewing",
        "(last_failure_at >= last_paid_at) <=> true AS in_billing",
        "NOT unsubscribed AS auto_renew_on",
    )
    start_day = local_date("first_paid_at", clock.zone)
    # Annual plans have not reached their first renewal yet, so disabling auto-renew is used as a proxy for churn.
    churned_at = f"CASE WHEN is_annual_{ALL} THEN first_unsubscribe_at WHEN NOT recovered THEN first_loss_at END"
    is_in_paid_period = (F.col("paid_through") > clock.as_of).eqNullSafe(True)
    return facts.withColumns(
        {
            **build_signup_columns(),
            "cohort_day": local_date(f"acquired_at_{ALL}", clock.zone),
            "plan": plan_name(f"is_annual_{ALL}"),
            "start_day": start_day,
            "churn_age": F.datediff(local_date(churned_at, clock.zone), start_day),
            "alive": F.col("renewing") | is_in_paid_period,
        }
    ).drop(
        *SIGNUP_AGGREGATES,
        "first_paid_at",
        "first_loss_at",
        "last_loss_at",
        "last_failure_at",
    )


def explode_facts_by_geo(
    facts: DataFrame, clock: Clock, geos: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per subscription and `geo` it belongs to, with that geo's `cohort_day`, `plan` and `paying`.

    `geos` defaults to all the geos that `facts` was built with.
    """
    geos = geos or [
        name.removeprefix("acquired_at_")
        for name in facts.columns
        if name.startswith("acquired_at_")
    ]
    stack_args = ", ".join(
        f"'{geo}', acquired_at_{geo}, is_annual_{geo}, paying_{geo}" for geo in geos
    )
    return (
        facts.drop("paying")
        .selectExpr(
            "*",
            f"stack({len(geos)}, {stack_args}) AS (geo, acquired_at, is_annual, paying)",
        )
        .filter("acquired_at IS NOT NULL")
        .withColumns(
            {
                "cohort_day": local_date("acquired_at", clock.zone),
                "plan": plan_name("is_annual"),
            }
        )
    )
