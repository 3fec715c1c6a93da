"""Outcomes of recent paywall trials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import utc_date
from subledger.functions.lifecycle import TRIAL_STATUSES, trial_status
from subledger.functions.numbers import count_where, percent
from subledger.functions.slices import explode_slices
from subledger.sources.events import scan_lifecycle_events

TRIAL_DAYS = 14

# Include outcomes timestamped up to a week in the future, since upstream clock skew can reach several days.
OUTCOME_DAYS_AHEAD = 7


def classify_trial_outcomes(
    revenue_events: DataFrame, clock: Clock, days: int = TRIAL_DAYS
) -> DataFrame:
    """Return one status per scope, subscription and paywall trial start day.

    The status is chosen by `TRIAL_STATUSES` precedence rather than event time, because a trial emits
    several events as it ends. Events without a subscription id are grouped as one subscription.
    """
    first_day = clock.day(1 - days)
    trial_events = scan_lifecycle_events(
        revenue_events, since=first_day, until=clock.day(OUTCOME_DAYS_AHEAD + 1)
    ).filter("is_paywall_trial OR trial_outcome IS NOT NULL")
    return (
        trial_events.select(
            explode_slices("application_id").alias("scope"),
            F.expr("coalesce(original_transaction_id, '') AS original_transaction_id"),
            F.when(F.col("is_paywall_trial"), utc_date("ts")).alias("day"),
            "trial_outcome",
        )
        .groupBy("original_transaction_id", "scope")
        .agg(
            F.collect_set("day").alias("days"),
            trial_status(F.min("trial_outcome")).alias("status"),
        )
        .selectExpr(
            "scope", "original_transaction_id", "explode(days) AS day", "status"
        )
        .filter(F.col("day") <= clock.today)
    )


def trial_cohorts(
    revenue_events: DataFrame, clock: Clock, days: int = TRIAL_DAYS
) -> DataFrame:
    """Count trials by status per scope and start day, with conversion, cancellation and billing issue rates."""
    return (
        classify_trial_outcomes(revenue_events, clock, days)
        .groupBy("scope", "day")
        .agg(
            F.count("*").alias("trial_starts"),
            *(
                count_where(f"status = '{status}'").alias(status)
                for status in TRIAL_STATUSES
            ),
        )
        .withColumns(
            {
                "trial_to_paid_rate": percent("converted", "trial_starts"),
                "cancellation_rate": percent("cancelled", "trial_starts"),
                "billing_issue_rate": percent("in_billing_retry", "trial_starts"),
            }
        )
    )
