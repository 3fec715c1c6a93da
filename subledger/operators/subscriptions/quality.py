"""Data quality checks for lifecycle event defects that distort the cohort reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.lifecycle import HAS_SUBSCRIPTION, SUBSCRIPTION_KEY
from subledger.functions.numbers import count_where, total
from subledger.sources.events import scan_lifecycle_events


def profile_revenue_event_quality(revenue_events: DataFrame, clock: Clock) -> DataFrame:
    """Count events, duplicate rows, and event-level and subscription-level defects per app."""
    defect_checks = {
        "no_subscription_id": F.expr("coalesce(original_transaction_id, '') = ''"),
        "no_purchase_time": F.expr("purchased_at IS NULL"),
        "future_events": F.col("ts") > clock.as_of,
        "install_after_purchase": F.expr("install_date > purchased_at"),
        "positive_refunds": F.expr("is_refund AND proceeds > 0"),
    }
    flagged_events = scan_lifecycle_events(revenue_events).select(
        "event_id",
        *SUBSCRIPTION_KEY,
        "is_start",
        F.expr("name = 'renewal' AS is_renewal"),
        F.expr(
            "if(is_charge AND country_code != '', country_code, NULL) AS charged_in"
        ),
        *(check.alias(name) for name, check in defect_checks.items()),
    )
    distinct_events = flagged_events.groupBy(*flagged_events.columns).agg(
        F.count("*").alias("copies")
    )
    count_columns = ("events", "repeated_rows", *defect_checks)
    flag_aggregates = [
        F.bool_or(flag).alias(flag) for flag in ("is_start", "is_renewal")
    ]
    by_country = distinct_events.groupBy(*SUBSCRIPTION_KEY, "charged_in").agg(
        F.count("*").alias("events"),
        total("copies - 1").alias("repeated_rows"),
        *(count_where(name).alias(name) for name in defect_checks),
        *flag_aggregates,
    )
    sum_aggregates = [total(name).alias(name) for name in count_columns]
    return (
        by_country.groupBy(*SUBSCRIPTION_KEY)
        .agg(
            *sum_aggregates, *flag_aggregates, F.count("charged_in").alias("countries")
        )
        .groupBy("application_id")
        .agg(
            *sum_aggregates,
            count_where(f"{HAS_SUBSCRIPTION} AND is_renewal AND NOT is_start").alias(
                "renewed_without_start"
            ),
            count_where(f"{HAS_SUBSCRIPTION} AND countries > 1").alias("multi_country"),
        )
    )
