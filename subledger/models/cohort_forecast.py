"""Forecast an install cohort's day-90 proceeds from its first week.

Subscriptions are segmented by their state at the end of the first week. Each segment's subsequent proceeds per unit
of exposure are estimated from older cohorts. Exposure is the latest price in dollars for subscriptions with a
payment, and one per subscription otherwise. Subscriptions first purchased after the first week are not yet
observable, so their segment, 'late', gets one unit of exposure for every first-week subscription.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import event_sort_key, local_date
from subledger.functions.lifecycle import OVER_SUBSCRIPTION, SUBSCRIPTION_KEY
from subledger.functions.numbers import build_agg_columns, round_to_cents, ratio, total
from subledger.operators.subscriptions.facts import select_subscription_events
from subledger.storage.scratch import checkpoint_rows, measured

log = logging.getLogger(__name__)

OBSERVED_AGE_DAYS = 7
TARGET_AGE_DAYS = 90

_COHORT_KEY = ("application_id", "cohort_day")

_DAILY_AGGREGATES = {
    "install_date": "min(install_date) FILTER (WHERE is_charge)",
    "purchased_at": "min(purchased_at) FILTER (WHERE is_charge)",
    "net": "sum(net)",
    "payments": "count_if(is_paid)",
    "price": "max_by(proceeds, arrival) FILTER (WHERE is_paid)",
    "charged_at": "max(ts) FILTER (WHERE is_charge)",
    "lost_at": "max(ts) FILTER (WHERE is_loss)",
    "is_annual": "bool_or(is_annual)",
    "is_week_product": "bool_or(is_week_product)",
}

_FIRST_WEEK_AGGREGATES = {
    "payments": "sum(payments) FILTER (WHERE is_early)",
    "price": "max_by(price, day) FILTER (WHERE is_early AND payments > 0)",
    "charged_at": "max(charged_at) FILTER (WHERE is_early)",
    "lost_at": "max(lost_at) FILTER (WHERE is_early)",
    "is_annual": "bool_or(is_annual) FILTER (WHERE is_early)",
    "is_week_product": "bool_or(is_week_product) FILTER (WHERE is_early)",
}

# An ID with more payments than observed days is shared by multiple users, and would distort the other segments.
_SEGMENT_SQL = f"""CASE
    WHEN charged_at IS NULL THEN 'late'
    WHEN payments > {OBSERVED_AGE_DAYS + 1} THEN 'shared_id'
    ELSE concat_ws('_',
        if(payments > 0, 'paid', 'unpaid'),
        CASE WHEN is_annual THEN 'annual' WHEN is_week_product THEN 'weekly' END,
        if(lost_at >= charged_at, 'leaving', NULL)
    )
END"""


@dataclass(frozen=True)
class ForecastError:
    """Forecast error metrics for matured cohorts. The baseline predicts no further proceeds after the first week."""

    cohorts: int
    actual: float
    forecast: float
    squared_error: float
    baseline_squared_error: float


@dataclass(frozen=True)
class Forecast:
    """Per-cohort forecasts, with error metrics for the cohorts that have matured."""

    cohorts: DataFrame
    error: ForecastError


def forecast_day_90(
    revenue_events: DataFrame, first_day: date, clock: Clock
) -> Forecast:
    """Train on the cohorts before `first_day`, and forecast all remaining cohorts with a complete first week."""
    segments = checkpoint_rows(
        _aggregate_cohort_segments(
            _build_first_week_features(revenue_events, clock.zone)
        )
    )
    segment_rates = (
        segments.filter(F.col("cohort_day") < first_day)
        .groupBy("segment")
        .agg(ratio("sum(later_net)", "sum(exposure)").alias("rate"))
    )
    forecasts = (
        segments.filter(
            F.col("cohort_day").between(first_day, clock.day(-OBSERVED_AGE_DAYS - 1))
        )
        .join(segment_rates, "segment", "left")
        .groupBy(*_COHORT_KEY)
        .agg(
            total("buyers").alias("buyers"),
            round_to_cents(total("early_net")).alias("p7"),
            round_to_cents(total("early_net + later_net")).alias("p90"),
            round_to_cents(
                total("early_net + CAST(nvl(exposure * rate, 0) AS DECIMAL(28, 6))")
            ).alias("forecast_p90"),
        )
    )
    matured_sql = f"cohort_day < DATE '{clock.day(-TARGET_AGE_DAYS)}'"
    metric_exprs = (
        "p90",
        "forecast_p90",
        "pow(forecast_p90 - p90, 2)",
        "pow(p7 - p90, 2)",
    )
    cohorts, *metrics = measured(
        forecasts,
        f"count_if({matured_sql})",
        *(
            f"DOUBLE(nvl(sum(if({matured_sql}, {expr}, 0)), 0))"
            for expr in metric_exprs
        ),
    )
    error = ForecastError(*metrics)
    log.info("day-%d forecast: %s", TARGET_AGE_DAYS, error)
    return Forecast(cohorts, error)


def _build_first_week_features(revenue_events: DataFrame, time_zone: str) -> DataFrame:
    """Return each subscription's cohort, first-week segment and exposure, and net proceeds in and after that week."""
    acquired_at_sql = f"coalesce(min(install_date) {OVER_SUBSCRIPTION}, min(purchased_at) {OVER_SUBSCRIPTION})"
    return (
        select_subscription_events(
            revenue_events, once=True, where="moves_money OR is_loss"
        )
        .withColumn("arrival", event_sort_key("ts"))
        .groupBy(*SUBSCRIPTION_KEY, local_date("ts", time_zone).alias("day"))
        .agg(*build_agg_columns(_DAILY_AGGREGATES))
        .withColumn("cohort_day", local_date(acquired_at_sql, time_zone))
        .filter("cohort_day IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(day, cohort_day) AS age",
            f"age <= {OBSERVED_AGE_DAYS} AS is_early",
        )
        .groupBy(*SUBSCRIPTION_KEY, "cohort_day")
        .agg(
            total("net", "is_early").alias("early_net"),
            total("net", f"NOT is_early AND age <= {TARGET_AGE_DAYS}").alias(
                "later_net"
            ),
            *build_agg_columns(_FIRST_WEEK_AGGREGATES),
        )
        .selectExpr(
            *_COHORT_KEY,
            f"{_SEGMENT_SQL} AS segment",
            "nvl(price, 1) AS exposure",
            "early_net",
            "later_net",
        )
    )


def _aggregate_cohort_segments(subscriptions: DataFrame) -> DataFrame:
    """Aggregate by cohort and segment. Each first-week subscription also adds exposure to the 'late' segment."""
    measure_cols = ("buyers", "exposure", "early_net", "later_net")
    contributions_sql = f"""stack(2,
        segment, 1, if(segment = 'late', 0, exposure), early_net, later_net,
        'late', 0, CAST(segment != 'late' AS DECIMAL(18, 6)), NULL, NULL
    ) AS (segment, {", ".join(measure_cols)})"""
    # A cohort with no first-week subscriptions has no observed exposure, so the cohort itself counts as one unit.
    late_only_exprs = {
        "segment": "if(exposure = 0, 'late_only', segment)",
        "exposure": "if(exposure = 0, 1, exposure)",
    }
    return (
        subscriptions.selectExpr(*_COHORT_KEY, contributions_sql)
        .groupBy(*_COHORT_KEY, "segment")
        .agg(*(total(name).alias(name) for name in measure_cols))
        .withColumns({name: F.expr(expr) for name, expr in late_only_exprs.items()})
    )
