"""Daily paid-period coverage of subscriptions, evaluated at 00:00 UTC."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import explode_date_range, ceil_to_utc_date
from subledger.functions.lifecycle import SUBSCRIPTION_KEY
from subledger.functions.numbers import total
from subledger.operators.subscriptions.facts import (
    COHORT_DAYS,
    select_subscription_events,
)


def build_paid_periods(
    revenue_events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return paid events with the days they cover, [`from_day`, `until_day`), clipped to [`start_date`, `end_date`].

    Refunds and cancellations do not shorten a period.
    """
    return (
        select_subscription_events(revenue_events, once=False)
        .filter("is_paid AND purchased_at IS NOT NULL AND expiration_at IS NOT NULL")
        .withColumns(
            {
                "from_day": F.greatest(
                    ceil_to_utc_date("purchased_at"), F.lit(start_date)
                ),
                "until_day": F.least(
                    ceil_to_utc_date("expiration_at"), F.date_add(F.lit(end_date), 1)
                ),
            }
        )
        .filter("from_day < until_day")
    )


def count_daily_active_subscriptions(
    revenue_events: DataFrame,
    apps: DataFrame,
    clock: Clock,
    lookback_days: int = COHORT_DAYS,
) -> DataFrame:
    """Count active, gained and lapsed subscriptions per app and day, from `lookback_days` days ago through today.

    Overlapping and adjacent periods are merged and only their endpoints are counted, so the cost is independent of
    period length. Before merging, periods are reduced to one per subscription and start day.
    """
    baseline_day = clock.day(-lookback_days - 1)
    periods = (
        build_paid_periods(revenue_events, baseline_day, clock.today)
        .groupBy(*SUBSCRIPTION_KEY, "from_day")
        .agg(F.max("until_day").alias("until_day"))
    )
    window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("from_day")
    endpoints = (
        periods.withColumns(
            {
                "covered_before": F.max("until_day").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "next_from_day": F.lead("from_day").over(window),
            }
        )
        .withColumn("covered", F.greatest("covered_before", "until_day"))
        .selectExpr(
            "application_id",
            """stack(2,
                from_day, if(from_day <= covered_before, 0, 1), 0,
                covered, 0, if(next_from_day <= covered, 0, 1)
            ) AS (day, gained, lapsed)""",
        )
    )
    date_spine = apps.select(
        "application_id",
        explode_date_range(baseline_day, clock.today).alias("day"),
        F.lit(True).alias("listed"),
    )
    active_count = F.expr("sum(gained - lapsed)").over(
        Window.partitionBy("application_id").orderBy("day")
    )
    return (
        endpoints.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("application_id", "day")
        .agg(
            total("gained").alias("gained"),
            total("lapsed").alias("lapsed"),
            F.bool_or("listed").alias("listed"),
        )
        .filter("listed")
        .select(
            "application_id", "day", active_count.alias("active"), "gained", "lapsed"
        )
        .filter(F.col("day") > baseline_day)
    )
