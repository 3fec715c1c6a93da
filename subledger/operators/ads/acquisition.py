"""Acquisition cost per install and per payer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import local_date
from subledger.functions.numbers import percent, ratio, total
from subledger.functions.slices import ALL
from subledger.operators.ads.projection_inputs import paying_cohorts
from subledger.operators.subscriptions.facts import COHORT_DAYS
from subledger.sources.events import scan_events, with_app_user


def compute_acquisition_cost(
    app_events: DataFrame,
    facts: DataFrame,
    spend: DataFrame,
    clock: Clock,
    days: int = COHORT_DAYS,
) -> DataFrame:
    """Aggregate spend, installers and payers per app and day, including days with spend but no acquisitions."""
    # Pad the scan by one day on each side because the reporting time zone is offset from UTC.
    installs = scan_events(
        app_events,
        names=["app_install"],
        since=clock.day(-days - 1),
        until=clock.day(2),
    )
    installers = (
        with_app_user(installs)
        .select(
            "application_id", local_date("ts", clock.zone).alias("day"), "app_user_id"
        )
        .distinct()
    )
    payers = paying_cohorts(facts, clock, days, [ALL]).selectExpr(
        "application_id",
        "cohort_day AS day",
        "weekly_subs + annual_subs AS payers",
        "proceeds",
    )
    daily_spend = spend.filter(f"geo = '{ALL}' AND spend_usd > 0").selectExpr(
        "application_id", "spend_date AS day", "spend_usd"
    )
    return (
        installers.unionByName(payers, allowMissingColumns=True)
        .unionByName(daily_spend, allowMissingColumns=True)
        .filter(F.col("day").between(clock.day(-days), clock.today))
        .groupBy("application_id", "day")
        .agg(
            F.sum("spend_usd").alias("spend"),
            F.count("app_user_id").alias("installers"),
            total("payers").alias("payers"),
            total("proceeds").alias("proceeds"),
        )
        .withColumns(
            {
                "cost_per_install": ratio("spend", "installers"),
                "cost_per_payer": ratio("spend", "payers"),
                "roas": percent("proceeds", "spend"),
            }
        )
    )
