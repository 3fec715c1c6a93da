"""Forecast an install cohort's future payers: open trials, and users who have installed but not yet signed up.

Both are estimated from the app's own history, as the total first-payment price per currently known subscription.
"""

from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import age_in_days, utc_date
from subledger.functions.numbers import total
from subledger.functions.slices import ALL
from subledger.operators.ads.returns import COHORT
from subledger.operators.subscriptions.facts import COHORT_DAYS, explode_facts_by_geo
from subledger.storage.scratch import checkpoint_rows

# A trial that has not converted within this many days, including billing retries, is treated as expired.
TRIAL_DAYS = 14


def forecast_future_payers(facts: DataFrame, clock: Clock) -> DataFrame:
    """Return the expected total first-payment `price` per cohort, `kind`, `cadence` and `start_age`.

    `kind` is 'trials' or 'latecomers'. `facts` covers all subscriptions, with `cadence` set for the paying ones.
    """
    signup_day = F.coalesce("signup_day", "start_day")
    end_day = F.least("lost_day", utc_date("first_unsubscribe_at"))
    signups = checkpoint_rows(
        explode_facts_by_geo(facts, clock)
        .groupBy(
            *COHORT,
            "plan",
            "cadence",
            age_in_days("cohort_day", clock.local_today).alias("age"),
            F.greatest(F.datediff(signup_day, "cohort_day"), F.lit(0)).alias(
                "signup_age"
            ),
            F.when(
                F.col("signup_is_trial"), age_in_days("signup_day", clock.today)
            ).alias("trial_age"),
            F.least(
                F.datediff(F.least("start_day", end_day), signup_day), F.lit(TRIAL_DAYS)
            ).alias("open_days"),
            F.least("start_day", end_day).isNull().alias("is_open"),
        )
        .agg(
            F.count("*").alias("subscriptions"),
            total("last_price").cast("double").alias("price"),
        )
    )
    history = signups.filter(f"geo = '{ALL}'")
    recent = signups.filter(F.col("cohort_day") >= clock.day(-COHORT_DAYS))
    return _forecast_trial_conversions(recent, history).unionByName(
        _forecast_late_signups(recent, history, clock)
    )


def _forecast_trial_conversions(recent: DataFrame, history: DataFrame) -> DataFrame:
    """Forecast each open trial from completed trials of the same app and plan that were still open at its age."""
    join_keys = ["application_id", "plan", "trial_age"]
    rates = (
        history.filter(f"trial_age >= {TRIAL_DAYS} AND open_days >= 0")
        .withColumn("trial_age", F.expr("explode(sequence(0, open_days))"))
        # A trial counts as open for half of the day on which it converts or ends.
        .withColumn("open", F.expr("if(trial_age = open_days, 0.5D, 1D)"))
        .groupBy(*join_keys, "cadence", F.expr("open_days - trial_age AS wait"))
        .agg(
            F.expr("sum(open * subscriptions) AS trials"),
            F.expr("sum(open * price) AS price"),
        )
        .withColumn(
            "per_trial",
            F.col("price") / F.sum("trials").over(Window.partitionBy(*join_keys)),
        )
        .filter("per_trial > 0")
    )
    open_trials = recent.filter(f"is_open AND trial_age < {TRIAL_DAYS}").drop(
        "cadence", "price"
    )
    return open_trials.join(rates, join_keys).selectExpr(
        *COHORT,
        "'trials' AS kind",
        "cadence",
        "age + wait AS start_age",
        "subscriptions * per_trial AS price",
    )


def _forecast_late_signups(
    recent: DataFrame, history: DataFrame, clock: Clock
) -> DataFrame:
    """Forecast each cohort's remaining signups from the app's older cohorts, using the chain-ladder method.

    The current day is prorated because only part of it has elapsed.
    """
    elapsed_fraction = (clock.as_of.astimezone(ZoneInfo(clock.zone)).hour + 1) / 24
    contributions_sql = f"""stack(2,
        least(age, {COHORT_DAYS}), subscriptions, 0L, 0D, signup_age, 0L, subscriptions, price
    ) AS (at, observed, joined, gained)"""
    rate_cols = ("joined", "gained", "waited")
    age_desc_window = Window.partitionBy("application_id").orderBy(F.desc("at"))
    rates = (
        history.selectExpr("application_id", "cadence", "open_days", contributions_sql)
        .withColumn("waited", F.expr("greatest(open_days, 0) * gained"))
        .groupBy("application_id", "cadence", "at")
        .agg(*(F.sum(name).alias(name) for name in ("observed", *rate_cols)))
        .withColumns(
            {
                name: F.try_divide(name, F.sum("observed").over(age_desc_window))
                for name in rate_cols
            }
        )
        .filter("joined > 0")
    )
    return (
        recent.groupBy(*COHORT, "age")
        .agg(F.sum("subscriptions").alias("subscriptions"))
        .join(rates, "application_id")
        .withColumn(
            "to_come",
            F.expr(
                f"CASE WHEN at > age THEN 1D WHEN at = age THEN {1 - elapsed_fraction}D ELSE 0D END"
            ),
        )
        .withColumn(
            "developed",
            F.sum(F.expr("(1 - to_come) * joined")).over(Window.partitionBy(*COHORT)),
        )
        .filter("to_come > 0 AND gained > 0 AND developed > 0")
        # Weekly granularity is sufficient and keeps the row count per cohort small.
        .groupBy(
            *COHORT,
            "cadence",
            F.expr(
                "INT(age + 7 * round((at + waited / gained - age) / 7)) AS start_age"
            ),
        )
        .agg(
            F.lit("latecomers").alias("kind"),
            F.expr("sum(subscriptions / developed * to_come * gained) AS price"),
        )
    )
