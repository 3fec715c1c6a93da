"""Subscription conversion and revenue metrics by paywall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.numbers import count_where, ratio

_COUNT_CONDITIONS = {
    "starts": "true",
    "trials": "signup_is_trial",
    "payers": "paying",
    "paid_trials": "signup_is_trial AND paying",
    "failed_starts": "NOT signup_is_trial AND NOT paying",
    "refunded": "first_refund_day IS NOT NULL",
}


def compute_paywall_performance(facts: DataFrame) -> DataFrame:
    """Aggregate subscription outcomes and net proceeds by app, signup paywall and plan. Paywall 0 means no paywall."""
    return (
        facts.filter("signup_plan IS NOT NULL")
        .groupBy(
            "application_id",
            F.col("signup_paywall_id").alias("paywall_id"),
            F.col("signup_plan").alias("plan"),
        )
        .agg(
            *(
                count_where(condition).alias(name)
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            F.sum("net").alias("net")
        )
        .withColumn("net_per_start", ratio("net", "starts"))
    )
