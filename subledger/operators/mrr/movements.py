"""What moved the rebuilt MRR from one month's first instant to the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import ceil_to_utc_date, utc_date
from subledger.functions.lifecycle import OVER_SUBSCRIPTION, SUBSCRIPTION_KEY
from subledger.functions.numbers import count_where, total

_MOVEMENT_TYPE_SQL = """CASE
    WHEN before = after THEN NULL
    WHEN before = 0 THEN if(first_day < month, 'reactivation', 'new')
    WHEN after = 0 THEN 'churn'
    ELSE if(after > before, 'expansion', 'contraction')
END"""
_MOVEMENT_TYPES = ("new", "expansion", "contraction", "churn", "reactivation")
_COUNT_COLUMNS = {
    "new": "new_subs",
    "reactivation": "reactivated_subs",
    "churn": "churned_subs",
}


def compute_mrr_movements(periods: DataFrame, clock: Clock) -> DataFrame:
    """Compute opening MRR, the five movement types and closing MRR per app and completed UTC month.

    `periods` comes from `build_mrr_periods`; only active periods are used. Changes reversed within a month are not
    reported. A subscription that starts paying is a reactivation if it was ever active before the month.
    """
    current_month = clock.today.replace(day=1)
    month_boundaries = (
        periods.filter("part = 'active'")
        .select(
            *SUBSCRIPTION_KEY,
            "mrr",
            utc_date("starts_at").alias("first_day"),
            F.last_day(ceil_to_utc_date("starts_at") - 1).alias("eve"),
            F.least(ceil_to_utc_date("ends_at") - 1, F.lit(current_month)).alias(
                "last"
            ),
        )
        .selectExpr(
            "*",
            "explode_outer(if(eve < last, sequence(eve + 1, last, INTERVAL 1 MONTH), NULL)) AS boundary",
        )
    )
    # Aggregate to months first to keep window partitions small, even for subscriptions with many periods.
    return (
        month_boundaries.selectExpr(
            "*",
            "stack(2, boundary, true, add_months(boundary, -1), false) AS (month, opens)",
        )
        .groupBy(*SUBSCRIPTION_KEY, "month")
        .agg(
            total("mrr", "opens").alias("before"),
            total("mrr", "NOT opens").alias("after"),
            F.min("first_day").alias("first_day"),
        )
        .withColumn("first_day", F.expr(f"min(first_day) {OVER_SUBSCRIPTION}"))
        .filter((F.col("month") < current_month) & F.expr("before > 0 OR after > 0"))
        .withColumn("movement", F.expr(_MOVEMENT_TYPE_SQL))
        .groupBy("application_id", "month")
        .agg(
            total("before").alias("opening_mrr"),
            *(
                total("abs(after - before)", f"movement = '{kind}'").alias(
                    f"{kind}_mrr"
                )
                for kind in _MOVEMENT_TYPES
            ),
            total("after").alias("closing_mrr"),
            *(
                count_where(f"movement = '{kind}'").alias(name)
                for kind, name in _COUNT_COLUMNS.items()
            ),
        )
    )
