"""Conversion funnels from install to paywall view, trial and payment.

The two event tables are unioned and grouped by user instead of joined, so partial aggregation reduces a hot key
such as the shared id 'guest' to one row per task before the shuffle. The unknown user '' counts as one installer
and is excluded from later steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock, Instant
from subledger.functions.dates import utc_date
from subledger.functions.numbers import count_where, percent
from subledger.functions.slices import explode_slices
from subledger.sources.events import scan_lifecycle_events, scan_events, with_app_user

FUNNEL_DAYS = 7

# Approximate number of days from install to first payment, including the trial.
PAYMENT_LAG_DAYS = 4

# Cohort ages, in days since install, at which cumulative conversions are counted.
LAG_AGES = (0, 1, 2, 3, 4, 7, 14, 30)

FUNNEL_STEPS = ("installed", "paywalled", "trialed")

_IS_PURCHASE = (
    "is_conversion OR (is_start AND period_type IS NOT NULL AND NOT in_trial)"
)


def extract_funnel_steps(
    app_events: DataFrame,
    revenue_events: DataFrame,
    since: Instant | None = None,
    until: Instant | None = None,
) -> DataFrame:
    """Return one row per install, paywall view and trial start, with its app, day, user and `FUNNEL_STEPS` flags."""
    app_activity = with_app_user(
        scan_events(
            app_events, names=["app_install", "paywall_open"], since=since, until=until
        )
    )
    trials = scan_lifecycle_events(revenue_events, since=since, until=until).filter(
        "is_paywall_trial"
    )
    columns = ("application_id", utc_date("ts").alias("day"), "app_user_id", "name")
    return (
        app_activity.select(*columns)
        .unionByName(trials.select(*columns))
        .filter("name = 'app_install' OR app_user_id != ''")
        .selectExpr(
            "* EXCEPT (name)",
            "name = 'app_install' AS installed",
            "name = 'paywall_open' AS paywalled",
            "name = 'initial_purchase' AS trialed",
        )
    )


def count_funnel(steps: DataFrame) -> DataFrame:
    """Return exact installer counts per `scope` and day, and how many reached each later step on the same day."""
    return (
        steps.groupBy("scope", "day", "app_user_id")
        .agg(*(F.expr(f"bool_or({step}) AS {step}") for step in FUNNEL_STEPS))
        .filter("installed")
        .groupBy("scope", "day")
        .agg(
            F.count("*").alias("new_users"),
            count_where("paywalled").alias("paywalled_users"),
            count_where("trialed").alias("trial_users"),
        )
    )


def compute_funnel_history(
    app_events: DataFrame, revenue_events: DataFrame
) -> DataFrame:
    """Compute the exact same-day funnel for all dates. Sketches cannot bound the error of small intersections."""
    return count_funnel(
        extract_funnel_steps(app_events, revenue_events).withColumn(
            "scope", explode_slices("application_id")
        )
    )


def install_funnel(
    app_events: DataFrame,
    revenue_events: DataFrame,
    clock: Clock,
    days: int = FUNNEL_DAYS,
) -> DataFrame:
    """Compute the same-day funnel for the last `days` days, with paywall and trial rates relative to installers."""
    steps = extract_funnel_steps(
        app_events, revenue_events, clock.day(1 - days), clock.day(1)
    )
    return count_funnel(
        steps.withColumn("scope", explode_slices("application_id"))
    ).withColumns(
        {
            "paywall_rate": percent("paywalled_users", "new_users"),
            "install_to_trial_rate": percent("trial_users", "new_users"),
        }
    )


def install_to_paid(
    app_events: DataFrame,
    revenue_events: DataFrame,
    clock: Clock,
    days: int = FUNNEL_DAYS,
    lag_days: int = PAYMENT_LAG_DAYS,
) -> DataFrame:
    """Compute the percentage of installers who purchased directly or converted a trial, per scope and install day.

    Covers install days in the last `days` days that are at least `lag_days` old. Purchases count from the day
    before that window through today, whether they occurred before or after the install.
    """
    installs = _select_installs(
        app_events, clock.day(1 - days), clock.day(1 - lag_days)
    )
    purchases = _select_purchases(revenue_events, clock.day(-days), clock.day(1))
    return (
        installs.unionByName(purchases, allowMissingColumns=True)
        .withColumn("scope", explode_slices("application_id"))
        .groupBy("app_user_id", "scope")
        .agg(F.collect_set("day").alias("days"), F.expr("count(paid_day) > 0 AS paid"))
        .selectExpr("scope", "explode(days) AS day", "paid")
        .groupBy("scope", "day")
        .agg(F.count("*").alias("new_users"), count_where("paid").alias("paid_users"))
        .withColumn("install_to_paid_rate", percent("paid_users", "new_users"))
    )


def count_installers(
    app_events: DataFrame,
    revenue_events: DataFrame,
    clock: Clock,
    funnel_days: int,
    paid_days: int,
) -> DataFrame:
    """Compute the `install_funnel` and `install_to_paid` counts per scope and day, scanning each table once.

    A count is null on days outside its own report's date range.
    """
    lookback_days = max(funnel_days, paid_days)
    day = F.col("day")
    in_funnel_range = day >= clock.day(1 - funnel_days)
    is_mature = day.between(clock.day(1 - paid_days), clock.day(-PAYMENT_LAG_DAYS))
    app_activity = (
        scan_events(
            app_events,
            names=["app_install", "paywall_open"],
            since=clock.day(1 - lookback_days),
            until=clock.day(1),
        )
        .withColumn("day", utc_date("ts"))
        .filter(in_funnel_range | (is_mature & (F.col("name") == "app_install")))
    )
    columns = ("application_id", "app_user_id", "day")
    trials_and_purchases = (
        scan_lifecycle_events(
            revenue_events, since=clock.day(-lookback_days), until=clock.day(1)
        )
        .withColumn("day", utc_date("ts"))
        .withColumn("paid", F.expr(_IS_PURCHASE) & (day >= clock.day(-paid_days)))
        .selectExpr(*columns, "is_paywall_trial AS trialed", "paid")
        .filter("trialed OR paid")
    )
    return (
        with_app_user(app_activity)
        .selectExpr(
            *columns,
            "name = 'app_install' AS installed",
            "name = 'paywall_open' AS paywalled",
        )
        .unionByName(trials_and_purchases, allowMissingColumns=True)
        .filter("installed OR app_user_id != ''")
        .withColumn("scope", explode_slices("application_id"))
        .groupBy("app_user_id", "scope")
        .agg(
            *(
                F.expr(f"collect_set(if({step}, day, NULL)) AS {step}")
                for step in FUNNEL_STEPS
            ),
            F.max("paid").alias("paid"),
        )
        .withColumn("day", F.explode("installed"))
        .groupBy("scope", "day")
        .agg(
            F.count("*").alias("new_users"),
            F.when(
                in_funnel_range, count_where("array_contains(paywalled, day)")
            ).alias("paywalled_users"),
            F.when(in_funnel_range, count_where("array_contains(trialed, day)")).alias(
                "trial_users"
            ),
            F.when(is_mature, count_where("paid")).alias("paid_users"),
        )
    )


def compute_install_conversion_lag(
    app_events: DataFrame,
    revenue_events: DataFrame,
    clock: Clock,
    days: int | None = None,
) -> DataFrame:
    """Compute cumulative payers per scope, install day and `age`, and their share of the cohort's total payers.

    Conversion lag is measured to the first purchase on or after the install day. Rates are null until the day at
    that age has ended. `days` limits the report to the most recent install days.
    """
    since = None if days is None else clock.day(1 - days)
    is_complete = F.date_add("day", "age") < clock.today
    stack_args = ", ".join(f"{age}, paid_{age}" for age in LAG_AGES)
    return (
        _select_installs(app_events, since, None)
        .unionByName(
            _select_purchases(revenue_events, since, None), allowMissingColumns=True
        )
        .withColumn("scope", explode_slices("application_id"))
        .groupBy("app_user_id", "scope")
        .agg(
            F.collect_set("day").alias("days"),
            F.collect_set("paid_day").alias("paid_days"),
        )
        .selectExpr("scope", "explode(days) AS day", "paid_days")
        .withColumn(
            "wait",
            F.expr("datediff(array_min(filter(paid_days, paid -> paid >= day)), day)"),
        )
        .groupBy("scope", "day")
        .agg(
            F.count("*").alias("new_users"),
            F.count("wait").alias("ever_paid"),
            *(count_where(f"wait <= {age}").alias(f"paid_{age}") for age in LAG_AGES),
        )
        .selectExpr("*", f"stack({len(LAG_AGES)}, {stack_args}) AS (age, paid_users)")
        .select(
            *("scope", "day", "age", "new_users", "ever_paid", "paid_users"),
            F.when(is_complete, percent("paid_users", "new_users")).alias("paid_rate"),
            F.when(is_complete, percent("paid_users", "ever_paid")).alias(
                "captured_pct"
            ),
        )
    )


def _select_installs(
    app_events: DataFrame, since: Instant | None, until: Instant | None
) -> DataFrame:
    installs = with_app_user(
        scan_events(app_events, names=["app_install"], since=since, until=until)
    )
    return installs.select("application_id", "app_user_id", utc_date("ts").alias("day"))


def _select_purchases(
    revenue_events: DataFrame, since: Instant | None, until: Instant | None
) -> DataFrame:
    """Select direct purchases and trial conversions by known users."""
    return (
        scan_lifecycle_events(revenue_events, since=since, until=until)
        .filter(_IS_PURCHASE)
        .filter("app_user_id != ''")
        .select("application_id", "app_user_id", utc_date("ts").alias("paid_day"))
    )
