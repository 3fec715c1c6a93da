"""Gap-filled daily time series for the six KPI rates, and headline metrics from their last two points."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.numbers import percent, total
from subledger.functions.slices import create_portfolio_row
from subledger.operators.kpis.funnels import (
    FUNNEL_DAYS,
    PAYMENT_LAG_DAYS,
    count_installers,
)
from subledger.operators.kpis.trials import trial_cohorts
from subledger.sources.events import scan_events

SERIES_DAYS = 7

# Most trials last three days; more recent cohorts would contain only pending trials.
TRIAL_LAG_DAYS = 3


class Metric(NamedTuple):
    """A rate metric: its numerator and denominator columns, and how many days before today its series ends."""

    name: str
    numerator: str
    denominator: str
    lag: int


METRICS = (
    Metric("trial_to_paid", "converted", "trial_starts", TRIAL_LAG_DAYS),
    Metric("cancellation", "cancelled", "trial_starts", TRIAL_LAG_DAYS),
    Metric("billing_issue", "in_billing_retry", "trial_starts", TRIAL_LAG_DAYS),
    Metric("paywall", "paywalled_users", "new_users", 0),
    Metric("install_to_trial", "trial_users", "new_users", 0),
    Metric("install_to_paid", "itp_paid_users", "itp_new_users", PAYMENT_LAG_DAYS),
)

_COUNT_COLUMNS = tuple(
    dict.fromkeys(
        column
        for metric in METRICS
        for column in (metric.denominator, metric.numerator)
    )
)


def compute_kpi_series(
    app_events: DataFrame,
    revenue_events: DataFrame,
    apps: DataFrame,
    clock: Clock,
    app_id: int | None = None,
    paid_days: int = FUNNEL_DAYS,
) -> DataFrame:
    """Compute a seven-day series of each metric, for the portfolio and every app, or only for `app_id`.

    Install-to-paid looks back `paid_days`. The default leaves its four oldest points empty; pass 11 to fill them.
    """
    stack_args = ", ".join(
        f"'{m.name}', {m.lag}, {m.numerator}, {m.denominator}" for m in METRICS
    )
    return (
        _count_by_age(
            app_events, revenue_events, apps, clock, app_id, SERIES_DAYS, paid_days
        )
        .selectExpr(
            "scope",
            "age",
            f"stack({len(METRICS)}, {stack_args}) AS (metric, lag, numerator, denominator)",
        )
        .select(
            "scope",
            "metric",
            F.date_sub(F.lit(clock.today), F.expr("age + lag")).alias("day"),
            "numerator",
            "denominator",
            percent("numerator", "denominator").alias("rate"),
        )
    )


def kpi_headline(
    app_events: DataFrame,
    revenue_events: DataFrame,
    apps: DataFrame,
    clock: Clock,
    app_id: int | None = None,
) -> DataFrame:
    """Return the last two points of each series as 'today' and 'yesterday'. Lags differ, so a row mixes three dates."""
    return _count_by_age(
        app_events, revenue_events, apps, clock, app_id, 2, FUNNEL_DAYS
    ).select(
        "scope",
        F.expr("if(age = 0, 'today', 'yesterday') AS period"),
        *(percent(m.numerator, m.denominator).alias(f"{m.name}_rate") for m in METRICS),
        *_COUNT_COLUMNS,
    )


def _count_by_age(
    app_events: DataFrame,
    revenue_events: DataFrame,
    apps: DataFrame,
    clock: Clock,
    app_id: int | None,
    series_days: int,
    paid_days: int,
) -> DataFrame:
    """Compute all counts per scope and `age` (days before the end of each count's series), filling gaps with 0."""
    spark = apps.sparkSession
    if app_id is None:
        scopes = apps.selectExpr("STRING(application_id) AS scope").union(
            create_portfolio_row(spark)
        )
    else:
        scopes = spark.sql("SELECT STRING(:app) AS scope", {"app": app_id})
        app_events = scan_events(app_events, apps=[app_id])
        revenue_events = scan_events(revenue_events, apps=[app_id])

    # Emit two rows per install day: one for the funnel series and one for the lagged install-to-paid series.
    installers = count_installers(
        app_events, revenue_events, clock, series_days, paid_days
    ).selectExpr(
        "scope",
        "day",
        f"""stack(2,
            0, new_users, paywalled_users, trial_users, NULL, NULL,
            {PAYMENT_LAG_DAYS}, NULL, NULL, NULL, if(paid_users IS NULL, NULL, new_users), paid_users
        ) AS (lag, new_users, paywalled_users, trial_users, itp_new_users, itp_paid_users)""",
    )
    series_rows = scopes.selectExpr(
        "scope", f"explode(sequence(0, {series_days - 1})) AS age", "true AS wanted"
    )
    for report in (
        trial_cohorts(revenue_events, clock).withColumn("lag", F.lit(TRIAL_LAG_DAYS)),
        installers,
    ):
        report_with_age = report.withColumn(
            "age", F.datediff(F.lit(clock.today), "day") - F.col("lag")
        )
        series_rows = series_rows.unionByName(report_with_age, allowMissingColumns=True)
    return (
        series_rows.groupBy("scope", "age")
        .agg(
            F.bool_or("wanted").alias("wanted"),
            *(total(column).alias(column) for column in _COUNT_COLUMNS),
        )
        .filter("wanted")
    )
