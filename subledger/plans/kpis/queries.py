"""Headline dashboard KPIs, per app and for the portfolio."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from subledger.clock import Clock
from subledger.jobs.purchases import merge_purchases, purchase_table
from subledger.operators.kpis import funnels, lifetime_value, reach, series, trials
from subledger.plans.catalog import query
from subledger.sources.events import scan_events
from subledger.sources.inputs import Inputs
from subledger.storage.scratch import new_scratch_path


@query
def trial_outcomes(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Return the status of each paywall trial from the last 14 days. `trial_cohorts` aggregates these rows."""
    return trials.classify_trial_outcomes(
        Inputs(spark, data_dir).read("revenue_events"), clock
    )


@query
def trial_cohorts(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Aggregate the outcomes of the last 14 days' paywall trials by start day."""
    return trials.trial_cohorts(Inputs(spark, data_dir).read("revenue_events"), clock)


@query
def install_funnel(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Count the last seven days' installers and those with a same-day paywall view or trial start."""
    inputs = Inputs(spark, data_dir)
    return funnels.install_funnel(
        inputs.read("app_events"), inputs.read("revenue_events"), clock
    )


@query
def install_to_paid(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Compute the install-to-paid conversion rate for recent install cohorts at least four days old."""
    inputs = Inputs(spark, data_dir)
    return funnels.install_to_paid(
        inputs.read("app_events"), inputs.read("revenue_events"), clock
    )


@query
def kpi_daily_series(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock,
    app: int | None = None,
    lookback: int = funnels.FUNNEL_DAYS
) -> DataFrame:
    """Build gap-filled seven-day series of the six trial, funnel and install-to-paid rates."""
    inputs = Inputs(spark, data_dir)
    app_events = inputs.read("app_events")
    revenue_events = inputs.read("revenue_events")
    return series.compute_kpi_series(
        app_events, revenue_events, inputs.read("apps"), clock, app, lookback
    )


@query
def kpi_headline(
    spark: SparkSession, data_dir: str, *, clock: Clock, app: int | None = None
) -> DataFrame:
    """Return the six KPI rates and their underlying counts for today and yesterday."""
    inputs = Inputs(spark, data_dir)
    app_events = inputs.read("app_events")
    revenue_events = inputs.read("revenue_events")
    return series.kpi_headline(
        app_events, revenue_events, inputs.read("apps"), clock, app
    )


@query
def install_funnel_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day install funnel over the full history. Counts are exact, though estimates would suffice."""
    inputs = Inputs(spark, data_dir)
    return funnels.compute_funnel_history(
        inputs.read("app_events"), inputs.read("revenue_events")
    )


@query
def install_conversion_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock,
    app: int | None = None,
    lookback: int | None = None
) -> DataFrame:
    """Compute install-to-payment lag to show how many conversions `install_to_paid` misses with its four-day cutoff."""
    inputs = Inputs(spark, data_dir)
    apps = None if app is None else [app]
    app_events, revenue_events = (
        scan_events(inputs.read(table), apps=apps)
        for table in ("app_events", "revenue_events")
    )
    lags = funnels.compute_install_conversion_lag(
        app_events, revenue_events, clock, lookback
    )
    return lags if app is None else lags.filter(lags.scope == str(app))


@query
def rolling_paywall_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paywall viewers for each day over trailing 1-, 7- and 30-day windows."""
    return reach.compute_rolling_paywall_reach(
        Inputs(spark, data_dir).read("app_events")
    )


@query
def user_lifetime_value(
    spark: SparkSession, data_dir: str, *, users: Collection[str] | None = None
) -> DataFrame:
    """Compute lifetime gross, refunds and net spend per user across all apps, optionally filtered to `users`."""
    return lifetime_value.user_lifetime_value(
        Inputs(spark, data_dir).read("app_events"), users
    )


@query
def user_purchase_history(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Merge three batches, one of them late-arriving, and return each user's purchases with running lifetime value."""
    events = Inputs(spark, data_dir).read("app_events")
    table = purchase_table(spark, new_scratch_path(spark, "purchases"))
    for since, until in [
        (None, clock.day(-28)),
        (clock.day(-7), None),
        (clock.day(-28), clock.day(-7)),
    ]:
        merge_purchases(scan_events(events, since=since, until=until), table)
    return lifetime_value.with_running_totals(table.read())


@query
def lifetime_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user lifetime value quantiles by month of first purchase."""
    user_ltv = lifetime_value.user_lifetime_value(
        Inputs(spark, data_dir).read("app_events")
    )
    return lifetime_value.compute_lifetime_value_quantiles(user_ltv)
