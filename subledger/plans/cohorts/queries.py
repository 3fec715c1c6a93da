"""Subscription reports built from lifecycle events. `app` and `plan` filter a report to a single slice."""

from pyspark.sql import DataFrame, SparkSession

from subledger.clock import Clock
from subledger.functions.lifecycle import SUBSCRIPTION_KEY
from subledger.functions.slices import ALL, PLANS, filter_slice
from subledger.operators.subscriptions import coverage, customers, paywalls, sequences
from subledger.operators.subscriptions.facts import (
    explode_facts_by_geo,
    subscription_facts,
)
from subledger.plans.catalog import query
from subledger.sources.events import scan_events
from subledger.sources.inputs import Inputs


@query
def install_anchors(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Return the install cohort, plan and paying flag for each subscription and geo."""
    facts = subscription_facts(read_lifecycle(spark, data_dir), clock, totals=False)
    return explode_facts_by_geo(facts, clock).select(
        *SUBSCRIPTION_KEY, "geo", "cohort_day", "plan", "paying"
    )


@query
def paywall_performance(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Compare paywalls by trials, payers, failed first charges, refunds and net proceeds per start."""
    return paywalls.compute_paywall_performance(
        subscription_facts(read_lifecycle(spark, data_dir), clock)
    )


@query
def billing_issue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive failed payments, with recovery status, time to recovery and amount recovered."""
    return sequences.find_billing_issue_episodes(read_lifecycle(spark, data_dir))


@query
def plan_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product changes between consecutive payments and their effect on proceeds."""
    return sequences.plan_switches(read_lifecycle(spark, data_dir))


@query
def active_subscriptions_daily(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Count subscriptions in a paid period per app and day, with gains and losses, for the last 180 days."""
    inputs = Inputs(spark, data_dir)
    return coverage.count_daily_active_subscriptions(
        inputs.read("revenue_events"), inputs.read("apps"), clock
    )


@query
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs into customers by shared subscriptions and compute each customer's net proceeds."""
    return customers.resolve_customer_identities(read_lifecycle(spark, data_dir))


def read_lifecycle(
    spark: SparkSession, data_dir: str, app: int | None = None
) -> DataFrame:
    """Read lifecycle events, optionally filtered to one app."""
    events = Inputs(spark, data_dir).read("revenue_events")
    return events if app is None else scan_events(events, apps=[app])
