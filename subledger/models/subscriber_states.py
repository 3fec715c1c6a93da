"""Markov chain forecast of subscription counts by state: unpaid, paying, troubled and ended."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import Clock, to_instant
from subledger.functions.dates import event_sort_key, weeks_since
from subledger.functions.lifecycle import SUBSCRIPTION_KEY
from subledger.functions.numbers import build_agg_columns
from subledger.operators.subscriptions.facts import select_subscription_events
from subledger.sources.events import scan_events

# Maps each state to the SQL predicate for events that trigger it. Columns encode a state as its index in this dict.
STATES = {
    "unpaid": "is_start AND NOT is_paid",
    "paying": "is_paid",
    "troubled": "name = 'billing_issue'",
    "ended": "name IN ('cancellation', 'expiration')",
}
_STATE_CODES = range(len(STATES))

OBSERVED_WEEKS = 12
FORECAST_WEEKS = 12


def forecast_subscriber_states(
    revenue_events: DataFrame,
    clock: Clock,
    observed_weeks: int = OBSERVED_WEEKS,
    forecast_weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Forecast subscription counts per app and state, from this week's Monday (week 0) through `forecast_weeks`.

    Each step applies the app's Monday-to-Monday transition probabilities, estimated over the last
    `observed_weeks`. A state with no observations is treated as absorbing.
    """
    current_counts_sql = ", ".join(
        f"DOUBLE(count_if(state = {code} AND next_state IS NULL))"
        for code in _STATE_CODES
    )
    rate_exprs = {
        f"rate_{source}_{target}": _rate(source, target)
        for source in _STATE_CODES
        for target in _STATE_CODES
    }
    step_sql = f"array_append(path, {_build_transition_sql('element_at(path, -1)')})"
    forecast_sql = f"aggregate(array_repeat(0, {forecast_weeks}), array(now), (path, week) -> {step_sql})"
    return (
        _build_state_spans(revenue_events, clock, observed_weeks)
        .groupBy("application_id")
        .agg(*build_agg_columns({"now": f"array({current_counts_sql})", **rate_exprs}))
        .selectExpr("application_id", f"posexplode({forecast_sql}) AS (week, counts)")
        .selectExpr("application_id", "week", "posexplode(counts) AS (code, expected)")
        .select(
            "application_id",
            "week",
            F.get(F.lit(list(STATES)), "code").alias("state"),
            "expected",
        )
    )


def _build_state_spans(
    revenue_events: DataFrame, clock: Clock, observed_weeks: int
) -> DataFrame:
    """Return each subscription's spans with their `state`, length in consecutive `mondays`, and `next_state`.

    Events are first reduced to the latest one per subscription before each Monday, which keeps window partitions small.
    """
    last_monday = to_instant(clock.day(-clock.today.weekday()))
    first_monday = last_monday - timedelta(weeks=observed_weeks)
    when_clauses = " ".join(
        f"WHEN {condition} THEN {code}"
        for code, condition in enumerate(STATES.values())
    )
    subscription_window = Window.partitionBy(*SUBSCRIPTION_KEY).orderBy("monday")
    return (
        select_subscription_events(
            scan_events(revenue_events, until=last_monday), once=False
        )
        .withColumn("state", F.expr(f"CASE {when_clauses} END"))
        .filter("state IS NOT NULL")
        .groupBy(
            *SUBSCRIPTION_KEY,
            F.greatest(weeks_since("ts", first_monday) + 1, F.lit(0)).alias("monday"),
        )
        .agg(F.max_by("state", event_sort_key("ts")).alias("state"))
        .select(
            "application_id",
            "state",
            F.lead("state").over(subscription_window).alias("next_state"),
            (
                F.lead("monday", 1, observed_weeks + 1).over(subscription_window)
                - F.col("monday")
            ).alias("mondays"),
        )
    )


def _rate(source: int, target: int) -> str:
    """Build the SQL aggregate over state spans for the weekly transition probability from `source` to `target`."""
    transitions = f"count_if(state = {source} AND next_state = {target})"
    self_transitions = (
        f"sum(if(state = {source}, mondays - 1, 0))" if source == target else "0"
    )
    observations = f"sum(if(state = {source}, mondays - INT(next_state IS NULL), 0))"
    return f"coalesce(try_divide({transitions} + {self_transitions}, {observations}), {int(source == target)})"


def _build_transition_sql(counts: str) -> str:
    """Build SQL that multiplies the `counts` array by the transition matrix to get next week's expected counts."""
    inflows = (
        " + ".join(
            f"{counts}[{source}] * rate_{source}_{target}" for source in _STATE_CODES
        )
        for target in _STATE_CODES
    )
    return f"array({', '.join(inflows)})"
