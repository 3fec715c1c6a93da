"""Forecast queries. Each model trains on data before a cutoff, is evaluated on later data and logs its metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subledger.clock import Clock
from subledger.functions.slices import MARKETS, Markets, get_geo_codes
from subledger.models import (
    cohort_forecast,
    renewal_risk,
    roas_projection,
    subscriber_states,
    trial_conversion,
)
from subledger.operators.subscriptions.facts import subscription_facts
from subledger.plans.catalog import query
from subledger.plans.cohorts.queries import read_lifecycle
from subledger.sources.inputs import Inputs
from subledger.storage.scratch import new_scratch_path


@query
def trial_conversion_model(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Predict conversion probability as of trial start for trials from the current and previous two months."""
    events = read_lifecycle(spark, data_dir)
    model_path = new_scratch_path(spark, "trial-conversion-model")
    return trial_conversion.score_trial_conversion(
        events, _get_past_month_start(clock, 2), clock, model_path
    ).scores


@query
def renewal_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock,
    training_weeks: int = renewal_risk.TRAINING_WEEKS
) -> DataFrame:
    """Return each weekly subscription's predicted lapse risk as of three weeks ago and its actual outcome."""
    events = read_lifecycle(spark, data_dir)
    model_path = new_scratch_path(spark, "renewal-risk-model")
    return renewal_risk.score_renewal_risk(
        events, clock.day(-21), model_path, training_weeks
    ).scores


@query
def cohort_d90_forecast(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Forecast day-90 proceeds from first-week data for the last five months' install cohorts."""
    return cohort_forecast.forecast_day_90(
        read_lifecycle(spark, data_dir), _get_past_month_start(clock, 5), clock
    ).cohorts


@query
def subscriber_state_forecast(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Forecast unpaid, paying, billing-issue and ended subscription counts per app for the next twelve weeks."""
    return subscriber_states.forecast_subscriber_states(
        read_lifecycle(spark, data_dir), clock
    )


def _get_past_month_start(clock: Clock, months_ago: int) -> date:
    """Return the first day of the month `months_ago` months before the current one."""
    year, month = divmod(clock.today.year * 12 + clock.today.month - 1 - months_ago, 12)
    return date(year, month + 1, 1)
