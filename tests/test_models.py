"""Holdout evaluation and data leakage tests for the models."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from subledger.models.cohort_forecast import forecast_day_90
from subledger.models.renewal_risk import score_renewal_risk
from subledger.models.trial_conversion import score_trial_conversion
from subledger.plans.forecasts import queries
from subledger.sources.inputs import Inputs
from tests.builders import CLOCK, at, make_revenue_event, spend_page, trial
from tests.comparing import assert_same_table, values


@pytest.fixture
def inputs(spark, samples) -> Inputs:
    return Inputs(spark, str(samples / "sf0.1"))


@pytest.fixture
def events(inputs):
    return inputs.read("revenue_events")


def test_trial_conversion_meets_quality_thresholds_without_leakage(events, tmp_path):
    cutoff = at("2024-05-01")
    full_run = score_trial_conversion(events, cutoff, CLOCK, f"{tmp_path}/full")
    assert full_run.quality.rows > 1000
    assert full_run.quality.auc > 0.63
    assert full_run.quality.mean_score == pytest.approx(
        full_run.quality.positive_share, abs=0.04
    )

    censored_df = events.filter(
        (F.col("ts") < cutoff) | (F.col("name") == "initial_purchase")
    )
    censored_run = score_trial_conversion(
        censored_df, cutoff, CLOCK, f"{tmp_path}/blind"
    )
    assert_same_table(
        censored_run.scores.drop("converted"), full_run.scores.drop("converted")
    )


def test_trial_is_scored_with_no_history_and_null_features(spark, given):
    sparse_trial = trial(
        -1, product_id=None, country_code=None, paywall_id=None, purchased_at=None
    )
    scores_df = queries.trial_conversion_model(
        spark, given(revenue_events=[sparse_trial, sparse_trial]).folder
    )
    assert values(scores_df, "started_at", "converted", "probability") == [
        (at(-1), False, 0.5)
    ]


def test_renewal_risk_meets_quality_thresholds_without_leakage(events, tmp_path):
    cutoff = at("2024-06-10")
    full_run = score_renewal_risk(events, cutoff, f"{tmp_path}/full")
    assert full_run.quality.rows > 500
    assert full_run.quality.auc > 0.75
    assert full_run.quality.mean_score == pytest.approx(
        full_run.quality.positive_share, abs=0.04
    )

    censored_run = score_renewal_risk(
        events.filter(F.col("ts") < cutoff), cutoff, f"{tmp_path}/blind"
    )
    assert_same_table(
        censored_run.scores.drop("lapsed"), full_run.scores.drop("lapsed")
    )


def test_renewal_risk_eligibility_and_lapse_labels_at_window_boundaries(spark, given):
    payment_dates = {
        "first instant": ["2023-01-01", "2024-06-03", "2024-06-23T23:59"],
        "last instant": ["2024-06-09T23:59", "2024-06-24"],
        "too early": ["2024-06-02T23:59"],
        "too late": ["2024-06-10"],
    }
    payments = [
        make_revenue_event("renewal", day, 5, sub_id)
        for sub_id in payment_dates
        for day in payment_dates[sub_id]
    ]
    annual_payment = make_revenue_event(
        "renewal", "2024-06-05", 30, "annual", product_id="annual"
    )
    scores_df = queries.renewal_risk_model(
        spark, given(revenue_events=[*payments, *payments, annual_payment]).folder
    )
    expected = [("first instant", 2, False), ("last instant", 1, True)]
    assert (
        values(scores_df, "original_transaction_id", "payments", "lapsed") == expected
    )


def test_day_90_forecast_uses_only_first_week_of_cohort(spark, given):
    base_events = [
        make_revenue_event("initial_purchase", -200, 5, "old"),
        make_revenue_event("renewal", -190, 10, "old"),
        make_revenue_event("renewal", -30, 4),
    ]
    later_events = [
        make_revenue_event("renewal", -22, 99),
        make_revenue_event("renewal", -10, 99, "latecomer", install_date=at(-30)),
    ]
    for rows, expected_buyers in ((base_events, 1), (base_events + later_events, 2)):
        forecast_df = queries.cohort_d90_forecast(
            spark, given(revenue_events=rows).folder
        )
        assert values(forecast_df, "buyers", "p7", "forecast_p90") == [
            (expected_buyers, 4, 12)
        ]


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (queries.trial_conversion_model, "probability BETWEEN 0 AND 1"),
        (queries.renewal_risk_model, "risk BETWEEN 0 AND 1"),
        (queries.cohort_d90_forecast, "abs(forecast_p90) < 1e9"),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(spark, awkward_dir, query, holds):
    assert set(
        values(query(spark, awkward_dir).selectExpr(f"{holds} AS holds"), "holds")
    ) == {True}


def test_subscriber_state_forecast_applies_observed_weekly_transition_rates(
    spark, given
):
    events = [
        make_revenue_event("renewal", "2024-06-20", 5, sub_id)
        for sub_id in ("stays", "leaves")
    ]
    events += [
        make_revenue_event("expiration", "2024-06-30", sub="leaves"),
        make_revenue_event("expiration", "2024-07-01", sub="stays"),
    ]
    forecast_df = queries.subscriber_state_forecast(
        spark, given(revenue_events=events).folder
    )
    paying_counts = values(
        forecast_df.filter("state = 'paying' AND week < 3"), "expected", by="week"
    )
    assert paying_counts == [1, 0.5, 0.25]
