"""Test trials, funnels and lifetime value against hand-computed results."""

import json
from datetime import date

import pytest

from subledger.operators.kpis import funnels
from subledger.plans.kpis import queries
from subledger.sources.inputs import Inputs
from tests.builders import CLOCK, app, make_app_event, make_revenue_event, trial
from tests.comparing import values


def test_trial_status_uses_precedence_not_event_time(spark, given):
    events = [
        trial(-5, sub="a"),
        make_revenue_event("cancellation", -4, sub="a", period_type="Trial"),
        make_revenue_event("expiration", -2, sub="a", period_type="TRIAL"),
        trial(-5, sub="b"),
        make_revenue_event("renewal", -6, sub="b", is_trial_conversion=True),
        make_revenue_event("cancellation", -1, sub="b", period_type="TRIAL"),
        trial(-5, sub="c"),
        make_revenue_event("cancellation", -4, sub="c", period_type="NORMAL"),
        trial(-5, sub="no paywall", paywall_id=0),
    ]
    outcomes = queries.trial_outcomes(
        spark, given(revenue_events=events).folder
    ).filter("scope = 'all'")
    assert values(outcomes, "status", by="original_transaction_id") == [
        "cancelled",
        "converted",
        "pending",
    ]


def test_funnel_counts_steps_within_same_day_and_scope(spark, given):
    events = [
        make_app_event("app_install", "2024-06-29T23:59", "late"),
        make_app_event("paywall_open", "2024-06-30T00:01", "late"),
        make_app_event("app_install", "2024-06-29", "two apps"),
        make_app_event("paywall_open", "2024-06-29", "two apps", application_id=2),
        *(
            make_app_event(event_name, "2024-06-29", None)
            for event_name in ("app_install", "app_install", "paywall_open")
        ),
    ]
    inputs = given(
        app_events=events, revenue_events=[trial("2024-06-29", app_user_id="late")]
    )
    funnel = queries.install_funnel(spark, inputs.folder)
    assert values(funnel, "scope", "new_users", "paywalled_users", "trial_users") == [
        ("1", 3, 0, 1),
        ("all", 3, 1, 1),
    ]


def test_single_app_daily_series_fills_missing_dates(spark, given):
    events = [trial("2024-06-28"), trial("2024-06-28", sub="other", application_id=2)]
    series = queries.kpi_daily_series(
        spark, given(revenue_events=events, apps=[app(1), app(2)]).folder, app=1
    )
    points = values(
        series.filter("metric = 'cancellation'"), "scope", "day", "denominator", "rate"
    )
    assert points == [
        *(("1", date(2024, 6, day), 0, None) for day in range(22, 28)),
        ("1", date(2024, 6, 28), 1, 0),
    ]


def test_lifetime_value_for_selected_users(spark, given):
    def make_purchase_event(event_name: str, user_id: str, price: float) -> dict:
        return make_app_event(
            event_name,
            -1,
            props=json.dumps({"original_app_user_id": user_id, "price": price}),
        )

    renewal = make_purchase_event("renewal", "a", 10)
    events = [
        renewal,
        renewal,
        make_purchase_event("initial_purchase", "a", 0),
        make_purchase_event("refund", "a", 4),
        make_purchase_event("renewal", "b", 1),
    ]
    result = queries.user_lifetime_value(
        spark, given(app_events=events).folder, users=["a", "nobody"]
    )
    assert values(result, "user_id", "gross", "total", "payment_count") == [
        ("a", 10, 6, 1)
    ]


@pytest.mark.parametrize(("funnel_days", "paid_days"), [(7, 11), (7, 5), (2, 7)])
def test_installer_counts_match_funnel_and_install_to_paid_reports(
    spark, samples, funnel_days, paid_days
):
    event_tables = [
        Inputs(spark, str(samples / "sf0.01")).read(name)
        for name in ("app_events", "revenue_events")
    ]
    counts = funnels.count_installers(*event_tables, CLOCK, funnel_days, paid_days)
    for report, metric_columns in (
        (
            funnels.install_funnel(*event_tables, CLOCK, funnel_days),
            ["paywalled_users", "trial_users"],
        ),
        (funnels.install_to_paid(*event_tables, CLOCK, paid_days), ["paid_users"]),
    ):
        columns = ["scope", "day", "new_users", *metric_columns]
        expected = sorted(report.select(columns).collect())
        assert (
            expected
            and sorted(counts.dropna(subset=metric_columns).select(columns).collect())
            == expected
        )
