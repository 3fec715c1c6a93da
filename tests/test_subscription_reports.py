"""Tests for the funnel and subscription reports, using hand-computed expected values."""

from datetime import date

import pytest

from subledger.plans import catalog
from subledger.plans.cohorts import queries as cohorts
from subledger.plans.kpis import queries as kpis
from tests.builders import app, at, make_app_event, make_revenue_event, trial
from tests.comparing import values


def test_report_requires_clock_option(spark, monkeypatch):
    monkeypatch.setattr(catalog, "_DEFAULT_OPTIONS", {})
    with pytest.raises(TypeError, match="clock"):
        kpis.trial_cohorts(spark, "unused")


def test_trial_and_install_cohorts_roll_up_to_headline_kpis(spark, given):
    events = [trial("2024-06-28", sub=user, app_user_id=user) for user in "abcd"]
    events += [
        make_revenue_event("cancellation", -2, sub="a", period_type="trial"),
        make_revenue_event(
            "renewal", 0, 0, "a", is_trial_conversion=True, app_user_id="a"
        ),
        make_revenue_event("billing_issue", -2, sub="b", period_type="TRIAL"),
        make_revenue_event("cancellation", -2, sub="c"),
        trial("2024-06-17T23:59", sub="too old"),
        make_revenue_event("initial_purchase", "2024-06-24", 0, "e", app_user_id="e"),
        make_revenue_event(
            "initial_purchase", "2024-06-23T23:59", 5, "f", app_user_id="f"
        ),
    ]
    app_events = [
        make_app_event("app_install", "2024-06-27T23:59", user)
        for user in ("a", "a", "b", "e", "f", None)
    ]
    app_events += [
        make_app_event("app_install", 0, "g"),
        make_app_event("paywall_open", 0, "g"),
    ]
    input_dir = given(
        revenue_events=events, app_events=app_events, apps=[app(1)]
    ).folder

    trials_df = kpis.trial_cohorts(spark, input_dir).filter("scope = 'all'")
    assert values(trials_df, *trials_df.columns[1:]) == [
        (date(2024, 6, 28), 4, 1, 0, 1, 0, 2, 25, 0, 25)
    ]
    paid_df = kpis.install_to_paid(spark, input_dir).filter("scope = '1'")
    assert values(paid_df, *paid_df.columns[1:]) == [(date(2024, 6, 27), 5, 2, 40)]
    headline_df = kpis.kpi_headline(spark, input_dir).filter("scope = 'all'")
    assert values(headline_df, *headline_df.columns[1:8]) == [
        ("today", 25, 0, 25, 100, 0, 40),
        ("yesterday", *[None] * 6),
    ]


def test_conversion_lag_is_measured_from_install_to_next_purchase(spark, given):
    installs = [
        make_app_event("app_install", "2024-06-17", user)
        for user in ("quick", "slow", "earlier", "never")
    ]
    purchase_times = {
        "quick": "2024-06-21T23:59",
        "slow": "2024-06-22",
        "earlier": "2024-06-16",
    }
    events = [
        make_revenue_event("initial_purchase", ts, app_user_id=user)
        for user, ts in purchase_times.items()
    ]
    lag_df = kpis.install_conversion_lag(
        spark,
        given(app_events=installs, revenue_events=events).folder,
        app=1,
        lookback=15,
    )
    expected = [
        (3, 0, 0, 0),
        (4, 1, 25, 50),
        (7, 2, 50, 100),
        (14, 2, None, None),
        (30, 2, None, None),
    ]
    assert (
        values(lag_df, "age", "paid_users", "paid_rate", "captured_pct")[3:] == expected
    )


def test_reports_track_subscription_billing_issues_plan_switch_and_country_change(
    spark, given
):
    events = [
        make_revenue_event(
            "initial_purchase", "2024-06-01", 5, expiration_at=at("2024-06-03")
        ),
        make_revenue_event("billing_issue", "2024-06-03"),
        make_revenue_event("expiration", "2024-06-03T06:00"),
        make_revenue_event("billing_issue", "2024-06-03T12:00"),
        make_revenue_event(
            "renewal",
            "2024-06-04T01:30",
            40,
            product_id="Year",
            country_code="GB",
            expiration_at=at("2024-06-06"),
        ),
        make_revenue_event("billing_issue", "2024-06-06"),
    ]
    input_dir = given(revenue_events=events, apps=[app(1)]).folder
    episodes_df = cohorts.billing_issue_episodes(spark, input_dir)
    assert values(episodes_df, "episode", "issues", "hours_to_recover") == [
        (1, 2, 25.5),
        (2, 1, None),
    ]
    switches_df = cohorts.plan_switches(spark, input_dir)
    assert values(switches_df, *switches_df.columns[1:]) == [
        ("demo.weekly", "Year", "weekly", "annual", 1, 1, 35)
    ]
    daily_df = cohorts.active_subscriptions_daily(spark, input_dir).filter(
        "day BETWEEN '2024-06-01' AND '2024-06-06'"
    )
    expected = [(1, 1, 0), (1, 0, 0), (0, 0, 1), (0, 0, 0), (1, 1, 0), (0, 0, 1)]
    assert values(daily_df, "active", "gained", "lapsed", by="day") == expected
    anchors = values(
        cohorts.install_anchors(spark, input_dir).filter("geo != 'US'"),
        "geo",
        "cohort_day",
        "plan",
    )
    assert anchors == [
        ("GB", date(2024, 6, 3), "annual"),
        ("all", date(2024, 5, 31), "weekly"),
    ]


def test_identity_resolution_is_transitive_and_ignores_placeholder_ids(spark, given):
    edges = [
        ("b", "s1"),
        ("c", "s1"),
        ("c", "s2"),
        ("Z", "s2"),
        ("Z", "0"),
        ("d", "0"),
        ("guest", "s1"),
    ]
    events = [
        make_revenue_event("renewal", -1, 1, subscription_id, app_user_id=user)
        for user, subscription_id in edges
    ]
    customers_df = cohorts.customer_identity_clusters(
        spark, given(revenue_events=events).folder
    )
    expected = [("Z", "Z", 3, 5), ("b", "Z", 3, 5), ("c", "Z", 3, 5), ("d", "d", 1, 1)]
    assert values(customers_df, *customers_df.columns) == expected
