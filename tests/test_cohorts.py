"""Test subscription facts and cohort reports against hand-computed results."""

from datetime import date

import pytest
from subledger.operators.subscriptions.facts import subscription_facts
from subledger.plans.cohorts import queries
from tests.builders import CLOCK, at, make_revenue_event
from tests.comparing import values


@pytest.fixture
def facts_of(given):
    return lambda *events: subscription_facts(
        given(revenue_events=list(events)).read("revenue_events"), CLOCK
    )


def test_loss_churn_and_active_status_use_different_definitions(facts_of):
    facts = facts_of(
        make_revenue_event("initial_purchase", -10, 5),
        make_revenue_event("cancellation", -8),
        make_revenue_event("renewal", -3, 5, expiration_at=at(4)),
        make_revenue_event("cancellation", -1),
    )
    assert values(facts, "lost_day", "churn_age", "alive") == [(None, 2, True)]


def test_renewal_in_same_second_as_cancellation_is_not_reactivation(facts_of):
    facts = facts_of(
        make_revenue_event("cancellation", "2024-06-01T10:00:00.1"),
        make_revenue_event("renewal", "2024-06-01T10:00:00.9", 5),
    )
    assert values(facts, "lost_day") == [date(2024, 6, 1)]


def test_loss_uses_event_time_and_churn_uses_purchase_time(facts_of):
    facts = facts_of(
        make_revenue_event("initial_purchase", -20, 5),
        make_revenue_event("cancellation", -10, purchased_at=at(-20)),
    )
    assert values(facts, "lost_day", "churn_age") == [(at(-10).date(), 0)]


def test_plan_and_price_come_from_earliest_event_with_purchase_time(facts_of):
    facts = facts_of(
        make_revenue_event("renewal", -9, 30, product_id="Annual", purchased_at=None),
        make_revenue_event("initial_purchase", -5, 5),
        make_revenue_event("product_change", -5, 30, product_id="Annual"),
        make_revenue_event("renewal", -1, 7),
    )
    assert values(facts, "cohort_day", "plan", "first_weekly_price") == [
        (at(-5).date(), "weekly", 5)
    ]


def test_cohort_days_follow_daylight_saving(facts_of):
    facts = facts_of(
        *(
            make_revenue_event(
                "renewal", -1, sub=str(day), install_date=at(f"2024-03-{day}T04:30")
            )
            for day in (10, 11)
        )
    )
    assert values(facts, "cohort_day") == [date(2024, 3, 9), date(2024, 3, 11)]
