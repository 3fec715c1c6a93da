"""Test ad spend and return on ad spend against hand-computed results."""

import pytest
from subledger.plans.ads import queries
from tests.builders import at, rule, spend_page
from tests.comparing import values

RULES = [rule("spend", "notes", 1)]


def test_reports_restatements_and_unmapped_labels(spark, given):
    cost_by_pull_time = {
        "2024-06-21T03:59": "10",
        "2024-06-22T12:00": "10",
        "2024-06-24T03:59": "7.5",
    }
    pages = [
        spend_page(pulled_at, ("Notes", "2024-06-20", "", cost), ("Maps", "?", "", 1))
        for pulled_at, cost in cost_by_pull_time.items()
    ]
    pages.append(
        spend_page(
            "2024-06-23", ("maps", "2024-06-20", "", 1), ("maps", "2024-06-20", "", 1)
        )
    )
    data_dir = given(spend_reports=pages, label_rules=RULES).folder
    restatements = queries.spend_restatements(spark, data_dir)
    assert values(restatements, "previous_pulled_at", "change_usd", "lag_days") == [
        (at("2024-06-22T12:00"), -2.5, 3)
    ]
    unmapped_apps = queries.unmapped_spend_apps(spark, data_dir)
    assert values(unmapped_apps, "app_label", "row_count", "pulls") == [
        ("Maps", 3, 3),
        ("maps", 2, 1),
    ]
