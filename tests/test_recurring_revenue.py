"""Tests for provider-reported monthly recurring revenue (MRR) and MRR computed from events."""

from datetime import timedelta

from pyspark.sql import functions as F
from subledger.jobs.web_mrr import WebMrrReport, combined_mrr_table, sync_web_mrr
from subledger.operators.mrr.periods import DAYS_PER_MONTH, GRACE_DAYS
from subledger.plans.portfolio.queries import (
    mrr_freshness,
    mrr_from_events,
    mrr_movements,
    mrr_periods,
)
from tests.builders import app, at, charge, make_revenue_event, invoice, refund
from tests.comparing import values


def make_mrr_row(application_id: int, pulled_day: int, day: int, mrr: float) -> dict:
    ids = {"series_id": application_id, "application_id": application_id}
    return ids | {"pulled_at": at(pulled_day), "day": at(day).date(), "mrr": mrr}


def test_mrr_from_events_computes_daily_components_and_gap_to_provider(spark, given):
    def make_weekly_renewal(start: int, daily_rate: int, sub_id: str | None) -> dict:
        return make_revenue_event(
            "renewal", start, 7 * daily_rate, sub_id, expiration_at=at(start + 7)
        )

    duplicate_event = make_weekly_renewal(-40, 1, "upgraded")
    events = [
        duplicate_event,
        duplicate_event,
        make_weekly_renewal(-37, 2, "upgraded"),
        make_weekly_renewal(-40, 4, "refunded"),
        refund(-38, 28, sub="refunded"),
        make_weekly_renewal(-40, 8, "failed"),
        make_revenue_event("billing_issue", -33, sub="failed"),
        make_weekly_renewal(-40, 16, None),
        make_weekly_renewal(-39, 16, "0"),
        make_revenue_event("renewal", -40, 7 * 32, "no expiry"),
        make_revenue_event("non_renewing_purchase", -40, 99, "one-off"),
    ]
    provider_rows = [make_mrr_row(1, -2, -35, 1), make_mrr_row(1, -1, -35, 3000)]
    result_df = mrr_from_events(
        spark, given(revenue_events=events, provider_mrr=provider_rows).folder
    ).checkpoint()

    # Events occur at noon, so each interval covers the midnights of the days in (start, end].
    intervals_by_column = {
        "rebuilt_mrr": [(-40, -37, 1), (-37, -30, 2), (-40, -38, 4), (-40, -33, 8)],
        "refunded_mrr": [(-38, -33, 4)],
        "grace_mrr": [(-33, -33 + GRACE_DAYS, 8)],
        "unidentified_mrr": [(-40, -33, 16), (-39, -32, 16)],
        "undated_mrr": [(-40, -33, 32)],
    }
    for column, intervals in intervals_by_column.items():
        expected_daily_rates = [
            sum(rate for start, end, rate in intervals if start < day <= end)
            for day in range(-39, -16)
        ]
        assert [
            round(mrr / DAYS_PER_MONTH) for mrr in values(result_df, column, by="day")
        ] == expected_daily_rates, column
    reconciliation_df = result_df.filter("supplied_mrr IS NOT NULL")
    assert values(
        reconciliation_df, "subscriptions", "rebuilt_mrr", "gap", "unexplained"
    ) == [(2, 304.38, 2695.62, 625.87)]


def test_mrr_from_yesterday_is_fresh_and_older_or_missing_mrr_is_stale(spark, given):
    mrr_rows = [
        make_mrr_row(1, -1, -1, None),
        make_mrr_row(2, -1, -2, 5),
        make_mrr_row(4, 0, 0, 5),
    ]
    input_dir = given(
        app_mrr=mrr_rows, apps=[app(1), app(2), app(3), app(4, platform="web")]
    ).folder
    expected = [("1", 1, False), ("2", 2, True), ("3", None, True), ("all", 1, False)]
    assert (
        values(mrr_freshness(spark, input_dir), "scope", "days_behind", "stale")
        == expected
    )


def test_mrr_period_components_at_boundaries(spark, given):
    events = [
        make_revenue_event(
            "renewal",
            -50,
            60,
            "bad expiry",
            product_id="annual",
            expiration_at=at(-49.001),
        ),
        make_revenue_event("renewal", -45, 1, "one day", expiration_at=at(-44)),
        refund(-45, 1, sub="one day"),
        make_revenue_event("renewal", -40, 7, "failed", expiration_at=at(-33)),
        make_revenue_event("billing_issue", -32, sub="failed"),
        make_revenue_event("expiration", -30, sub="failed"),
    ]
    assert values(
        mrr_periods(spark, given(revenue_events=events).folder),
        "starts_at",
        "ends_at",
        "part",
        "mrr",
    ) == [
        (at(-50), at(315), "undated", 5),
        (at(-45), at(-44), "refunded", 30.44),
        (at(-40), at(-33), "active", 30.44),
        (at(-32), at(-30), "in_grace", 30.44),
    ]


def test_mrr_movements_cover_full_subscription_lifecycle(spark, given):
    def make_monthly_renewal(start: str, price: int) -> dict:
        return make_revenue_event(
            "renewal",
            start,
            price,
            expiration_at=at(start) + timedelta(days=DAYS_PER_MONTH),
        )

    events = [
        make_monthly_renewal("2024-01-31", 10),
        make_monthly_renewal("2024-03-01", 15),
        make_monthly_renewal("2024-03-30", 4),
        make_monthly_renewal("2024-06-15", 8),
    ]
    movements_df = mrr_movements(spark, given(revenue_events=events).folder)
    assert values(
        movements_df.withColumn("month", F.month("month")), *movements_df.columns[1:]
    ) == [
        (1, 0, 10, 0, 0, 0, 0, 10, 1, 0, 0),
        (2, 10, 0, 5, 0, 0, 0, 15, 0, 0, 0),
        (3, 15, 0, 0, 11, 0, 0, 4, 0, 0, 0),
        (4, 4, 0, 0, 0, 4, 0, 0, 0, 0, 1),
        (6, 0, 0, 0, 0, 0, 8, 8, 0, 1, 0),
    ]


def test_late_refund_restates_historical_web_mrr(spark, given, tmp_path):
    def make_subscription_invoice(invoice_id: str, start: str, end: str) -> dict:
        period = {
            "starts": int(at(start).timestamp()),
            "ends": int(at(end).timestamp()),
        }
        return invoice(
            invoice_id,
            1600,
            subscription=invoice_id,
            lines={"data": [{"period": period}]},
        )

    invoices = [
        make_subscription_invoice("in_1", "2024-06-28", "2024-06-30"),
        make_subscription_invoice("too short", "2024-06-29", "2024-06-29T23:59"),
    ]
    plan_charge = charge("ch_1", 3000, "2024-06-29T00:01", metadata={"plan": "Monthly"})
    tables = {
        "billing_invoices": invoices,
        "app_mrr": [make_mrr_row(1, 0, day, 100) for day in (-3, -1)],
        "apps": [app(1)],
    }
    table = combined_mrr_table(spark, str(tmp_path))
    assert sync_web_mrr(
        given(billing_charges=[plan_charge], **tables), table
    ) == WebMrrReport(3, 1, 2)
    assert values(table.read(), "web_subscriptions", "mrr", by="day") == [
        (1, 343.5),
        (1, 130.44),
    ]

    refunded_charge = charge("ch_2", 1600, invoice="in_1", refunded=True)
    assert (
        sync_web_mrr(
            given(billing_charges=[plan_charge, refunded_charge], **tables), table
        ).days_written
        == 1
    )
    assert values(table.read(), "arr", by="day") == [1200, 1565.28]
