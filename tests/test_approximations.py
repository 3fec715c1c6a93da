"""Test approximate distinct counts and quantiles against exact results."""

from collections import defaultdict
from statistics import fmean

import pytest

from subledger.operators.kpis.funnels import compute_funnel_history
from subledger.plans.audits.queries import delivery_lag_quantiles
from subledger.plans.catalog import build_equivalent_sql
from subledger.plans.kpis.queries import (
    install_funnel_approx,
    lifetime_value_quantiles,
    rolling_paywall_reach,
)
from tests.comparing import connect_duckdb, normalize_result


def query_exact_rows(query_name: str, data_dir: str) -> list[tuple]:
    return normalize_result(
        connect_duckdb(data_dir).sql(build_equivalent_sql(query_name))
    )[1]


def assert_quantile(
    estimate: float, probability: float, observations: list[float]
) -> None:
    assert estimate in observations
    assert sum(value < estimate for value in observations) <= (
        probability + 0.005
    ) * len(observations)
    assert sum(value <= estimate for value in observations) >= (
        probability - 0.005
    ) * len(observations)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (install_funnel_approx, "exact_funnel"),
        (rolling_paywall_reach, "exact_paywall_reach"),
    ],
)
def test_distinct_user_counts_are_within_five_percent(spark, data_dir, query, exact):
    for approx_row, exact_row in zip(
        normalize_result(query(spark, data_dir))[1],
        query_exact_rows(exact, data_dir),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
        assert [count == 0 for count in approx_row[2:]] == [
            count == 0 for count in exact_row[2:]
        ]


def test_small_intersection_of_large_funnel_steps_is_accurate(spark, given):
    events = spark.range(600_000).selectExpr(
        "1L AS application_id",
        "timestamp_seconds(0) AS ts",
        "false AS is_sandbox",
        "if(id < 300000, 'app_install', 'paywall_open') AS name",
        "to_json(struct(STRING(id % 599997) AS appUserId)) AS meta",
    )
    assert normalize_result(
        compute_funnel_history(events, given().read("revenue_events"))
    )[1][0][2:] == (300_000, 3, 0)


def test_lifetime_value_quantiles(spark, data_dir):
    totals_by_cohort = defaultdict(list)
    for _, _, _, total, _, first_seen, _ in query_exact_rows(
        "user_lifetime_value", data_dir
    ):
        for cohort in ("all", f"{first_seen:%Y-%m}"):
            totals_by_cohort[cohort].append(total)
    rows = normalize_result(lifetime_value_quantiles(spark, data_dir))[1]
    assert [row[0] for row in rows] == sorted(totals_by_cohort)
    for cohort, user_count, mean, *estimates in rows:
        assert (user_count, mean) == (
            len(totals_by_cohort[cohort]),
            pytest.approx(fmean(totals_by_cohort[cohort])),
        )
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, probability, totals_by_cohort[cohort])


def test_delivery_lag_quantiles(spark, data_dir):
    lags_by_feed_week = defaultdict(list)
    for feed, week, lag in query_exact_rows("delivery_lags", data_dir):
        lags_by_feed_week[feed, week].append(lag)
    rows = normalize_result(delivery_lag_quantiles(spark, data_dir))[1]
    assert {row[:2] for row in rows} == set(lags_by_feed_week)
    for feed, week, delivery_count, *estimates, max_lag in rows:
        assert (delivery_count, max_lag) == (
            len(lags_by_feed_week[feed, week]),
            max(lags_by_feed_week[feed, week]),
        )
        for estimate, probability in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_quantile(estimate, probability, lags_by_feed_week[feed, week])
