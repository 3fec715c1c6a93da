"""Rebuild MRR from lifecycle events and reconcile it with the supplied figures.

`rebuilt_mrr` sums the active periods from `build_mrr_periods` at 00:00 UTC, and `gap` is supplied minus rebuilt MRR.
The gap is broken down by the other period parts, which a supplier may include but the rebuilt figure excludes.
The residual is reported as `unexplained`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import ceil_to_utc_date
from subledger.functions.numbers import total
from subledger.operators.mrr.periods import build_mrr_periods
from subledger.operators.mrr.supplied import aggregate_mrr_by_pull

GAP_PARTS = {
    "refunded_mrr": "refunded",
    "grace_mrr": "in_grace",
    "undated_mrr": "undated",
    "unidentified_mrr": "unidentified",
}
_PARTS = {"rebuilt_mrr": "active", **GAP_PARTS}
_KEY = ["application_id", "day"]


def compute_mrr_from_events(
    revenue_events: DataFrame, app_mrr: DataFrame, apps: DataFrame, clock: Clock
) -> DataFrame:
    """Compare rebuilt and supplied MRR for each app and day, up to today, that has a period or a supplied figure.

    Apps missing from `apps` are included. The gap is null on days without a supplied figure.
    """
    supplied_mrr = (
        aggregate_mrr_by_pull(app_mrr.filter(F.col("day") <= clock.today))
        .groupBy(*_KEY)
        .agg(F.max_by("mrr", "pulled_at").alias("supplied_mrr"))
    )
    return (
        _rebuild_daily_mrr(revenue_events, clock)
        .join(supplied_mrr, _KEY, "full")
        .join(apps.select("application_id", "app_name"), "application_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in ("subscriptions", *_PARTS)})
        .selectExpr(
            *_KEY,
            "app_name",
            "subscriptions",
            "rebuilt_mrr",
            "supplied_mrr",
            "supplied_mrr - rebuilt_mrr AS gap",
            *GAP_PARTS,
            f"gap - ({' + '.join(GAP_PARTS)}) AS unexplained",
        )
    )


def _rebuild_daily_mrr(revenue_events: DataFrame, clock: Clock) -> DataFrame:
    """Compute daily MRR as a running sum of start and end deltas, so the cost is independent of period length."""
    deltas = (
        build_mrr_periods(revenue_events)
        .withColumns(
            {
                "from_day": ceil_to_utc_date("starts_at"),
                "until_day": ceil_to_utc_date("ends_at"),
            }
        )
        .withColumn("until_day", F.least("until_day", F.lit(clock.day(1))))
        .filter("from_day < until_day")
        .selectExpr(
            "application_id",
            "part",
            "mrr",
            "stack(2, from_day, 1, until_day, -1) AS (day, sign)",
        )
        .groupBy(*_KEY)
        .agg(
            total("sign").alias("spans"),
            total("sign", "part = 'active'").alias("subscriptions"),
            *(
                total("sign * mrr", f"part = '{part}'").alias(name)
                for name, part in _PARTS.items()
            ),
        )
    )
    window = Window.partitionBy("application_id").orderBy("day")
    running_totals = {
        name: F.sum(name).over(window) for name in ("spans", "subscriptions", *_PARTS)
    }
    return (
        deltas.withColumns(running_totals | {"next_change": F.lead("day").over(window)})
        .filter("spans > 0")
        .withColumn(
            "day",
            F.expr("explode(sequence(unix_date(day), unix_date(next_change) - 1))"),
        )
        .withColumn("day", F.date_from_unix_date("day"))
    )
