"""Supplied MRR figures, reported per series and day. Each pull restates the most recent days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import age_in_days
from subledger.functions.numbers import total
from subledger.functions.slices import explode_slices, create_portfolio_row


def select_portfolio_apps(apps: DataFrame) -> DataFrame:
    """Return the ids of the portfolio apps, which exclude web and archived apps."""
    return apps.filter("platform != 'web' AND archived_at IS NULL").select(
        "application_id"
    )


def select_portfolio_figures(app_mrr: DataFrame, apps: DataFrame) -> DataFrame:
    """Filter the supplied MRR figures to the portfolio apps."""
    return app_mrr.join(select_portfolio_apps(apps), "application_id", "left_semi")


def aggregate_mrr_by_pull(app_mrr: DataFrame) -> DataFrame:
    """Drop duplicate rows and sum MRR across series per app, day and pull."""
    return (
        app_mrr.distinct()
        .groupBy("application_id", "day", "pulled_at")
        .agg(total("mrr").alias("mrr"))
    )


def compute_portfolio_mrr(app_mrr: DataFrame) -> DataFrame:
    """Compute daily MRR and annual recurring revenue (ARR) from the latest pull that covers each day."""
    return (
        aggregate_mrr_by_pull(app_mrr)
        .groupBy("day", "pulled_at")
        .agg(
            F.expr("struct(pulled_at, sum(mrr) AS mrr, count(*) AS app_count) AS pull")
        )
        .groupBy("day")
        .agg(F.max("pull").alias("pull"))
        .selectExpr(
            "day",
            "pull.mrr",
            "12 * pull.mrr AS arr",
            "pull.app_count",
            "pull.pulled_at AS updated_at",
        )
    )


def compute_mrr_freshness(
    app_mrr: DataFrame, apps: DataFrame, clock: Clock
) -> DataFrame:
    """Compute the lag of supplied MRR in days for the portfolio and each of its apps. A one-day lag counts as fresh."""
    latest_days = app_mrr.groupBy("application_id").agg(F.max("day").alias("day"))
    return (
        select_portfolio_apps(apps)
        .join(latest_days, "application_id", "left")
        .select(explode_slices("application_id").alias("scope"), "day")
        .unionByName(create_portfolio_row(apps.sparkSession), allowMissingColumns=True)
        .groupBy("scope")
        .agg(F.max("day").alias("latest_day"))
        .withColumn("days_behind", age_in_days("latest_day", clock.today))
        .withColumn("stale", F.expr("coalesce(days_behind > 1, true)"))
    )
