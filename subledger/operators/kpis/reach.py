"""Distinct user counts over the full history, using mergeable sketches to avoid a shuffle by user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.dates import utc_date
from subledger.functions.slices import explode_slices
from subledger.sources.events import scan_events, with_app_user

REACH_DAYS = (1, 7, 30)

# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
HLL_SIZE_LOG2 = 14


def compute_rolling_paywall_reach(app_events: DataFrame) -> DataFrame:
    """Estimate distinct paywall viewers per scope and day over trailing 1-, 7- and 30-day windows."""
    viewers = with_app_user(scan_events(app_events, names=["paywall_open"])).filter(
        "app_user_id != ''"
    )
    daily_sketches = (
        viewers.groupBy(utc_date("ts").alias("day"), "application_id")
        .agg(F.hll_sketch_agg("app_user_id", HLL_SIZE_LOG2).alias("users"))
        .withColumn("scope", explode_slices("application_id"))
        .groupBy("scope", "day")
        .agg(F.hll_union_agg("users").alias("users"))
    )
    scope_window = Window.partitionBy("scope").orderBy(F.unix_date("day"))
    return daily_sketches.select(
        "scope",
        "day",
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg("users").over(scope_window.rangeBetween(1 - days, 0))
            ).alias(f"users_{days}d")
            for days in REACH_DAYS
        ),
    )
