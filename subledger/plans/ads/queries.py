"""Queries for ad spend and return on ad spend.

`app` and `geo` filter a report to a single slice, and `markets` lists the countries reported as separate geos. If
`spend_path` is set, spend is read from the table the spend sync maintains there instead of parsed from report pages.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.clock import Clock, to_instant
from subledger.functions.slices import MARKETS, Markets, get_geo_codes, filter_slice
from subledger.jobs.ad_return import refresh_ad_return
from subledger.operators.ads import acquisition, spend
from subledger.operators.subscriptions.facts import subscription_facts
from subledger.plans.catalog import query
from subledger.plans.cohorts.queries import read_lifecycle
from subledger.sources.inputs import Inputs
from subledger.storage.scratch import new_scratch_path


@query
def unmapped_spend_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app labels in ad cost reports whose spend is skipped because no mapping rule matches them."""
    return spend.find_unmapped_spend_apps(_load_spend_totals(spark, data_dir))


@query
def spend_restatements(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Return every restatement of daily ad spend, showing how long the figures take to stabilize."""
    return spend.find_spend_restatements(
        spend.aggregate_spend_by_pull(_load_spend_totals(spark, data_dir)), clock.zone
    )


def _load_spend_totals(
    spark: SparkSession, data_dir: str, markets: Markets = MARKETS
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return spend.aggregate_spend(
        inputs.read("spend_reports"), inputs.read("label_rules"), markets
    )
