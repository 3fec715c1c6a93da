"""Daily incremental job for return on ad spend."""

from pyspark.sql import DataFrame

from subledger.clock import Clock
from subledger.functions.slices import MARKETS, Markets, get_geo_codes
from subledger.jobs.restated import sync_ad_spend
from subledger.operators.ads.returns import (
    cohort_proceeds_by_age,
    cohort_returns,
    return_summary,
)
from subledger.sources.inputs import Inputs
from subledger.storage.table import Table


def refresh_ad_return(
    pages: DataFrame,
    inputs: Inputs,
    spend_table: Table,
    clock: Clock,
    markets: Markets = MARKETS,
) -> DataFrame:
    """Apply the newly landed `pages` to the spend table and return its `return_summary`.

    Nothing is parsed or written if there are no new pages. Safe to rerun after an interruption.
    """
    previous_spend = spend_table.read()
    sync_ad_spend(
        pages,
        inputs.read("label_rules"),
        inputs.read("apps"),
        spend_table,
        markets=markets,
    )
    cohorts = cohort_returns(
        cohort_proceeds_by_age(
            inputs.read("revenue_events"), clock, geos=get_geo_codes(markets)
        )
    )
    return return_summary(spend_table.read(), previous_spend, cohorts, clock)
