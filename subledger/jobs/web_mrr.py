"""Daily snapshots of combined store and web recurring revenue."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from subledger.operators.mrr.supplied import (
    select_portfolio_figures,
    compute_portfolio_mrr,
)
from subledger.operators.mrr.web import HAS_PERIOD, extract_web_payments, with_web_mrr
from subledger.sources.inputs import Inputs
from subledger.sources.schemas import DATE, LONG, MONEY_TOTAL, build_struct
from subledger.storage.scratch import measured
from subledger.storage.table import Table

log = logging.getLogger(__name__)

COMBINED_MRR_SCHEMA = build_struct(
    day=DATE,
    store_mrr=MONEY_TOTAL,
    web_subscriptions=LONG,
    web_mrr=MONEY_TOTAL,
    mrr=MONEY_TOTAL,
    arr=MONEY_TOTAL,
)


@dataclass(frozen=True)
class WebMrrReport:
    """Run metrics: web payments found, payments skipped for lacking a period of at least a day, and days written."""

    payments: int
    skipped_without_period: int
    days_written: int


def combined_mrr_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily store and web recurring revenue."""
    return Table(spark, path, COMBINED_MRR_SCHEMA, key=("day",))


def sync_web_mrr(inputs: Inputs, table: Table) -> WebMrrReport:
    """Upsert every day whose figures have changed. Refunded payments are also removed from past days."""
    payments_df, n_payments, n_skipped = measured(
        extract_web_payments(
            inputs.read("billing_invoices"), inputs.read("billing_charges")
        ),
        "count(*)",
        f"count_if(NOT {HAS_PERIOD})",
    )
    daily_mrr_df = with_web_mrr(
        compute_portfolio_mrr(
            select_portfolio_figures(inputs.read("app_mrr"), inputs.read("apps"))
        ),
        payments_df,
    )
    commit = table.upsert(
        daily_mrr_df.join(table.read(), COMBINED_MRR_SCHEMA.names, "anti")
    )
    report = WebMrrReport(n_payments, n_skipped, table.rows_of(commit).count())
    log.info("%s: %s", table.path, report)
    return report
