"""Portfolio-level metrics and the daily job that publishes every app's reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from subledger.clock import Clock
from subledger.functions.dates import utc_date
from subledger.functions.slices import MARKETS, Markets, get_geo_codes
from subledger.jobs.cohort_sync import (
    SyncReport,
    roll_out_markets,
    snapshot_table,
    sync_cohorts,
)
from subledger.jobs.web_mrr import combined_mrr_table, sync_web_mrr
from subledger.operators.mrr import movements, periods, rebuilt, supplied
from subledger.plans.catalog import query
from subledger.sources.inputs import Inputs
from subledger.storage.scratch import checkpoint_rows, new_scratch_path
from subledger.storage.table import Table


@query
def mrr_freshness(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Report MRR data freshness for the portfolio and each of its apps."""
    inputs = Inputs(spark, data_dir)
    return supplied.compute_mrr_freshness(
        inputs.read("app_mrr"), inputs.read("apps"), clock
    )


@query
def web_mrr_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshots of combined app-store and web subscription MRR."""
    table = combined_mrr_table(spark, new_scratch_path(spark, "combined-mrr"))
    sync_web_mrr(Inputs(spark, data_dir), table)
    return table.read()


@query
def mrr_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring payment's MRR and its active, refunded, grace, undated or unidentified periods."""
    return periods.build_mrr_periods(Inputs(spark, data_dir).read("revenue_events"))


@query
def mrr_movements(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Compute monthly movements in each app's event-derived MRR: new, expansion, contraction, churn, reactivation."""
    return movements.compute_mrr_movements(
        periods.build_mrr_periods(Inputs(spark, data_dir).read("revenue_events")), clock
    )


@query
def mrr_from_events(
    spark: SparkSession, data_dir: str, *, clock: Clock, supplier: str = "provider_mrr"
) -> DataFrame:
    """Compute each app's daily MRR from events and its difference from `provider_mrr` or `app_mrr`."""
    inputs = Inputs(spark, data_dir)
    return rebuilt.compute_mrr_from_events(
        inputs.read("revenue_events"), inputs.read(supplier), inputs.read("apps"), clock
    )


def _require_success(report: SyncReport) -> None:
    if report.failures:
        raise RuntimeError(
            f"{len(report.failures)} parts of the run failed, first {report.failures[0]}"
        )
