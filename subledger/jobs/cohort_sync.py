"""Daily job that refreshes ad spend, then publishes every cohort report for every app and slice."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.functions.dates import utc_date
from subledger.functions.lifecycle import IS_SKEWED
from subledger.functions.slices import GEOS, MARKETS, Markets, get_geo_codes
from subledger.functions.text import sql_in
from subledger.jobs.restated import SpendSyncReport, sync_ad_spend
from subledger.operators.dedupe import crowded, deduplicate_events
from subledger.operators.snapshots import (
    GEO_REPORTS,
    PLAN_REPORTS,
    SLICE_KEY,
    snapshot_grid,
    snapshots,
)
from subledger.operators.subscriptions.facts import subscription_facts
from subledger.session import run_concurrently
from subledger.sources.events import scan_events
from subledger.sources.inputs import Inputs
from subledger.sources.schemas import (
    LOADED_MONTH_COLUMN,
    LONG,
    STRING,
    TIME,
    is_loaded,
    build_struct,
)
from subledger.storage.scratch import checkpoint_rows, measured
from subledger.storage.table import Table

log = logging.getLogger(__name__)

SNAPSHOT_SCHEMA = build_struct(
    report=STRING,
    snapshot_key=STRING,
    application_id=LONG,
    slice=STRING,
    payload=STRING,
    generated_at=TIME,
)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_IS_COMPLETE = "json_array_length(get_json_object(payload, '$.rows')) <=> row_count"


@dataclass
class SyncReport:
    """Result of a sync: the spend refresh outcome, published snapshot counts per report, and failure messages."""

    spend: SpendSyncReport | None = None
    published: Counter[str] = field(default_factory=Counter)
    failures: list[str] = field(default_factory=list)


def snapshot_table(spark: SparkSession, path: str) -> Table:
    """Open the table that holds the latest snapshot for each report, app and slice."""
    return Table(spark, path, SNAPSHOT_SCHEMA, key=("report", "snapshot_key"))


def sync_cohorts(
    inputs: Inputs,
    spend_table: Table,
    snapshot_store: Table,
    clock: Clock,
    apps_by_report: Mapping[str, Collection[int]] | None = None,
    markets: Markets = MARKETS,
) -> SyncReport:
    """Upsert ad spend, then upsert a snapshot for each report, app and slice into `snapshot_store`.

    `apps_by_report` restricts the named reports to the given apps; other reports cover all apps. A failed snapshot
    keeps its previous version and is listed in the result without blocking the others. If the spend refresh
    fails, the reports fall back to the stored spend. Spend is backfilled for any market newly added to `markets`.
    """
    if unknown_reports := sorted(
        set(apps_by_report or {}) - {*PLAN_REPORTS, *GEO_REPORTS}
    ):
        raise ValueError(f"unknown reports: {', '.join(unknown_reports)}")
    sync_report = SyncReport()
    apps = inputs.read("apps")
    geos = get_geo_codes(markets)
    grid = snapshot_grid(apps, geos)
    for report_name, app_ids in (apps_by_report or {}).items():
        grid = grid.filter(
            (F.col("report") != report_name)
            | F.col("application_id").isin(list(app_ids))
        )
    publisher = SnapshotPublisher(
        grid, inputs.read("revenue_events"), snapshot_store, clock, geos, sync_report
    )

    def refresh_spend() -> None:
        try:
            pages = inputs.read("spend_reports")
            rules = inputs.read("label_rules")
            sync_report.spend = sync_ad_spend(
                pages, rules, apps, spend_table, markets=markets
            )
        except _SPARK_ERRORS as error:
            sync_report.failures.append(f"spend: {_summarize_error(error)}")

    run_concurrently(inputs.spark, refresh_spend, publisher.prepare)
    publisher.publish(spend_table.read())
    log.log(
        logging.WARNING if sync_report.failures else logging.INFO,
        "%s: %s",
        snapshot_store.path,
        sync_report,
    )
    return sync_report


def roll_out_markets(
    inputs: Inputs,
    spend_table: Table,
    snapshot_store: Table,
    clock: Clock,
    markets: Markets,
) -> SyncReport:
    """Backfill spend for markets newly added to `markets` and publish the ad reports for every geo."""
    return sync_cohorts(
        inputs,
        spend_table,
        snapshot_store,
        clock,
        dict.fromkeys(PLAN_REPORTS, ()),
        markets,
    )


@dataclass
class SnapshotPublisher:
    """Publishes a grid of snapshots in two passes. Each pass runs as one batch and is bisected only on failure.

    `prepare` reads the events once and checkpoints them with their facts. `publish` builds every report from those.
    """

    grid: DataFrame
    revenue_events: DataFrame
    store: Table
    clock: Clock
    geos: Sequence[str] = GEOS
    report: SyncReport = field(default_factory=SyncReport)
    _ready: list[Row] = field(default_factory=list, init=False)
    _prepared: list[tuple[DataFrame, DataFrame]] = field(
        default_factory=list, init=False
    )
    _documents: list[DataFrame] = field(default_factory=list, init=False)
    _built: list[Row] = field(default_factory=list, init=False)

    def prepare(self) -> None:
        """Checkpoint each app's deduplicated events and subscription facts, skipping apps that fail."""
        get_read_error = cache(lambda: _try_step(self.revenue_events.count))
        slices = sorted(self.grid.select("application_id", "report", "slice").collect())
        self._isolate(
            slices, self._prepare, ["application_id"], lambda _: get_read_error()
        )

    def publish(self, spend: DataFrame) -> None:
        """Build the prepared snapshots, isolating failures by report, app and slice, and upsert those that succeed."""
        get_empty_build_error = cache(
            lambda report_name: _try_step(
                partial(self._build, spend, [], [report_name])
            )
        )

        def is_report_wide_failure(slices: list[Row]) -> bool:
            return len({row.report for row in slices}) == 1 and bool(
                get_empty_build_error(slices[0].report)
            )

        self._isolate(
            self._ready,
            partial(self._build, spend),
            ["report", "application_id", "slice"],
            is_report_wide_failure,
        )
        if not self._built:
            return
        if reason := _try_step(
            lambda: self.store.upsert(reduce(DataFrame.union, self._documents))
        ):
            self._record(self._built, reason)
        else:
            self.report.published.update(row.report for row in self._built)

    def _isolate(
        self,
        slices: list[Row],
        process_batch: Callable,
        split_columns: list[str],
        is_batch_wide_failure: Callable,
    ) -> None:
        """Process the slices as one batch. On failure, bisect on the first column in which they differ and retry."""
        if not slices or not (reason := _try_step(partial(process_batch, slices))):
            return
        split_column = next(
            (name for name in split_columns if len({row[name] for row in slices}) > 1),
            None,
        )
        if split_column is None or is_batch_wide_failure(slices):
            self._record(slices, reason)
            return
        values = sorted({row[split_column] for row in slices})
        pivot = values[len(values) // 2]
        self._isolate(
            [row for row in slices if row[split_column] < pivot],
            process_batch,
            split_columns,
            is_batch_wide_failure,
        )
        self._isolate(
            [row for row in slices if row[split_column] >= pivot],
            process_batch,
            split_columns,
            is_batch_wide_failure,
        )

    def _prepare(self, slices: list[Row]) -> None:
        events = scan_events(
            self.revenue_events, apps={row.application_id for row in slices}
        ).drop("app_user_id")
        if not is_loaded(events):
            events = checkpoint_rows(
                _deduplicate_and_partition_events(events).withColumn(
                    LOADED_MONTH_COLUMN, F.trunc(utc_date("ts"), "month")
                )
            )
        self._prepared.append(
            (
                events,
                checkpoint_rows(subscription_facts(events, self.clock, geos=self.geos)),
            )
        )
        self._ready += slices

    def _build(
        self, spend: DataFrame, slices: list[Row], report_names: Sequence[str] = ()
    ) -> None:
        slice_keys = [
            "",
            *(f"{row.report} {row.application_id} {row.slice}" for row in slices),
        ]
        grid = self.grid.filter(
            sql_in(f"concat_ws(' ', {', '.join(SLICE_KEY)})", slice_keys)
        )
        app_filter = F.col("application_id").isin(
            list({row.application_id for row in slices})
        )
        events, facts = (
            reduce(DataFrame.union, dfs).filter(app_filter)
            for dfs in zip(*self._prepared)
        )
        report_names = report_names or sorted({row.report for row in slices})
        documents = snapshots(
            grid,
            report_names,
            events,
            facts,
            spend.filter(app_filter),
            self.clock,
            self.geos,
        )
        documents, incomplete_keys = measured(
            documents.withColumn("is_complete", F.expr(_IS_COMPLETE)),
            "collect_list(if(is_complete, NULL, concat_ws(' ', report, application_id, slice)))",
        )
        self._documents.append(documents.filter("is_complete"))
        for row, slice_key in zip(slices, slice_keys[1:]):
            if slice_key in incomplete_keys:
                self._record([row], "the payload lacks its list of rows")
            else:
                self._built.append(row)

    def _record(self, slices: Sequence[Row], reason: str) -> None:
        self.report.failures.extend(
            f"{row.report} {row.application_id}/{row.slice}: {reason}" for row in slices
        )


def _deduplicate_and_partition_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and partition them by subscription. Skewed subscriptions stay spread across tasks."""
    string_columns = [name for name, dtype in events.dtypes if dtype == "string"]
    is_skewed = crowded(events, "original_transaction_id")
    colocated_events = deduplicate_events(
        events.filter(~is_skewed), *string_columns, gather_by="original_transaction_id"
    )
    skewed_events = deduplicate_events(events.filter(is_skewed), *string_columns)
    return colocated_events.withColumn(IS_SKEWED, F.lit(False)).unionByName(
        skewed_events.withColumn(IS_SKEWED, F.lit(True))
    )


def _try_step(step: Callable[[], object]) -> str | None:
    """Run a step and return a summary of any Spark error it raises, or None on success."""
    try:
        step()
    except _SPARK_ERRORS as error:
        return _summarize_error(error) or type(error).__name__
    return None


def _summarize_error(error: Exception) -> str:
    """Return the first line of the error message."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
