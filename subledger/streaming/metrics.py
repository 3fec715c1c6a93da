"""Streaming revenue, funnel, trial and spend tables. Input may arrive out of order, and late data is always counted.

That rules out watermarks, so state grows with the history. Use the RocksDB state store on a cluster.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subledger.functions.dates import utc_date, utc_hour
from subledger.functions.lifecycle import SUBSCRIPTION_KEY, trial_status
from subledger.functions.numbers import count_where, total
from subledger.operators.ads.spend import (
    SPEND_KEY,
    aggregate_spend_by_pull,
    aggregate_spend,
)
from subledger.operators.kpis.funnels import FUNNEL_STEPS, extract_funnel_steps
from subledger.operators.subscriptions.facts import select_subscription_events
from subledger.sources.events import scan_lifecycle_events
from subledger.sources.inputs import Inputs
from subledger.sources.schemas import (
    DATE,
    LONG,
    MONEY_TOTAL,
    STRING,
    TIME,
    build_struct,
)
from subledger.storage.table import Table
from subledger.streaming.repeats import unseen_rows
from subledger.streaming.runner import Progress, stream_to_table
from subledger.streaming.sightings import (
    deduplicate_rows,
    first_seen_flag,
    with_batch_marker,
)

HOURLY_REVENUE_SCHEMA = build_struct(
    application_id=LONG,
    hour_start=TIME,
    payments=LONG,
    refunds=LONG,
    trial_starts=LONG,
    net=MONEY_TOTAL,
)
INSTALL_FUNNEL_SCHEMA = build_struct(
    application_id=LONG,
    day=DATE,
    new_users=LONG,
    paywalled_users=LONG,
    trial_users=LONG,
)
TRIAL_STATUS_SCHEMA = build_struct(
    application_id=LONG,
    original_transaction_id=STRING,
    start_day=DATE,
    status=STRING,
    status_at=TIME,
)


def hourly_revenue_table(spark: SparkSession, path: str) -> Table:
    """Return the table of payments, refunds, trial starts and net proceeds per app and UTC hour."""
    return Table(
        spark, path, HOURLY_REVENUE_SCHEMA, key=("application_id", "hour_start")
    )


def install_funnel_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the same-day install funnel per app and UTC day."""
    return Table(spark, path, INSTALL_FUNNEL_SCHEMA, key=("application_id", "day"))


def trial_status_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the status of each paywall trial."""
    return Table(spark, path, TRIAL_STATUS_SCHEMA, key=(*SUBSCRIPTION_KEY, "start_day"))


def stream_hourly_revenue(
    inputs: Inputs, table: Table, progress: Progress
) -> StreamingQuery:
    """Deduplicate charges and refunds and add them to the hourly totals."""
    events = (
        scan_lifecycle_events(inputs.stream("revenue_events"))
        .filter("moves_money")
        .select(
            "event_id",
            "application_id",
            "ts",
            "is_paid",
            "is_refund",
            "is_start",
            "in_trial",
            "net",
        )
    )

    def compute_hourly_updates(batch: DataFrame, current: DataFrame) -> DataFrame:
        increments = batch.groupBy(
            "application_id", utc_hour("ts").alias("hour_start")
        ).agg(
            count_where("is_paid").alias("payments"),
            count_where("is_refund").alias("refunds"),
            count_where("is_start AND in_trial AND NOT is_refund").alias(
                "trial_starts"
            ),
            total("net").alias("net"),
        )
        return _apply_increments(increments, current, table.key)

    return stream_to_table(
        table, deduplicate_rows(events), progress, compute_hourly_updates
    )


def stream_install_funnel(
    inputs: Inputs, table: Table, progress: Progress
) -> StreamingQuery:
    """Count each user's daily funnel steps as soon as both the step and the same-day install have arrived."""
    user_steps = (
        with_batch_marker(
            extract_funnel_steps(
                inputs.stream("app_events"), inputs.stream("revenue_events")
            )
        )
        .groupBy("application_id", "day", "app_user_id")
        .agg(*(first_seen_flag(step).alias(step) for step in FUNNEL_STEPS))
        .filter(f"installed IS NOT NULL AND ({' OR '.join(FUNNEL_STEPS)})")
        .drop("app_user_id")
    )

    def compute_daily_updates(batch: DataFrame, current: DataFrame) -> DataFrame:
        increments = batch.groupBy(*table.key).agg(
            count_where("installed").alias("new_users"),
            count_where("paywalled IS NOT NULL AND (installed OR paywalled)").alias(
                "paywalled_users"
            ),
            count_where("trialed IS NOT NULL AND (installed OR trialed)").alias(
                "trial_users"
            ),
        )
        return _apply_increments(increments, current, table.key)

    return stream_to_table(table, user_steps, progress, compute_daily_updates)


def stream_trial_status(
    inputs: Inputs, table: Table, progress: Progress
) -> StreamingQuery:
    """Upsert the trials of subscriptions with new events. An outcome that arrives before its trial is kept in state."""
    trial_events = select_subscription_events(
        inputs.stream("revenue_events"),
        once=False,
        where="is_paywall_trial OR trial_outcome IS NOT NULL",
    )
    trials = (
        trial_events.groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.collect_set(F.when(F.col("is_paywall_trial"), utc_date("ts"))).alias(
                "start_days"
            ),
            F.expr(
                "min(if(trial_outcome IS NULL, NULL, struct(trial_outcome, ts))) AS best"
            ),
        )
        .select(
            *SUBSCRIPTION_KEY,
            F.explode("start_days").alias("start_day"),
            trial_status("best.trial_outcome").alias("status"),
            F.col("best.ts").alias("status_at"),
        )
    )
    return stream_to_table(table, trials, progress)


def stream_ad_spend(inputs: Inputs, table: Table, progress: Progress) -> StreamingQuery:
    """Upsert report pages into a `spend_table`. Pages from the same pull are summed, and only a newer pull overwrites.

    Redelivered pages are deduplicated, and bodies are parsed by the tasks that read them. Label rules are reloaded for
    every batch. The table's `app_name` is not populated.
    """

    def compute_spend_updates(pages: DataFrame, current: DataFrame) -> DataFrame:
        pulls = aggregate_spend_by_pull(
            aggregate_spend(pages, inputs.read("label_rules"))
        ).withColumn("touched", F.lit(True))
        latest_updated_at = F.max("updated_at").over(Window.partitionBy(*SPEND_KEY))
        return (
            pulls.unionByName(current, allowMissingColumns=True)
            .withColumn("latest", latest_updated_at)
            .filter("updated_at = latest")
            .groupBy(*SPEND_KEY, "updated_at")
            .agg(
                F.sum("spend_usd").alias("spend_usd"),
                F.sum("source_rows").alias("source_rows"),
                F.bool_or("touched").alias("touched"),
            )
            .filter("touched")
        )

    deduplicate_pages = partial(
        unseen_rows, f"{table.path}/streamed_pages", "report_id"
    )
    return stream_to_table(
        table,
        inputs.stream("spend_reports"),
        progress,
        compute_spend_updates,
        admit=deduplicate_pages,
    )


def _apply_increments(
    increments: DataFrame, current: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Add increments to the stored totals, returning only the keys that have an increment."""
    metric_columns = [name for name in increments.columns if name not in key_columns]
    stored = current.select(*key_columns, F.struct(*metric_columns).alias("stored"))
    return increments.join(stored, list(key_columns), "left").selectExpr(
        *key_columns,
        *(f"{name} + nvl(stored.{name}, 0) AS {name}" for name in metric_columns),
    )
