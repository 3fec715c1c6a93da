"""Incrementally update the subscription facts table without rescanning old events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from subledger.functions.lifecycle import SUBSCRIPTION_KEY
from subledger.jobs.loads import load_revenue_events
from subledger.operators.dedupe import prefilter_by_batch_keys
from subledger.operators.subscriptions.facts import (
    SIGNUP_AGGREGATES,
    TOTAL_AGGREGATES,
    aggregate_subscriptions,
    build_signup_columns,
    select_subscription_events,
)
from subledger.sources.schemas import (
    BOOLEAN,
    LONG,
    MONEY_TOTAL,
    STRING,
    TIME,
    build_struct,
)
from subledger.storage.followers import get_unprocessed_changes
from subledger.storage.table import Table

# Maps each fact column to its data type and the aggregate that merges its values across batches.
_STORED_FACT_SPECS = {
    "signup_order": (DecimalType(38), "min(signup_order)"),
    "signed_up_at": (TIME, "min(signed_up_at)"),
    "signup_is_annual": (BOOLEAN, "min_by(signup_is_annual, signup_order)"),
    "first_leave_at": (TIME, "min(first_leave_at)"),
    "last_renewal_at": (TIME, "max(last_renewal_at)"),
    "first_refund_at": (TIME, "min(first_refund_at)"),
    "events": (LONG, "sum(events)"),
    "net": (MONEY_TOTAL, "sum(net)"),
    "gross": (MONEY_TOTAL, "sum(gross)"),
    "refunded": (MONEY_TOTAL, "sum(refunded)"),
}
_LOAD_FACT_AGGS = (
    SIGNUP_AGGREGATES
    | TOTAL_AGGREGATES
    | {"signup_order": "min(purchase_order) FILTER (WHERE is_start)"}
)


def facts_table(spark: SparkSession, path: str) -> Table:
    """Open the table of signup, churn and refund facts per subscription."""
    fact_types = {name: dtype for name, (dtype, _) in _STORED_FACT_SPECS.items()}
    return Table(
        spark,
        path,
        build_struct(application_id=LONG, original_transaction_id=STRING, **fact_types),
        key=SUBSCRIPTION_KEY,
    )


def read_facts(facts: Table) -> DataFrame:
    """Read the facts and add the date and plan columns needed by `churn_cohorts` and `refund_cohorts`."""
    return facts.read().withColumns(build_signup_columns())


def merge_load(batch: DataFrame, events: Table, facts: Table) -> None:
    """Append a batch of lifecycle events to the event table and merge the new ones into the facts.

    The event table deduplicates across batches, and the facts table tracks the last version it processed, so batches
    may overlap, arrive out of order, or be rerun after an interruption. Only affected subscriptions are rewritten.
    """
    load_revenue_events(batch, events)
    changes = get_unprocessed_changes(events, facts)
    new_facts = aggregate_subscriptions(
        select_subscription_events(changes.rows, once=False), _LOAD_FACT_AGGS
    )
    if changes.whole:
        facts.replace(new_facts, changes.tag)
        return
    existing_facts = prefilter_by_batch_keys(
        facts.read(), changes.rows, SUBSCRIPTION_KEY, changes.rows.count()
    )
    merged_facts = (
        new_facts.withColumn("touched", F.lit(True))
        .unionByName(existing_facts, allowMissingColumns=True)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.bool_or("touched").alias("touched"),
            *(
                F.expr(f"{merge_expr} AS {name}")
                for name, (_, merge_expr) in _STORED_FACT_SPECS.items()
            ),
        )
    )
    facts.upsert(merged_facts.filter("touched"), changes.tag)
