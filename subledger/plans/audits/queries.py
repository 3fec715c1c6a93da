"""Read-only audit queries for delivery outcomes and cross-source reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.clock import Clock
from subledger.operators.ads.spend import aggregate_spend
from subledger.operators.labels import summarise_rule_usage
from subledger.operators.ledger import audits, twins
from subledger.operators.ledger.billing import (
    BillingLookups,
    classify_billing_events,
    join_invoices,
    with_billing_attribution,
)
from subledger.operators.ledger.deliveries import (
    IS_TRANSACTION,
    classify_billing_deliveries,
    classify_store_deliveries,
)
from subledger.operators.ledger.repair import with_repair_action
from subledger.operators.ledger.retries import find_new_transactions
from subledger.operators.ledger.schema import tag_stored_transactions
from subledger.operators.ledger.store import summarise_store_app_attribution
from subledger.operators.subscriptions import quality
from subledger.plans.catalog import query
from subledger.sources.billing_exports import build_creation_events
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.inputs import Inputs


@query
def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily deliveries by outcome: added, duplicate, skipped, owned by the other feed, or malformed."""
    inputs = Inputs(spark, data_dir)
    return audits.count_delivery_outcomes(
        _load_deliveries(inputs), _load_stored_transactions(inputs)
    )


@query
def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase-to-delivery lag quantiles per feed and week to show how late retries can arrive."""
    return audits.compute_delivery_lag_quantiles(
        _load_deliveries(Inputs(spark, data_dir))
    )


@query
def feed_outages(spark: SparkSession, data_dir: str, *, clock: Clock) -> DataFrame:
    """Find delivery gaps in each payment feed and flag those too long to be explained by chance."""
    inputs = Inputs(spark, data_dir)
    store, billing = (
        inputs.read(f"{feed}_feed").withColumn("feed", F.lit(feed))
        for feed in ("store", "billing")
    )
    return audits.detect_feed_outages(store.unionByName(billing), clock)


@query
def double_counted_web_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify imported web payments as duplicates of legacy rows or distinct sales that a purge would lose."""
    return twins.find_duplicate_web_sales(Inputs(spark, data_dir).read("stored_ledger"))


@query
def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unexpected, duplicate or misvalued web payments and refunds after applying the billing feed."""
    inputs = Inputs(spark, data_dir)
    stored = _load_stored_transactions(inputs)
    deliveries = classify_billing_deliveries(
        parse_billing_feed(inputs.read("billing_feed"))
    ).filter(IS_TRANSACTION)
    ledger = stored.unionByName(
        find_new_transactions(deliveries, stored), allowMissingColumns=True
    )
    return audits.reconcile_billing(
        inputs.read("billing_invoices"), inputs.read("billing_charges"), ledger
    )


@query
def warehouse_ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lifecycle payments and refunds that were never delivered to the ledger, e.g. due to an outage."""
    inputs = Inputs(spark, data_dir)
    stored = _load_stored_transactions(inputs)
    new_rows = find_new_transactions(
        _load_deliveries(inputs).filter(IS_TRANSACTION), stored
    )
    ledger = stored.unionByName(
        join_invoices(new_rows, inputs.read("billing_invoices")),
        allowMissingColumns=True,
    )
    return audits.find_warehouse_gaps(inputs.read("revenue_events"), ledger)


@query
def revenue_event_quality(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Profile each app's lifecycle events for data quality issues that distort the cohort reports."""
    return quality.profile_revenue_event_quality(
        Inputs(spark, data_dir).read("revenue_events"), clock
    )


@query
def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows labelled by each rule and flag rules shadowed by an earlier one."""
    inputs = Inputs(spark, data_dir)
    lookups = BillingLookups.read(inputs)
    rules = lookups.rules
    export_events = classify_billing_events(
        build_creation_events(lookups.invoices, inputs.read("billing_charges"))
    )
    matches_by_rule_set = {
        "store": (
            summarise_store_app_attribution(
                parse_store_feed(inputs.read("store_feed")), rules
            ),
            "deliveries",
        ),
        "billing": (
            with_billing_attribution(export_events, lookups).filter(
                "stated_app_name IS NULL"
            ),
            "1",
        ),
        "price": (
            with_repair_action(inputs.read("stored_ledger"), rules).filter(
                "action = 'relabel'"
            ),
            "1",
        ),
        "spend": (aggregate_spend(inputs.read("spend_reports"), rules), "source_rows"),
    }
    usage_summaries = (
        summarise_rule_usage(
            rules, rule_set, matches.selectExpr("rule_id", f"{count_expr} AS rows")
        )
        for rule_set, (matches, count_expr) in matches_by_rule_set.items()
    )
    return reduce(DataFrame.unionByName, usage_summaries)


def _load_deliveries(inputs: Inputs) -> DataFrame:
    store = classify_store_deliveries(parse_store_feed(inputs.read("store_feed")))
    return store.unionByName(
        classify_billing_deliveries(parse_billing_feed(inputs.read("billing_feed")))
    )


def _load_stored_transactions(inputs: Inputs) -> DataFrame:
    return tag_stored_transactions(inputs.read("stored_ledger"))
