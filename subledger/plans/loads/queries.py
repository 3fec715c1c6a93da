"""Each query loads one input into a new table and returns the table's contents."""

from pyspark.sql import DataFrame, SparkSession

from subledger.clock import Clock
from subledger.functions.lifecycle import SUBSCRIPTION_KEY
from subledger.jobs import facts, loads
from subledger.operators.ads.spend import build_spend_rows
from subledger.plans.catalog import query
from subledger.sources.events import open_event_table, scan_events
from subledger.sources.feeds import parse_billing_feed, parse_store_feed
from subledger.sources.inputs import Inputs
from subledger.sources.schemas import TYPED_APP_EVENTS_SCHEMA
from subledger.storage.scratch import new_scratch_path


@query
def store_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load app-store deliveries as typed rows, flagging malformed records."""
    deliveries = Inputs(spark, data_dir).read("store_feed")
    table = loads.load_feed(
        deliveries, parse_store_feed, new_scratch_path(spark, "store-events")
    )
    return table.read().selectExpr(
        "ingest_id",
        "received_at",
        "valid",
        "* EXCEPT (ingest_id, received_at, valid, body)",
    )


@query
def billing_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load billing deliveries and return their main fields, flagging malformed records."""
    deliveries = Inputs(spark, data_dir).read("billing_feed")
    table = loads.load_feed(
        deliveries, parse_billing_feed, new_scratch_path(spark, "billing-events")
    )
    return table.read().selectExpr(
        "ingest_id",
        "received_at",
        "valid",
        "envelope_id",
        "event_type",
        "object_id",
        "status",
        "customer",
        "subscription",
        "invoice",
        "currency",
        "amount_paid",
        "amount",
        "amount_refunded",
        "purchased_at_ms",
        "is_sandbox",
        "line_count",
    )


@query
def revenue_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load production lifecycle events and return a manifest by app, day and event name."""
    table = open_event_table(
        spark, new_scratch_path(spark, "revenue-events"), "revenue_events"
    )
    loads.load_revenue_events(
        Inputs(spark, data_dir).read_checked("revenue_events"), table
    )
    return loads.build_revenue_event_manifest(table.read())


@query
def app_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated production app events, extracting the user and price fields from the JSON."""
    table = open_event_table(spark, new_scratch_path(spark, "app-events"), "app_events")
    loads.load_app_events(Inputs(spark, data_dir).read_checked("app_events"), table)
    return table.read().selectExpr(*TYPED_APP_EVENTS_SCHEMA.names)


@query
def spend_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad spend report row with its app, date, country and validation status."""
    inputs = Inputs(spark, data_dir)
    return build_spend_rows(
        inputs.read("spend_reports"), inputs.read("label_rules")
    ).selectExpr(
        "report_id",
        "position",
        "pulled_at",
        "app_label",
        "application_id",
        "spend_date",
        "country_code",
        "spend_usd",
        "status",
    )


@query
def subscription_facts_merge(
    spark: SparkSession, data_dir: str, *, clock: Clock
) -> DataFrame:
    """Return the stored subscription facts after a historical load and an incremental load of the last week."""
    base_path = new_scratch_path(spark, "subscription-facts")
    event_table = open_event_table(spark, f"{base_path}/events", "revenue_events")
    fact_table = facts.facts_table(spark, f"{base_path}/facts")
    source = Inputs(spark, data_dir).read("revenue_events")
    facts.merge_load(scan_events(source, until=clock.day(-7)), event_table, fact_table)
    facts.merge_load(scan_events(source, since=clock.day(-7)), event_table, fact_table)
    return facts.read_facts(fact_table).selectExpr(
        *SUBSCRIPTION_KEY,
        "events",
        "signup_day AS start_day",
        "if(signup_day IS NULL, NULL, signup_plan) AS plan",
        "lost_day",
        "gross",
        "refunded",
        "first_refund_day",
    )
