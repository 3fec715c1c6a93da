"""Scans of the two event tables. Reports only ever see production rows."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from subledger.clock import Instant, to_instant
from subledger.functions.dates import utc_date
from subledger.functions.lifecycle import with_event_flags
from subledger.functions.payloads import json_field, with_parsed_json
from subledger.sources.schemas import (
    LOADED_MONTH_COLUMN,
    LOADED_TABLE_SCHEMAS,
    MONEY_TOTAL,
    STRING,
    is_loaded,
    build_struct,
)
from subledger.storage.table import Table

APP_EVENT_META_SCHEMA = build_struct(appUserId=STRING)
APP_EVENT_PROPS_SCHEMA = build_struct(original_app_user_id=STRING, price=MONEY_TOTAL)


def open_event_table(spark: SparkSession, path: str, table_name: str) -> Table:
    """Open the loaded `app_events` or `revenue_events` table: deduplicated production rows, partitioned by month."""
    return Table(
        spark,
        path,
        LOADED_TABLE_SCHEMAS[table_name],
        partition_by=(LOADED_MONTH_COLUMN,),
    )


def scan_events(
    events: DataFrame,
    *,
    apps: Collection[int] | None = None,
    names: Collection[str] | None = None,
    since: Instant | None = None,
    until: Instant | None = None,
) -> DataFrame:
    """Filter production events by app, event name and the half-open time range [`since`, `until`).

    `events` is a raw or loaded table of lifecycle or behaviour events. All filters are pushed down to the
    file scan, and on a loaded table the time range also prunes monthly partitions.
    """
    is_partitioned = is_loaded(events)
    events = events.filter("NOT is_sandbox")
    if apps is not None:
        events = events.filter(F.col("application_id").isin(list(apps)))
    if names is not None:
        events = events.filter(F.col("name").isin(list(names)))
    if since is not None:
        since = to_instant(since)
        events = events.filter(F.col("ts") >= since)
        if is_partitioned:
            events = events.filter(
                F.col(LOADED_MONTH_COLUMN) >= since.date().replace(day=1)
            )
    if until is not None:
        until = to_instant(until)
        events = events.filter(F.col("ts") < until)
        if is_partitioned:
            events = events.filter(F.col(LOADED_MONTH_COLUMN) <= until.date())
    return events


def scan_lifecycle_events(
    revenue_events: DataFrame,
    *,
    since: Instant | None = None,
    until: Instant | None = None,
) -> DataFrame:
    """Return production lifecycle events in a time range, with the columns added by `with_event_flags`."""
    return with_event_flags(scan_events(revenue_events, since=since, until=until))


def with_app_user(app_events: DataFrame) -> DataFrame:
    """Add `app_user_id` from the JSON in `meta`, defaulting to ''. No-op for a loaded table."""
    if is_loaded(app_events):
        return app_events
    return with_parsed_json(app_events, "meta", APP_EVENT_META_SCHEMA).selectExpr(
        "* EXCEPT (doc)",
        "doc IS NOT NULL AS meta_valid",
        f"coalesce({json_field('doc', APP_EVENT_META_SCHEMA, 'appUserId')}, '') AS app_user_id",
    )


def with_purchase_columns(app_events: DataFrame) -> DataFrame:
    """Add the buyer ID and `price` from the JSON in `props`, defaulting to '' and 0. No-op for a loaded table.

    A price with more than 22 integer digits overflows and becomes null.
    """
    if is_loaded(app_events):
        return app_events
    price_sql = partial(json_field, "doc", APP_EVENT_PROPS_SCHEMA, "price")
    return with_parsed_json(app_events, "props", APP_EVENT_PROPS_SCHEMA).selectExpr(
        "* EXCEPT (doc)",
        "doc IS NOT NULL AS props_valid",
        f"coalesce({json_field('doc', APP_EVENT_PROPS_SCHEMA, 'original_app_user_id')}, '') AS original_app_user_id",
        f"if({price_sql(DoubleType())} IS NULL, 0, {price_sql()}) AS price",
    )


def parse_app_events(app_events: DataFrame) -> DataFrame:
    """Parse the JSON of production behaviour events into typed columns; `bad_json` flags malformed JSON."""
    parsed = with_purchase_columns(with_app_user(scan_events(app_events)))
    bad_json_sql = "(meta IS NOT NULL AND NOT meta_valid) OR (props IS NOT NULL AND NOT props_valid)"
    return parsed.withColumns(
        {"day": utc_date("ts"), "bad_json": F.expr(bad_json_sql)}
    ).drop("meta", "props", "meta_valid", "props_valid")
