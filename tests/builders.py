"""Builders for input table rows. All IDs, names and amounts are synthetic test data."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from subledger.clock import Clock, to_instant
from subledger.sources.schemas import INPUT_TABLE_SCHEMAS

# The reporting time of the sample tables.
CLOCK = Clock("2024-07-01T12:00:00Z")

_ids = count(1)


def at(when: float | str | datetime) -> datetime:
    """Convert a timestamp, or an offset in days from the reporting time, to a datetime."""
    return (
        CLOCK.as_of + timedelta(days=when)
        if isinstance(when, int | float)
        else to_instant(when)
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the input table's schema. Missing columns are null."""
    schema = to_arrow_schema(INPUT_TABLE_SCHEMAS[table])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for table in INPUT_TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_tables(data_dir: Path | str) -> dict[str, list[dict]]:
    """Read the rows of all input tables in a directory, keyed by table name."""
    return {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in INPUT_TABLE_SCHEMAS
    }


def make_revenue_event(
    name: str, when, amount: float = 0, sub: str | None = "s1", **fields
) -> dict:
    """Build a lifecycle event for a weekly US subscription."""
    return {
        "event_id": next(_ids),
        "application_id": 1,
        "original_transaction_id": sub,
        "app_user_id": "u1",
        "name": name,
        "ts": at(when),
        "purchased_at": at(when),
        "product_id": "demo.weekly",
        "period_type": "NORMAL",
        "country_code": "US",
        "price": amount,
        "proceeds": amount,
        "is_sandbox": False,
    } | fields


def trial(when, **fields) -> dict:
    """Build a paywall trial start event."""
    return make_revenue_event(
        "initial_purchase", when, **({"period_type": "TRIAL", "paywall_id": 7} | fields)
    )


def refund(when, amount: float, **fields) -> dict:
    """Build a refund event. The source reports refunds as cancellations."""
    return make_revenue_event("cancellation", when, -amount, is_refund=True, **fields)


def make_app_event(name: str, when, user: str | None = "u1", **fields) -> dict:
    """Build a user behaviour event."""
    meta = json.dumps({"appUserId": user})
    row = {
        "event_id": next(_ids),
        "application_id": 1,
        "ts": at(when),
        "is_sandbox": False,
        "name": name,
    }
    return row | {"meta": meta} | fields


def delivery(body: dict | str | None, when=-1) -> dict:
    """Build a webhook delivery for the store or billing feed."""
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {"ingest_id": next(_ids), "received_at": at(when), "body": payload}


def make_store_delivery(
    kind: str | None, when=-1, price: float | str = 0, **data
) -> dict:
    """Build an app store webhook delivery received at its purchase time."""
    defaults = {
        "originalTransactionId": "s1",
        "purchasedAt": int(at(when).timestamp() * 1000),
        "price": price,
    }
    return delivery({"type": kind, "data": defaults | data}, when)


def make_billing_delivery(kind: str, billing_object: dict, when=-1) -> dict:
    """Build a billing webhook delivery that wraps an invoice or charge."""
    return delivery(
        {
            "id": f"e{next(_ids)}",
            "type": kind,
            "livemode": True,
            "data": {"object": billing_object},
        },
        when,
    )


def invoice(key: str, cents: int, when=-1, **fields) -> dict:
    """Build a paid invoice."""
    return {
        "id": key,
        "created": int(at(when).timestamp()),
        "status": "paid",
        "amount_paid": cents,
    } | fields


def charge(key: str, cents: int, when=-1, **fields) -> dict:
    """Build a successful charge."""
    return {
        "id": key,
        "created": int(at(when).timestamp()),
        "status": "succeeded",
        "amount": cents,
    } | fields


def ledger_row(kind: str, when, price: float = 0, **fields) -> dict:
    """Build a ledger row as persisted from the store feed."""
    return {
        "ingest_id": next(_ids),
        "transaction_type": kind,
        "received_at": at(when),
        "purchased_at_ms": int(at(when).timestamp() * 1000),
        "original_transaction_id": "s1",
        "app_name": "Notes",
        "store": "APP_STORE",
        "environment": "PRODUCTION",
        "currency": "USD",
        **dict.fromkeys(("price", "proceeds", "price_local"), price),
        **dict.fromkeys(("product_id", "country_code", "app_user_id"), ""),
        **dict.fromkeys(("is_sandbox", "is_trial_conversion"), False),
    } | fields


def rule(
    rule_set: str, keyword: str, target: str | int | None, kind: str = "contains"
) -> dict:
    """Build a label rule. Rules created earlier take precedence."""
    target_field = {"application_id" if rule_set == "spend" else "app_name": target}
    return {
        "rule_id": next(_ids),
        "rule_set": rule_set,
        "match_kind": kind,
        "keyword": keyword,
    } | target_field


def app(application_id: int, name: str = "Notes", **fields) -> dict:
    """Build a row for an active app."""
    return {
        "application_id": application_id,
        "app_name": name,
        "platform": "ios",
    } | fields


def spend_page(pulled_at, *costs: tuple) -> dict:
    """Build an ad spend report page from (label, day, country, cost) tuples."""
    rows = [
        dict(zip(("app", "day", "country", "network_cost"), cost)) for cost in costs
    ]
    return {
        "report_id": next(_ids),
        "pulled_at": at(pulled_at),
        "body": json.dumps({"rows": rows}),
    }


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid data so that any job that reads them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"unreadable")
