"""Schemas of the input tables. Nothing is inferred from the data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampType()
MONEY = DecimalType(18, 6)
MONEY_TOTAL = DecimalType(28, 6)


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `bases`, followed by the given nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from `df`, or raise a ValueError listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("input does not match its schema: " + "; ".join(mismatches))
    return df.select(*schema.names)


REVENUE_EVENTS_SCHEMA = build_struct(
    event_id=LONG,
    application_id=LONG,
    original_transaction_id=STRING,
    app_user_id=STRING,
    name=STRING,
    ts=TIME,
    purchased_at=TIME,
    install_date=TIME,
    expiration_at=TIME,
    product_id=STRING,
    period_type=STRING,
    paywall_id=LONG,
    country_code=STRING,
    cancel_reason=STRING,
    price=MONEY,
    proceeds=MONEY,
    is_sandbox=BOOLEAN,
    is_refund=BOOLEAN,
    is_trial_conversion=BOOLEAN,
)

APP_EVENTS_SCHEMA = build_struct(
    event_id=LONG,
    application_id=LONG,
    ts=TIME,
    is_sandbox=BOOLEAN,
    name=STRING,
    meta=STRING,
    props=STRING,
)

# One raw webhook request from either payment feed.
DELIVERIES_SCHEMA = build_struct(ingest_id=LONG, received_at=TIME, body=STRING)

BILLING_METADATA_SCHEMA = build_struct(
    origin_app_id=STRING,
    app_id=STRING,
    account_uid=STRING,
    app_user_id=STRING,
    handle=STRING,
    offer_kind=STRING,
    plan=STRING,
)

INVOICE_LINE_SCHEMA = build_struct(
    price=build_struct(id=STRING, product=STRING),
    plan=build_struct(id=STRING, product=STRING, trial_period_days=INT),
    period=build_struct(starts=LONG, ends=LONG),
)

_BILLING_COMMON_FIELDS = build_struct(
    id=STRING,
    created=LONG,
    livemode=BOOLEAN,
    status=STRING,
    customer=STRING,
    currency=STRING,
    metadata=BILLING_METADATA_SCHEMA,
)
_INVOICE_ONLY_FIELDS = build_struct(
    subscription=STRING,
    amount_paid=LONG,
    billing_reason=STRING,
    account_country=STRING,
    subscription_details=build_struct(metadata=BILLING_METADATA_SCHEMA),
    lines=build_struct(data=ArrayType(INVOICE_LINE_SCHEMA)),
)
_CHARGE_ONLY_FIELDS = build_struct(
    invoice=STRING,
    amount=LONG,
    amount_refunded=LONG,
    refunded=BOOLEAN,
    description=STRING,
    billing_details=build_struct(address=build_struct(country=STRING)),
)

BILLING_INVOICES_SCHEMA = build_struct(_BILLING_COMMON_FIELDS, _INVOICE_ONLY_FIELDS)
BILLING_CHARGES_SCHEMA = build_struct(_BILLING_COMMON_FIELDS, _CHARGE_ONLY_FIELDS)
BILLING_OBJECT_SCHEMA = build_struct(
    _BILLING_COMMON_FIELDS, _INVOICE_ONLY_FIELDS, _CHARGE_ONLY_FIELDS
)
BILLING_PRODUCTS_SCHEMA = build_struct(id=STRING, name=STRING)

STORED_LEDGER_SCHEMA = build_struct(
    ingest_id=LONG,
    event_type=STRING,
    transaction_type=STRING,
    app_name=STRING,
    product_id=STRING,
    price=MONEY,
    proceeds=MONEY,
    price_local=MONEY,
    currency=STRING,
    store=STRING,
    environment=STRING,
    country_code=STRING,
    received_at=TIME,
    purchased_at_ms=LONG,
    is_trial_conversion=BOOLEAN,
    app_user_id=STRING,
    original_transaction_id=STRING,
    is_sandbox=BOOLEAN,
    dedupe_key=STRING,
    backfilled=BOOLEAN,
)

SPEND_REPORTS_SCHEMA = build_struct(report_id=LONG, pulled_at=TIME, body=STRING)
APP_MRR_SCHEMA = build_struct(
    series_id=LONG, application_id=LONG, pulled_at=TIME, day=DATE, mrr=MONEY
)
APPS_SCHEMA = build_struct(
    application_id=LONG, app_name=STRING, platform=STRING, archived_at=TIME
)
LABEL_RULES_SCHEMA = build_struct(
    rule_id=LONG,
    rule_set=STRING,
    match_kind=STRING,
    keyword=STRING,
    app_name=STRING,
    application_id=LONG,
)

INPUT_TABLE_SCHEMAS = {
    "app_events": APP_EVENTS_SCHEMA,
    "app_mrr": APP_MRR_SCHEMA,
    "apps": APPS_SCHEMA,
    "billing_charges": BILLING_CHARGES_SCHEMA,
    "billing_feed": DELIVERIES_SCHEMA,
    "billing_invoices": BILLING_INVOICES_SCHEMA,
    "billing_products": BILLING_PRODUCTS_SCHEMA,
    "label_rules": LABEL_RULES_SCHEMA,
    "provider_mrr": APP_MRR_SCHEMA,
    "revenue_events": REVENUE_EVENTS_SCHEMA,
    "spend_reports": SPEND_REPORTS_SCHEMA,
    "store_feed": DELIVERIES_SCHEMA,
    "stored_ledger": STORED_LEDGER_SCHEMA,
}

TYPED_APP_EVENTS_SCHEMA = build_struct(
    event_id=LONG,
    application_id=LONG,
    name=STRING,
    ts=TIME,
    day=DATE,
    app_user_id=STRING,
    original_app_user_id=STRING,
    price=MONEY_TOTAL,
    bad_json=BOOLEAN,
)

# The partition column of a loaded event table: the UTC month of `ts`. The name is reserved for loaded tables,
# because its presence also tells operators to skip deduplication and JSON parsing.
LOADED_MONTH_COLUMN = "loaded_event_month"

LOADED_TABLE_SCHEMAS = {
    "app_events": build_struct(
        TYPED_APP_EVENTS_SCHEMA, is_sandbox=BOOLEAN, **{LOADED_MONTH_COLUMN: DATE}
    ),
    "revenue_events": build_struct(
        REVENUE_EVENTS_SCHEMA, **{LOADED_MONTH_COLUMN: DATE}
    ),
}


def is_loaded(events: DataFrame) -> bool:
    """Return whether `events` comes from a loaded table rather than a raw one."""
    return LOADED_MONTH_COLUMN in events.columns
