"""Parsers for the two payment feeds. All deliveries are kept, but only invalid ones retain their raw `body`."""

from pyspark.sql import DataFrame

from subledger.functions.payloads import json_field, json_subdocument, with_parsed_json
from subledger.functions.text import quoted
from subledger.sources.schemas import (
    BILLING_OBJECT_SCHEMA,
    BOOLEAN,
    LONG,
    MONEY,
    STRING,
    build_struct,
)

STORE_PAYLOAD_SCHEMA = build_struct(
    type=STRING,
    data=build_struct(
        bundleId=STRING,
        productId=STRING,
        store=STRING,
        environment=STRING,
        periodType=STRING,
        isTrialConversion=BOOLEAN,
        price=MONEY,
        proceeds=MONEY,
        priceInPurchasedCurrency=MONEY,
        currencyCode=STRING,
        countryCode=STRING,
        originalAppUserId=STRING,
        originalTransactionId=STRING,
        purchasedAt=LONG,
    ),
)

_STORE_COLUMNS = {
    "event_type": "type",
    "bundle_id": "data.bundleId",
    "product_id": "data.productId",
    "store": "data.store",
    "environment": "data.environment",
    "period_type": "data.periodType",
    "is_trial_conversion": "data.isTrialConversion",
    "price": "data.price",
    "proceeds": "data.proceeds",
    "price_local": "data.priceInPurchasedCurrency",
    "currency": "data.currencyCode",
    "country_code": "data.countryCode",
    "app_user_id": "data.originalAppUserId",
    "original_transaction_id": "data.originalTransactionId",
    "millis": "data.purchasedAt",
}

BILLING_ENVELOPE_SCHEMA = build_struct(
    id=STRING,
    type=STRING,
    created=LONG,
    livemode=BOOLEAN,
    data=build_struct(object=BILLING_OBJECT_SCHEMA),
)

# Invoice and charge fields that keep their original names in a billing event.
BILLING_DETAILS_SCHEMA = build_struct(
    **{
        f.name: f.dataType
        for f in BILLING_OBJECT_SCHEMA
        if f.name not in ("id", "created", "livemode")
    }
)

_BILLING_COLUMNS = {
    "envelope_id": "id",
    "event_type": "type",
    "envelope_created": "created",
    "livemode": "livemode",
    "object_id": "data.object.id",
    "created": "data.object.created",
    **{name: f"data.object.{name}" for name in BILLING_DETAILS_SCHEMA.names},
}

_BODY_IF_INVALID_SQL = "if(valid, NULL, body) AS body"

# An ISO 8601 timestamp with Z or a UTC offset. Without one, the timestamp would be ambiguous.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MISSING_SECONDS_PATTERN = r"(T\d\d:\d\d)(?!:)"
_ISO_TO_MILLIS_SQL = f"""if(
    iso RLIKE {quoted(_ISO_TIMESTAMP_PATTERN)},
    unix_millis(try_cast(regexp_replace(iso, {quoted(_MISSING_SECONDS_PATTERN)}, '$1:00') AS TIMESTAMP)),
    NULL
)"""


def parse_store_feed(deliveries: DataFrame) -> DataFrame:
    """Parse app-store deliveries into typed columns; `valid` is true if the body is a JSON object."""
    parsed = with_parsed_json(deliveries, "body", STORE_PAYLOAD_SCHEMA).selectExpr(
        "* EXCEPT (doc, body)",
        "doc IS NOT NULL AS valid",
        _BODY_IF_INVALID_SQL,
        *(
            f"{json_field('doc', STORE_PAYLOAD_SCHEMA, path)} AS {name}"
            for name, path in _STORE_COLUMNS.items()
        ),
        f"{json_field('doc', STORE_PAYLOAD_SCHEMA, 'data.purchasedAt', STRING)} AS iso",
    )
    # The purchase time is sent as epoch milliseconds (0 if unknown) or as an ISO 8601 string.
    return parsed.selectExpr(
        "* EXCEPT (millis, iso)",
        f"if(millis != 0, millis, {_ISO_TO_MILLIS_SQL}) AS purchased_at_ms",
    )


def parse_billing_feed(deliveries: DataFrame) -> DataFrame:
    """Extract the invoice or charge from each billing delivery; `valid` is true if one is present."""
    parsed = (
        with_parsed_json(deliveries, "body", BILLING_ENVELOPE_SCHEMA)
        .selectExpr(
            "*", f"{json_subdocument('doc', 'data.object')} IS NOT NULL AS valid"
        )
        .selectExpr(
            "* EXCEPT (doc, body)", "if(valid, doc, NULL) AS doc", _BODY_IF_INVALID_SQL
        )
        .selectExpr(
            "* EXCEPT (doc)",
            *(
                f"{json_field('doc', BILLING_ENVELOPE_SCHEMA, path)} AS {name}"
                for name, path in _BILLING_COLUMNS.items()
            ),
        )
    )
    return parsed.selectExpr(
        "* EXCEPT (created, envelope_created, livemode)",
        "if(object_id != '', object_id, 'evt_' || coalesce(envelope_id, '')) AS dedupe_key",
        "try_multiply(if(created != 0, created, envelope_created), 1000) AS purchased_at_ms",
        "if(valid, livemode <=> false, NULL) AS is_sandbox",
        "if(valid, coalesce(array_size(lines.data), 0), NULL) AS line_count",
    )
