"""Convert the billing provider's exports into equivalent webhook events.

This lets live deliveries and backfills share the same classification and attribution logic.
"""

from pyspark.sql import DataFrame

from subledger.sources.feeds import BILLING_DETAILS_SCHEMA


def build_invoice_events(invoices: DataFrame) -> DataFrame:
    """One `invoice.paid` event per paid invoice, zero invoices included."""
    return _as_events(invoices.filter("status = 'paid'"), "invoice.paid")


def build_charge_events(charges: DataFrame) -> DataFrame:
    """A `charge.succeeded` event per charge with an amount, and a `charge.refunded` per refunded one."""
    succeeded = _as_events(charges.filter("amount > 0"), "charge.succeeded")
    return succeeded.unionByName(
        _as_events(charges.filter("refunded OR amount_refunded > 0"), "charge.refunded")
    )


def build_export_events(invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Build payment and refund events from the invoice and charge exports."""
    return build_invoice_events(invoices).unionByName(build_charge_events(charges))


def build_creation_events(invoices: DataFrame, charges: DataFrame) -> DataFrame:
    """Build one creation event per invoice and charge, regardless of status or amount."""
    return _as_events(invoices, "invoice.created").unionByName(
        _as_events(charges, "charge.created")
    )


def _as_events(records: DataFrame, event_type: str) -> DataFrame:
    """Map exported records to the billing event schema.

    Exports have no delivery metadata, so `received_at` is the record's creation time and `ingest_id` is a hash.
    """
    source_columns = set(records.columns)
    return records.selectExpr(
        f"xxhash64(id, '{event_type}') AS ingest_id",
        "try_cast(created AS TIMESTAMP) AS received_at",
        "true AS valid",
        f"'{event_type}' AS event_type",
        "id AS dedupe_key",
        "try_multiply(created, 1000) AS purchased_at_ms",
        "livemode <=> false AS is_sandbox",
        *(
            (
                f.name
                if f.name in source_columns
                else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            )
            for f in BILLING_DETAILS_SCHEMA
        ),
    )
