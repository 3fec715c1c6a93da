-- uses: row_histories
SELECT origin, ingest_id, received_at, transaction_type, app_name, store, original_transaction_id, is_sandbox,
    price, proceeds, purchased_at_ms, dedupe_key, recovered_from_billing, lifetime_spend, lifetime_payments
FROM row_histories
WHERE history = 'receipt'
