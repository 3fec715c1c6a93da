-- uses: row_histories
SELECT origin AS feed, ingest_id, received_at, transaction_type, app_name, product_id, store, price, proceeds,
    purchased_at_ms, app_user_id, original_transaction_id, is_sandbox, dedupe_key, recovered_from_billing,
    lifetime_spend, lifetime_payments
FROM row_histories
WHERE history = 'both_feeds'
