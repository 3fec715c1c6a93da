-- uses: row_histories
SELECT ingest_id, event_type, transaction_type, app_name, product_id, price, proceeds, price_local, currency,
    store, environment, country_code, received_at, purchased_at_ms, is_trial_conversion, app_user_id,
    original_transaction_id, is_sandbox, recovered_from_billing, lifetime_spend, lifetime_payments, dedupe_key
FROM row_histories
WHERE origin = 'billing' AND history = 'own_feed'
