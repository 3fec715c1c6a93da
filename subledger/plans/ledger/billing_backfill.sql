-- uses: backfill_candidates
SELECT dedupe_key, event_type, transaction_type, app_name, product_id, price, price AS proceeds,
    price AS price_local, currency, 'WEBPAY' AS store, if(is_sandbox, 'SANDBOX', 'PRODUCTION') AS environment,
    country_code, to_timestamp(purchased_at_ms // 1000) AS received_at, purchased_at_ms,
    transaction_type = 'trial_to_paid' AS is_trial_conversion, app_user_id, original_transaction_id, is_sandbox,
    false AS recovered_from_billing, NULL::DOUBLE AS lifetime_spend, NULL::BIGINT AS lifetime_payments,
    true AS backfilled
FROM backfill_candidates ANTI JOIN stored_ledger USING (dedupe_key, transaction_type)
