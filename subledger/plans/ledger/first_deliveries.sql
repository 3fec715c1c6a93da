-- The transactions of both feeds in ledger shape, without their retries.
-- uses: store_transactions, billing_transactions
SELECT 'store' AS origin, *
FROM store_transactions
QUALIFY original_transaction_id = '' OR purchased_at_ms IS NULL OR 1 = row_number() OVER (
    PARTITION BY original_transaction_id, transaction_type, purchased_at_ms ORDER BY received_at, ingest_id
)
UNION ALL BY NAME
SELECT 'billing' AS origin, *, price AS proceeds, price AS price_local, 'WEBPAY' AS store,
    if(is_sandbox, 'SANDBOX', 'PRODUCTION') AS environment,
    transaction_type = 'trial_to_paid' AS is_trial_conversion
FROM billing_transactions
QUALIFY 1 = row_number() OVER (PARTITION BY dedupe_key, transaction_type ORDER BY received_at, ingest_id)
