WITH payments AS (
    SELECT * FROM stored_ledger
    WHERE store = 'WEBPAY'
        AND transaction_type IN ('new_subscription', 'trial_to_paid', 'renewal', 'one_time_purchase')
), legacy AS (
    SELECT * FROM payments WHERE backfilled IS NOT TRUE AND dedupe_key IS NULL AND original_transaction_id <> ''
)
SELECT b.ingest_id, b.dedupe_key, b.app_name, b.price, count(t.ingest_id) AS twins,
    first(t.ingest_id ORDER BY abs(t.purchased_at_ms - b.purchased_at_ms), t.ingest_id) AS twin_ingest_id,
    count(t.ingest_id) > 0 AS is_duplicate
FROM payments AS b
LEFT JOIN legacy AS t ON t.original_transaction_id = b.original_transaction_id AND t.is_sandbox = b.is_sandbox
    AND abs(t.purchased_at_ms - b.purchased_at_ms) <= 3600000
WHERE b.backfilled
GROUP BY 1, 2, 3, 4
