-- The stored rows and those that the feeds add, numbered in receipt order.
-- uses: first_deliveries
WITH merged AS (
    SELECT 'stored' AS origin, * FROM stored_ledger
    UNION ALL BY NAME
    SELECT * FROM first_deliveries
    ANTI JOIN (SELECT * FROM stored_ledger WHERE original_transaction_id <> '')
        USING (original_transaction_id, transaction_type, purchased_at_ms)
    WHERE origin = 'store'
    UNION ALL BY NAME
    SELECT * FROM first_deliveries ANTI JOIN stored_ledger USING (dedupe_key, transaction_type)
    WHERE origin = 'billing'
)
SELECT *, row_number() OVER (ORDER BY received_at, ingest_id, origin) AS arrival,
    transaction_type IN ('new_subscription', 'trial_to_paid', 'renewal') AS recurring,
    recurring OR transaction_type = 'one_time_purchase' AS payment
FROM merged
