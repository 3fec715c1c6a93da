-- Production payments and refunds, numbered from the newest.
SELECT *, row_number() OVER (ORDER BY received_at DESC, ingest_id DESC) AS place
FROM stored_ledger
WHERE NOT is_sandbox
    AND transaction_type IN ('new_subscription', 'trial_to_paid', 'renewal', 'one_time_purchase', 'refund')
