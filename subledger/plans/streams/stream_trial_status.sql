-- uses: lifecycle
WITH outcomes AS (
    SELECT application_id, subscription,
        min(ts) FILTER (name = 'renewal' AND is_trial_conversion) AS converted_at,
        min(ts) FILTER (name = 'cancellation' AND trial) AS cancelled_at,
        min(ts) FILTER (name = 'billing_issue' AND trial) AS failed_at,
        min(ts) FILTER (name = 'expiration' AND trial) AS expired_at
    FROM lifecycle
    GROUP BY application_id, subscription
)
SELECT DISTINCT application_id, original_transaction_id, day AS start_day,
    CASE
        WHEN converted_at IS NOT NULL THEN 'converted'
        WHEN cancelled_at IS NOT NULL THEN 'cancelled'
        WHEN failed_at IS NOT NULL THEN 'in_billing_retry'
        WHEN expired_at IS NOT NULL THEN 'expired'
        ELSE 'pending'
    END AS status,
    coalesce(converted_at, cancelled_at, failed_at, expired_at) AS status_at
FROM lifecycle JOIN outcomes USING (application_id, subscription)
WHERE name = 'initial_purchase' AND trial AND paywall_id > 0
