-- uses: scoped_lifecycle
WITH recent AS (
    SELECT *, coalesce(subscription, '') AS id FROM scoped_lifecycle WHERE day BETWEEN '2024-06-18' AND '2024-07-08'
)
SELECT scope, id AS original_transaction_id, t.day,
    CASE
        WHEN bool_or(o.name = 'renewal' AND o.is_trial_conversion) THEN 'converted'
        WHEN bool_or(o.name = 'cancellation' AND o.trial) THEN 'cancelled'
        WHEN bool_or(o.name = 'billing_issue' AND o.trial) THEN 'in_billing_retry'
        WHEN bool_or(o.name = 'expiration' AND o.trial) THEN 'expired'
        ELSE 'pending'
    END AS status
FROM recent AS t JOIN recent AS o USING (scope, id)
WHERE t.name = 'initial_purchase' AND t.trial AND t.paywall_id > 0 AND t.day <= '2024-07-01'
GROUP BY 1, 2, 3
