-- The lag of every delivered payment, against which the approximate quantiles are checked.
-- uses: store_transactions, billing_transactions
SELECT feed, date_trunc('week', timezone('UTC', received_at))::DATE AS week_start,
    epoch_us(received_at) // 1000 - purchased_at_ms AS lag
FROM (
    SELECT 'store' AS feed, * FROM store_transactions
    UNION ALL BY NAME
    SELECT 'billing' AS feed, * FROM billing_transactions
)
WHERE transaction_type IN ('new_subscription', 'trial_to_paid', 'renewal', 'one_time_purchase')
    AND purchased_at_ms IS NOT NULL
