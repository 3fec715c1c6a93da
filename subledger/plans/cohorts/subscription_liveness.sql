-- uses: lifecycle
SELECT application_id, subscription AS original_transaction_id,
    max(expiration_at) FILTER (paid) AS paid_through,
    (
        count(purchased_at) FILTER (loss) = 0
        OR max(purchased_at) FILTER (paid) > max(purchased_at) FILTER (loss)
        OR paid_through > TIMESTAMPTZ '2024-07-01 12:00:00+00'
    ) IS TRUE AS alive,
    count(*) FILTER (cancel_reason = 'UNSUBSCRIBE') = 0 AS auto_renew_on,
    sum(net) FILTER (charge OR refund) AS net,
    first(proceeds ORDER BY purchased_at NULLS LAST, event_id) FILTER (paid AND week_product) AS first_weekly_price
FROM lifecycle
WHERE subscription IS NOT NULL
GROUP BY application_id, subscription
HAVING bool_or(paid)
