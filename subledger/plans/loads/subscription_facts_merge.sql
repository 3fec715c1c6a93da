-- uses: lifecycle
WITH starts AS (
    SELECT DISTINCT ON (application_id, subscription)
        application_id, subscription, timezone('UTC', purchased_at)::DATE AS start_day, plan
    FROM lifecycle
    WHERE name = 'initial_purchase' AND purchased_at IS NOT NULL
    ORDER BY purchased_at, event_id
), totals AS (
    SELECT application_id, subscription, count(*) AS events,
        min(date_trunc('second', ts)) FILTER (name IN ('cancellation', 'billing_issue')) AS left_at,
        max(date_trunc('second', ts)) FILTER (name = 'renewal' AND NOT refund AND price > 0) AS renewed_at,
        sum(if(charge AND NOT refund AND price > 0, price, 0)) AS gross,
        -sum(if(refund, price, 0)) AS refunded,
        min(day) FILTER (refund) AS first_refund_day
    FROM lifecycle
    WHERE subscription IS NOT NULL
    GROUP BY application_id, subscription
)
SELECT application_id, subscription AS original_transaction_id, events, start_day, plan,
    if(renewed_at > left_at, NULL, timezone('UTC', left_at)::DATE) AS lost_day, gross, refunded, first_refund_day
FROM totals LEFT JOIN starts USING (application_id, subscription)
