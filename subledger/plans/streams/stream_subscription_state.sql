-- uses: first_deliveries
WITH kept AS (
    SELECT *, transaction_type IN ('renewal', 'new_subscription', 'trial_to_paid') AS recurring,
        recurring OR transaction_type = 'one_time_purchase' AS payment
    FROM first_deliveries
    WHERE origin = 'store' AND original_transaction_id <> ''
), flagged AS (
    SELECT *, max(if(transaction_type = 'billing_issue', received_at, NULL)) OVER earlier
        > coalesce(max(if(recurring, received_at, NULL)) OVER earlier, '-infinity') AS was_in_issue
    FROM kept
    WINDOW earlier AS (
        PARTITION BY original_transaction_id, is_sandbox ORDER BY received_at, ingest_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT original_transaction_id, is_sandbox, max(received_at) FILTER (recurring) AS last_payment_at,
    max(received_at) FILTER (transaction_type = 'billing_issue') AS last_issue_at,
    (last_issue_at > coalesce(last_payment_at, '-infinity')) IS TRUE AS in_billing_issue,
    count(*) FILTER (transaction_type = 'renewal' AND was_in_issue) AS recoveries,
    count(*) FILTER (payment) AS lifetime_payments,
    round(sum(CASE WHEN payment THEN price WHEN transaction_type = 'refund' THEN -abs(price) ELSE 0 END), 2)
        AS lifetime_spend
FROM flagged
GROUP BY original_transaction_id, is_sandbox
