-- uses: merged_rows
WITH days AS (
    SELECT timezone('UTC', received_at)::DATE AS day, count(*) AS row_count, sum(price) AS price,
        max(received_at) AS last_received_at,
        count(*) FILTER (NOT is_sandbox AND (payment OR transaction_type = 'refund')) AS movements,
        count(DISTINCT (dedupe_key, transaction_type)) FILTER (dedupe_key IS NOT NULL) AS billing_keys,
        count(DISTINCT (original_transaction_id, transaction_type, purchased_at_ms))
            FILTER (original_transaction_id <> '' AND purchased_at_ms IS NOT NULL) AS store_keys
    FROM merged_rows
    GROUP BY day
)
SELECT day, row_count, price, last_received_at, movements,
    (SELECT coalesce(sum(later.movements), 0) FROM days AS later WHERE later.day > days.day)::BIGINT AS newer_movements,
    billing_keys, store_keys
FROM days
