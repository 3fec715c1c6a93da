-- uses: app_events_load
SELECT original_app_user_id AS user_id,
    sum(if(name = 'refund', 0, price)) AS gross,
    sum(if(name = 'refund', price, 0)) AS refunded,
    gross - refunded AS total,
    count(*) FILTER (name <> 'refund' AND price > 0) AS payment_count,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM app_events_load
WHERE name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'refund') AND original_app_user_id <> ''
GROUP BY original_app_user_id
