-- uses: app_events_load
SELECT event_id, original_app_user_id AS user_id, count(*) OVER so_far AS position, application_id, name, ts, price,
    sum(if(name = 'refund', 0, price)) OVER so_far AS gross,
    sum(if(name = 'refund', price, 0)) OVER so_far AS refunded,
    sum(if(name = 'refund', -price, price)) OVER so_far AS total,
    count(if(name <> 'refund' AND price > 0, 1, NULL)) OVER so_far AS payment_count
FROM app_events_load
WHERE name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'refund') AND original_app_user_id <> ''
WINDOW so_far AS (PARTITION BY original_app_user_id ORDER BY ts, event_id)
