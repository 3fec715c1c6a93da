-- uses: lifecycle
SELECT application_id, day, name, count(*) AS events, count(*) - count(subscription) AS unkeyed_events,
    count(DISTINCT subscription) AS subscriptions, sum(price) AS price, sum(proceeds) AS proceeds,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM lifecycle
GROUP BY application_id, day, name
