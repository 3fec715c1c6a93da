-- uses: lifecycle
WITH subscriptions AS (
    SELECT application_id, bool_or(name = 'renewal') AND NOT bool_or(name = 'initial_purchase') AS unstarted,
        count(DISTINCT country_code) FILTER (charge AND country_code <> '') AS countries
    FROM lifecycle
    WHERE subscription IS NOT NULL
    GROUP BY application_id, subscription
)
SELECT application_id, count(*) AS events,
    (SELECT count(*) FROM revenue_events WHERE application_id = e.application_id AND NOT is_sandbox) - count(*)
        AS repeated_rows,
    count(*) FILTER (subscription IS NULL) AS no_subscription_id,
    count(*) FILTER (purchased_at IS NULL) AS no_purchase_time,
    count(*) FILTER (ts > TIMESTAMPTZ '2024-07-01 12:00:00+00') AS future_events,
    count(*) FILTER (install_date > purchased_at) AS install_after_purchase,
    count(*) FILTER (refund AND proceeds > 0) AS positive_refunds,
    (SELECT count(*) FROM subscriptions WHERE application_id = e.application_id AND unstarted)
        AS renewed_without_start,
    (SELECT count(*) FROM subscriptions WHERE application_id = e.application_id AND countries > 1) AS multi_country
FROM lifecycle AS e
GROUP BY application_id
