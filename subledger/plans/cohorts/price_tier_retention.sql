-- uses: subscription_survival, subscription_liveness
SELECT application_id, floor(first_weekly_price)::BIGINT AS price_tier, count(*) AS subscriptions,
    count(*) FILTER (alive) AS alive,
    count(*) FILTER (start_day <= '2024-06-03') AS base_28,
    count(*) FILTER (start_day <= '2024-06-03' AND (churn_age <= 28) IS NOT TRUE) AS retained_28,
    100 * retained_28 / nullif(base_28, 0) AS retained_pct, avg(net) AS mean_net
FROM subscription_survival JOIN subscription_liveness USING (application_id, original_transaction_id)
WHERE plan = 'weekly' AND first_weekly_price IS NOT NULL
GROUP BY 1, 2
