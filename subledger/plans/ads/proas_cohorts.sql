-- uses: install_anchors, subscription_liveness, cohort_spend
SELECT application_id, geo, cohort_day, (DATE '2024-07-01' - cohort_day)::INT AS age_days, spend,
    count(*) FILTER (plan = 'weekly') AS weekly_subs,
    count(*) FILTER (plan = 'weekly' AND alive) AS weekly_alive,
    count(*) FILTER (plan = 'annual') AS annual_subs,
    count(*) FILTER (plan = 'annual' AND auto_renew_on) AS annual_on,
    round(sum(if(plan = 'weekly', net, 0)), 2) AS weekly_net,
    round(sum(if(plan = 'annual', net, 0)), 2) AS annual_net,
    weekly_net + annual_net AS proceeds,
    count(first_weekly_price) FILTER (plan = 'weekly' AND alive) AS price_n,
    coalesce(round(1000 * sum(first_weekly_price) FILTER (plan = 'weekly' AND alive) / price_n) / 1000, 0)
        AS price_mean,
    coalesce(round(min(first_weekly_price) FILTER (plan = 'weekly'), 2), 0) AS price_min,
    coalesce(round(max(first_weekly_price) FILTER (plan = 'weekly'), 2), 0) AS price_max
FROM install_anchors
JOIN subscription_liveness USING (application_id, original_transaction_id)
LEFT JOIN cohort_spend USING (application_id, geo, cohort_day)
WHERE paying AND cohort_day >= '2024-01-03'
GROUP BY application_id, geo, cohort_day, spend
