-- uses: subscription_survival, subscription_liveness, subscription_facts_merge
SELECT application_id, s.plan, lost_day IS NOT NULL AS lost, churn_age IS NOT NULL AS churned,
    if(s.plan = 'weekly', NOT alive, NOT auto_renew_on) AS lapsed, count(*) AS subscriptions,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY application_id, s.plan) AS share_pct, sum(net) AS net
FROM subscription_survival AS s
JOIN subscription_liveness USING (application_id, original_transaction_id)
JOIN subscription_facts_merge USING (application_id, original_transaction_id)
GROUP BY 1, 2, 3, 4, 5
