-- uses: lifecycle
WITH signups AS (
    SELECT DISTINCT ON (application_id, subscription)
        application_id, subscription, coalesce(paywall_id, 0) AS paywall_id, plan, trial
    FROM lifecycle
    WHERE name = 'initial_purchase'
    ORDER BY purchased_at NULLS LAST, event_id
), outcomes AS (
    SELECT application_id, subscription, bool_or(paid) AS paid, bool_or(refund) AS refund,
        sum(if(charge OR refund, net, 0)) AS net
    FROM lifecycle
    GROUP BY application_id, subscription
)
SELECT application_id, paywall_id, plan, count(*) AS starts, count(*) FILTER (trial) AS trials,
    count(*) FILTER (paid) AS payers, count(*) FILTER (trial AND paid) AS paid_trials,
    count(*) FILTER (NOT trial AND NOT paid) AS failed_starts, count(*) FILTER (refund) AS refunded,
    sum(net) AS net, avg(net) AS net_per_start
FROM signups JOIN outcomes USING (application_id, subscription)
GROUP BY application_id, paywall_id, plan
