-- uses: subscription_survival
SELECT application_id, cohort_day, plan, milestone,
    count(*) FILTER (start_day + milestone <= '2024-07-01') AS base,
    count(*) FILTER (start_day + milestone <= '2024-07-01' AND (churn_age <= milestone) IS NOT TRUE) AS retained,
    100 * retained / nullif(base, 0) AS retained_pct
FROM (SELECT *, unnest([7, 14, 21, 28, 42, 56, 70, 84]) AS milestone FROM subscription_survival)
WHERE cohort_day >= '2024-01-03'
GROUP BY application_id, cohort_day, plan, milestone
