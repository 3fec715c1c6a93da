-- uses: subscription_survival
WITH aged AS (
    SELECT *, coalesce(churn_age, 999) AS lasted, DATE '2024-07-01' - start_day AS seen
    FROM subscription_survival
    WHERE cohort_day >= '2024-01-03'
)
SELECT application_id, cohort_day, plan, (DATE '2024-07-01' - cohort_day)::INT AS age_days, count(*) AS cohort_size,
    count(*) FILTER (lasted > 7) AS retained_7, count(*) FILTER (seen >= 7) AS base_7,
    count(*) FILTER (lasted > 14) AS retained_14, count(*) FILTER (seen >= 14) AS base_14,
    count(*) FILTER (lasted > 21) AS retained_21, count(*) FILTER (seen >= 21) AS base_21,
    count(*) FILTER (lasted > 28) AS retained_28, count(*) FILTER (seen >= 28) AS base_28,
    count(*) FILTER (lasted > 42) AS retained_42, count(*) FILTER (seen >= 42) AS base_42,
    count(*) FILTER (lasted > 56) AS retained_56, count(*) FILTER (seen >= 56) AS base_56,
    count(*) FILTER (lasted > 70) AS retained_70, count(*) FILTER (seen >= 70) AS base_70,
    count(*) FILTER (lasted > 84) AS retained_84, count(*) FILTER (seen >= 84) AS base_84,
    count(*) FILTER (recovered) AS recovered, count(*) FILTER (in_billing) AS in_billing,
    count(*) FILTER (unsubscribed) AS unsubscribed, count(*) FILTER (expired) AS expired
FROM aged
GROUP BY application_id, cohort_day, plan
