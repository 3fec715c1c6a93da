-- The signups of the last 14 weeks, under their own plan and under 'all'.
-- uses: subscription_facts_merge
SELECT application_id, unnest(['all', plan]) AS plan, date_trunc('week', start_day)::DATE AS cohort_week,
    lost_day - start_day AS lost_age, first_refund_day - start_day AS refund_age, gross, refunded
FROM subscription_facts_merge
WHERE start_day >= '2024-03-25'
