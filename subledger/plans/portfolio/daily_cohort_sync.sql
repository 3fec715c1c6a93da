-- uses: churn_cohorts, refund_cohorts, retention_cohorts, roas_cohorts, proas_cohorts
WITH cohorts(report, application_id, slice, cohort, size) AS (
    SELECT 'churn', application_id, plan, cohort_week, cohort_size FROM churn_cohorts
    UNION ALL SELECT 'refund', application_id, plan, cohort_week, cohort_size FROM refund_cohorts
    UNION ALL SELECT 'retention', application_id, unnest(['all', plan]), cohort_day, cohort_size FROM retention_cohorts
    UNION ALL SELECT 'roas', application_id, geo, cohort_day, buyers FROM roas_cohorts
    UNION ALL SELECT 'proas', application_id, geo, cohort_day, weekly_subs + annual_subs FROM proas_cohorts
), grid AS (
    SELECT *, unnest(if(report LIKE '%roas', ['all', 'US', 'GB'], ['all', 'weekly', 'annual'])) AS slice
    FROM (SELECT application_id, unnest(['churn', 'refund', 'retention', 'roas', 'proas']) AS report FROM apps)
)
SELECT report, application_id || '__' || slice AS snapshot_key, application_id, slice, count(cohort) AS row_count,
    min(cohort) AS first_cohort, max(cohort) AS last_cohort, coalesce(sum(size), 0)::BIGINT AS subscriptions,
    TIMESTAMPTZ '2024-07-01 12:00:00+00' AS generated_at
FROM grid LEFT JOIN cohorts USING (report, application_id, slice)
GROUP BY report, application_id, slice
