-- Each cohort in its day, week and month.
-- uses: roas_cohorts
SELECT *, date_trunc(grain, cohort_day)::DATE AS bucket_start
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM roas_cohorts)
