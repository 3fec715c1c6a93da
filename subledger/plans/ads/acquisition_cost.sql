-- uses: app_events_load, cohort_spend, proas_cohorts
WITH installs AS (
    SELECT application_id, timezone('America/New_York', ts)::DATE AS cohort_day, count(DISTINCT app_user_id) AS users
    FROM app_events_load
    WHERE name = 'app_install'
    GROUP BY 1, 2
)
SELECT application_id, cohort_day AS day, s.spend, coalesce(users, 0) AS installers,
    coalesce(weekly_subs + annual_subs, 0) AS payers, coalesce(p.proceeds, 0) AS proceeds,
    s.spend / users AS cost_per_install, s.spend / (weekly_subs + annual_subs) AS cost_per_payer,
    100 * coalesce(p.proceeds, 0) / s.spend AS roas
FROM installs
FULL JOIN (SELECT * FROM cohort_spend WHERE geo = 'all') AS s USING (application_id, cohort_day)
FULL JOIN (SELECT * FROM proas_cohorts WHERE geo = 'all') AS p USING (application_id, cohort_day)
WHERE cohort_day BETWEEN '2024-01-03' AND '2024-07-01'
