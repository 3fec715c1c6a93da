-- uses: spend_by_pull, roas_cohorts
WITH runs(run, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2024-06-25 00:00:00+00'), (2, TIMESTAMPTZ '2024-07-01 00:00:00+00'), (3, 'infinity')
), stored AS (
    SELECT run, application_id, geo, spend_date AS cohort_day, arg_max(spend_usd, pulled_at) AS usd,
        lag(usd) OVER (PARTITION BY application_id, geo, spend_date ORDER BY run) AS usd_before,
        usd > 0 AND spend_date >= '2024-01-03' AS counts
    FROM runs JOIN spend_by_pull ON pulled_at < cutoff
    GROUP BY run, application_id, geo, spend_date
), totals AS (
    SELECT run, application_id, geo,
        count(*) FILTER (usd_before IS NULL) AS days_added, count(*) FILTER (usd_before <> usd) AS days_restated,
        sum(if(counts, usd, 0)) AS spend, sum(if(counts AND buyers IS NULL, usd, 0)) AS spend_only,
        sum(if(counts AND buyers IS NOT NULL, proceeds, 0)) AS proceeds
    FROM stored LEFT JOIN roas_cohorts USING (application_id, geo, cohort_day)
    GROUP BY run, application_id, geo
)
SELECT *, 100 * proceeds / nullif(spend, 0) AS roas FROM totals
