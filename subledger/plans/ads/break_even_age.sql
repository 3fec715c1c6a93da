-- uses: bucketed_cohorts, cohort_revenue_curves
WITH buckets AS (
    SELECT application_id, geo, grain, bucket_start, count(*) AS cohort_days, sum(spend) AS spend
    FROM bucketed_cohorts
    WHERE spend IS NOT NULL
    GROUP BY 1, 2, 3, 4
), points AS (
    SELECT application_id, geo, grain, bucket_start, age, net,
        sum(net) OVER (PARTITION BY application_id, geo, grain, bucket_start ORDER BY age) AS earned
    FROM bucketed_cohorts JOIN cohort_revenue_curves USING (application_id, geo, cohort_day)
    WHERE spend IS NOT NULL
)
SELECT application_id, geo, grain, bucket_start, cohort_days, spend, coalesce(sum(net), 0) AS net,
    min(age) FILTER (earned >= spend) AS break_even_age
FROM buckets LEFT JOIN points USING (application_id, geo, grain, bucket_start)
GROUP BY 1, 2, 3, 4, 5, 6
