-- uses: subscription_survival
WITH durations AS (
    SELECT *, greatest(0, coalesce(churn_age, DATE '2024-07-01' - start_day))::INT AS duration
    FROM subscription_survival
    WHERE start_day IS NOT NULL
), steps AS (
    SELECT application_id, plan, age, count(*) FILTER (duration >= age) AS at_risk,
        count(*) FILTER (duration = age AND churn_age IS NOT NULL) AS churned,
        count(*) FILTER (duration = age AND churn_age IS NULL) AS censored
    FROM (SELECT DISTINCT application_id, plan, duration AS age FROM durations)
    JOIN durations USING (application_id, plan)
    GROUP BY application_id, plan, age
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY application_id, plan ORDER BY age) AS survival
FROM steps
