-- uses: lifecycle
SELECT application_id, subscription AS original_transaction_id, geo,
    timezone('America/New_York', coalesce(min(install_date), min(purchased_at)))::DATE AS cohort_day,
    first(plan ORDER BY purchased_at NULLS LAST, event_id) AS plan,
    bool_or(paid) AS paying
FROM lifecycle JOIN (VALUES ('all'), ('US'), ('GB')) AS geos(geo) ON geo IN ('all', country_code)
WHERE charge AND subscription IS NOT NULL
GROUP BY application_id, subscription, geo
HAVING cohort_day IS NOT NULL
