SELECT coalesce(application_id::VARCHAR, 'all') AS scope, max(day) AS latest_day,
    (DATE '2024-07-01' - latest_day)::INT AS days_behind, (days_behind <= 1) IS NOT TRUE AS stale
FROM apps LEFT JOIN app_mrr USING (application_id)
WHERE platform <> 'web' AND archived_at IS NULL
GROUP BY ROLLUP (application_id)
