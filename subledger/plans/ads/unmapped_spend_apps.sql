-- uses: spend_rows_load
SELECT app_label, count(*) AS row_count, count(DISTINCT pulled_at) AS pulls,
    min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM spend_rows_load
WHERE application_id IS NULL
GROUP BY app_label
