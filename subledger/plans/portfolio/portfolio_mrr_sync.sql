SELECT day, sum(coalesce(mrr, 0)) AS mrr, 12 * sum(coalesce(mrr, 0)) AS arr,
    count(DISTINCT application_id) AS app_count, pulled_at AS updated_at
FROM (SELECT DISTINCT * FROM app_mrr) JOIN apps USING (application_id)
WHERE platform <> 'web' AND archived_at IS NULL
GROUP BY day, pulled_at
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY day)
