-- uses: mrr_periods
WITH midnights AS (
    SELECT *, unnest(range(date_trunc('day', timezone('UTC', starts_at)),
        least(timezone('UTC', ends_at), TIMESTAMP '2024-07-02'), INTERVAL 1 DAY)) AS midnight
    FROM mrr_periods
), rebuilt AS (
    SELECT application_id, midnight::DATE AS day, count(*) FILTER (part = 'active') AS n,
        sum(mrr) FILTER (part = 'active') AS active, sum(mrr) FILTER (part = 'refunded') AS refunded,
        sum(mrr) FILTER (part = 'in_grace') AS in_grace, sum(mrr) FILTER (part = 'undated') AS undated,
        sum(mrr) FILTER (part = 'unidentified') AS unidentified
    FROM midnights
    WHERE midnight >= timezone('UTC', starts_at)
    GROUP BY ALL
), supplied AS (
    SELECT application_id, day, sum(coalesce(mrr, 0)) AS supplied_mrr
    FROM (SELECT DISTINCT * FROM provider_mrr WHERE day <= '2024-07-01')
    GROUP BY application_id, day, pulled_at
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY application_id, day)
)
SELECT application_id, day, app_name, coalesce(n, 0) AS subscriptions, coalesce(active, 0) AS rebuilt_mrr,
    supplied_mrr, supplied_mrr - rebuilt_mrr AS gap, coalesce(refunded, 0) AS refunded_mrr,
    coalesce(in_grace, 0) AS grace_mrr, coalesce(undated, 0) AS undated_mrr,
    coalesce(unidentified, 0) AS unidentified_mrr,
    gap - refunded_mrr - grace_mrr - undated_mrr - unidentified_mrr AS unexplained
FROM rebuilt FULL JOIN supplied USING (application_id, day) LEFT JOIN apps USING (application_id)
