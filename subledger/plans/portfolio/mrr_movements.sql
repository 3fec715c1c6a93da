-- uses: mrr_periods
WITH months AS (
    SELECT first::DATE AS month, timezone('UTC', first) AS opens, timezone('UTC', first + INTERVAL 1 MONTH) AS closes
    FROM range(TIMESTAMP '1969-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) AS t(first)
), compared AS (
    SELECT application_id, month, bool_or(starts_at < opens) AS was_active,
        sum(if(starts_at <= opens AND opens < ends_at, mrr, 0)) AS before,
        sum(if(starts_at <= closes AND closes < ends_at, mrr, 0)) AS after
    FROM mrr_periods JOIN months ON part = 'active' AND starts_at <= closes
    GROUP BY application_id, original_transaction_id, month
    HAVING before > 0 OR after > 0
)
SELECT application_id, month, sum(before) AS opening_mrr,
    sum(if(before = 0 AND NOT was_active, after, 0)) AS new_mrr,
    sum(if(before > 0 AND after > before, after - before, 0)) AS expansion_mrr,
    sum(if(after > 0 AND after < before, before - after, 0)) AS contraction_mrr,
    sum(if(after = 0, before, 0)) AS churn_mrr,
    sum(if(before = 0 AND was_active, after, 0)) AS reactivation_mrr,
    sum(after) AS closing_mrr,
    count(*) FILTER (before = 0 AND NOT was_active) AS new_subs,
    count(*) FILTER (before = 0 AND was_active) AS reactivated_subs,
    count(*) FILTER (after = 0) AS churned_subs
FROM compared
GROUP BY application_id, month
