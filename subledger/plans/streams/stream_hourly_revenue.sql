-- uses: lifecycle
SELECT application_id, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
    count(*) FILTER (paid) AS payments, count(*) FILTER (refund) AS refunds,
    count(*) FILTER (name = 'initial_purchase' AND trial AND NOT refund) AS trial_starts, sum(net) AS net
FROM lifecycle
WHERE charge OR refund
GROUP BY 1, 2
