-- The charges and refunds of each recent install cohort, with their age.
-- uses: lifecycle, install_anchors
SELECT application_id, geo, cohort_day, subscription, ts, refund, net,
    (timezone('America/New_York', ts)::DATE - cohort_day)::INT AS age
FROM install_anchors JOIN lifecycle USING (application_id, original_transaction_id)
WHERE cohort_day >= '2024-01-03' AND (charge OR refund)
