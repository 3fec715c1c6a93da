-- uses: store_events_load, billing_events_load, store_transactions, billing_transactions, merged_rows
WITH deliveries AS (
    SELECT 'store' AS origin, ingest_id, received_at, valid, upper(store) = 'WEBPAY' AS web,
        ingest_id IN (SELECT ingest_id FROM store_transactions) AS recorded
    FROM store_events_load
    UNION ALL
    SELECT 'billing', ingest_id, received_at, valid, false, ingest_id IN (SELECT ingest_id FROM billing_transactions)
    FROM billing_events_load
)
SELECT origin AS feed, timezone('UTC', d.received_at)::DATE AS day,
    CASE
        WHEN NOT valid THEN 'invalid'
        WHEN web THEN 'other_feed'
        WHEN NOT recorded THEN 'skipped'
        WHEN arrival IS NULL THEN 'duplicate'
        ELSE 'added'
    END AS outcome,
    count(*) AS deliveries, min(ingest_id) AS first_ingest_id
FROM deliveries AS d LEFT JOIN merged_rows USING (origin, ingest_id)
GROUP BY 1, 2, 3
