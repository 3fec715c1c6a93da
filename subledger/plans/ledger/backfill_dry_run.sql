-- uses: backfill_candidates, billing_backfill
WITH filters AS (SELECT '' AS only_app UNION SELECT lower(app_name) FROM backfill_candidates)
SELECT only_app, count(event_type) AS to_write,
    count(*) FILTER (event_type = 'charge.refunded') AS refunds,
    count(*) FILTER (event_type = 'charge.succeeded') AS standalone_charges,
    (SELECT count(*) FROM backfill_candidates AS c WHERE only_app IN ('', lower(c.app_name))) - count(event_type)
        AS skipped_duplicates,
    (
        SELECT count(*) FROM billing_invoices
        WHERE status = 'paid' AND (amount_paid > 0) IS NOT TRUE
            AND created >= epoch(TIMESTAMPTZ '2024-01-03 12:00:00+00')
    ) AS skipped_zero_invoices
FROM filters LEFT JOIN billing_backfill ON only_app IN ('', lower(app_name))
GROUP BY only_app
