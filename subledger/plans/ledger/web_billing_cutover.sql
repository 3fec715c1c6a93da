-- uses: legacy_ledger_repair, first_deliveries, backfill_candidates
WITH ingested AS (
    SELECT *, if(relabeled_from_legacy, 'relabeled', 'kept') AS provenance FROM legacy_ledger_repair
    UNION ALL BY NAME
    SELECT *, 'live' AS provenance
    FROM first_deliveries ANTI JOIN legacy_ledger_repair USING (dedupe_key, transaction_type)
    WHERE origin = 'billing'
), imported AS (
    SELECT * FROM ingested
    UNION ALL BY NAME
    SELECT *, 'WEBPAY' AS store, 'backfilled' AS provenance
    FROM backfill_candidates ANTI JOIN ingested USING (dedupe_key, transaction_type)
    WHERE lower(app_name) = 'marlowisp chat'
)
SELECT app_name, transaction_type, provenance, count(*) AS row_count, sum(price) AS price
FROM imported
WHERE store = 'WEBPAY' AND NOT is_sandbox
GROUP BY app_name, transaction_type, provenance
