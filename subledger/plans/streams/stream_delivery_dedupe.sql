-- uses: first_deliveries
SELECT origin AS feed, ingest_id, transaction_type, original_transaction_id, purchased_at_ms, dedupe_key, price
FROM first_deliveries
