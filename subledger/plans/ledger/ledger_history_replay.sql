-- uses: ledger_rebuild, merged_rows, store_outage_backfill, backfill_candidates
WITH all_rows AS (
    SELECT * EXCLUDE (recurring, payment) FROM merged_rows
    UNION ALL BY NAME
    FROM store_outage_backfill ANTI JOIN merged_rows USING (original_transaction_id, transaction_type, purchased_at_ms)
    UNION ALL BY NAME
    SELECT *, to_timestamp(purchased_at_ms // 1000) AS received_at
    FROM backfill_candidates ANTI JOIN merged_rows USING (dedupe_key, transaction_type)
), kinds AS (
    SELECT *, transaction_type IN ('new_subscription', 'trial_to_paid', 'renewal') AS recurring,
        recurring OR transaction_type = 'one_time_purchase' AS payment,
        CASE WHEN payment THEN price WHEN transaction_type = 'refund' THEN -abs(price) ELSE 0 END AS amount
    FROM all_rows
    WHERE original_transaction_id <> ''
), replayed AS (
    SELECT origin, ingest_id,
        transaction_type = 'renewal' AND dedupe_key IS NULL AND coalesce(
            max(if(transaction_type = 'billing_issue', received_at, NULL)) OVER earlier
                > coalesce(max(if(recurring, received_at, NULL)) OVER earlier, '-infinity'),
            false
        ) AS recovered,
        if(payment AND backfilled IS NOT TRUE, round(coalesce(sum(amount) OVER earlier, 0) + price, 2), NULL) AS spend,
        if(payment AND backfilled IS NOT TRUE, count(if(payment, 1, NULL)) OVER earlier + 1, NULL) AS payments
    FROM kinds
    WINDOW earlier AS (
        PARTITION BY original_transaction_id, is_sandbox ORDER BY received_at, arrival NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT origin, ingest_id, received_at, transaction_type, original_transaction_id, is_sandbox,
    old.recovered_from_billing AS old_recovered, recovered AS recovered_from_billing,
    old.lifetime_spend AS old_lifetime_spend, spend AS lifetime_spend,
    old.lifetime_payments AS old_lifetime_payments, payments AS lifetime_payments
FROM ledger_rebuild AS old JOIN replayed USING (origin, ingest_id)
WHERE old.recovered_from_billing <> recovered OR old.lifetime_spend <> spend OR old.lifetime_payments <> payments
