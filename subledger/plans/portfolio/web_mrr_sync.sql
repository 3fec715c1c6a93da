-- uses: portfolio_mrr_sync, invoice_payments, charge_transactions, billing_attribution
WITH payments AS (
    SELECT 'invoice' AS kind, dedupe_key, transaction_type, is_sandbox, price,
        lines.data[1].period.starts AS starts, lines.data[1].period.ends AS ends
    FROM invoice_payments JOIN billing_invoices AS i ON id = dedupe_key
    WHERE NOT EXISTS (FROM billing_charges AS c WHERE c.refunded AND nullif(c.invoice, '') = i.id)
    UNION ALL
    SELECT 'charge', dedupe_key, transaction_type, is_sandbox, price, created, created + 86400 * CASE
        WHEN regexp_matches(lower(metadata.plan), 'annual|year') THEN 365
        WHEN metadata.plan ILIKE '%month%' THEN 30
        ELSE 7
    END
    FROM charge_transactions JOIN billing_charges ON id = dedupe_key
    WHERE refunded IS NOT TRUE
), latest AS (
    SELECT DISTINCT ON (day, original_transaction_id) day, ends > epoch(day) AS lasts,
        (2 * (price * 100)::HUGEINT * 2629800 + ends - starts) // (2 * (ends - starts)) * 0.01 AS value
    FROM payments AS p
    JOIN billing_attribution AS a ON a.kind = p.kind AND object_id = dedupe_key
    JOIN portfolio_mrr_sync ON starts <= epoch(day)
    WHERE transaction_type IN ('new_subscription', 'trial_to_paid', 'renewal') AND NOT is_sandbox
        AND ends - starts >= 86400
    ORDER BY starts DESC, dedupe_key DESC, ends DESC
), web AS (
    SELECT day, mrr AS store_mrr, count(*) FILTER (lasts) AS web_subscriptions, sum(if(lasts, value, 0)) AS web_mrr
    FROM portfolio_mrr_sync LEFT JOIN latest USING (day)
    GROUP BY day, mrr
)
SELECT *, store_mrr + web_mrr AS mrr, 12 * (store_mrr + web_mrr) AS arr FROM web
