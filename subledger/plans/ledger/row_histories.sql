-- Each row's recovery flag and lifetime totals under three ideas of its history, by pairing it with that history.
-- uses: merged_rows
WITH views AS (
    SELECT *, unnest(if(origin = 'stored', ['receipt'], ['receipt', 'own_feed', 'both_feeds'])) AS history
    FROM merged_rows
), pairs AS (
    SELECT r.arrival, r.history,
        max(h.received_at) FILTER (h.transaction_type = 'billing_issue') AS issue_at,
        max(h.received_at) FILTER (h.recurring) AS paid_at,
        count(*) FILTER (h.payment) AS payments,
        sum(CASE WHEN h.payment THEN h.price WHEN h.transaction_type = 'refund' THEN -abs(h.price) END) AS spend
    FROM views AS r JOIN merged_rows AS h USING (original_transaction_id, is_sandbox)
    WHERE original_transaction_id <> '' AND CASE r.history
        WHEN 'receipt' THEN h.arrival < r.arrival
        WHEN 'own_feed' THEN h.origin = 'stored' OR (h.origin = r.origin AND h.arrival < r.arrival)
        ELSE h.origin = 'stored' OR h.arrival < r.arrival
    END
    GROUP BY r.arrival, r.history
)
SELECT views.*,
    payment AND original_transaction_id <> '' AND backfilled IS NOT TRUE AS has_totals,
    transaction_type = 'renewal' AND dedupe_key IS NULL AND issue_at IS NOT NULL
        AND (paid_at IS NULL OR paid_at < issue_at) AS recovered_from_billing,
    CASE WHEN has_totals THEN round(coalesce(spend, 0) + price, 2) END AS lifetime_spend,
    CASE WHEN has_totals THEN coalesce(payments, 0) + 1 END AS lifetime_payments
FROM views LEFT JOIN pairs USING (arrival, history)
