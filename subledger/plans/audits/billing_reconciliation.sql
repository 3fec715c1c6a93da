-- uses: invoice_payments, charge_transactions, merged_rows
WITH provider AS (
    SELECT dedupe_key, transaction_type = 'refund' AS is_refund, sum(price) AS provider_price
    FROM (SELECT * FROM invoice_payments UNION ALL BY NAME SELECT * FROM charge_transactions)
    GROUP BY 1, 2
), ledger AS (
    SELECT dedupe_key, transaction_type = 'refund' AS is_refund, sum(price) AS ledger_price, count(*) AS copies
    FROM merged_rows
    WHERE dedupe_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT dedupe_key, is_refund,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN provider_price IS NULL THEN 'unexpected'
        WHEN copies > 1 THEN 'doubled'
        WHEN provider_price <> ledger_price THEN 'amount_differs'
    END AS problem,
    provider_price, ledger_price, coalesce(copies, 0) AS ledger_rows
FROM provider FULL JOIN ledger USING (dedupe_key, is_refund)
WHERE problem IS NOT NULL
