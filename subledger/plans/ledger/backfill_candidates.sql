-- The exported payments and refunds of the last 180 days, attributed.
-- uses: invoice_payments, charge_transactions, billing_attribution
WITH movements AS (
    SELECT 'invoice' AS kind, 'invoice.paid' AS event_type, * FROM invoice_payments
    UNION ALL BY NAME
    SELECT 'charge' AS kind, if(transaction_type = 'refund', 'charge.refunded', 'charge.succeeded') AS event_type, *
    FROM charge_transactions
)
SELECT m.*, app_name, coalesce(plan_product_id, product_id) AS product_id, original_transaction_id, app_user_id
FROM movements AS m JOIN billing_attribution AS a ON a.kind = m.kind AND a.object_id = m.dedupe_key
WHERE purchased_at_ms >= epoch_ms(TIMESTAMPTZ '2024-01-03 12:00:00+00')
