-- uses: lifecycle, merged_rows
WITH known AS (
    SELECT DISTINCT event_id, application_id, original_transaction_id, name,
        if(is_refund, 'refund', 'payment') AS kind, ts, epoch_us(purchased_at) // 1000 AS purchased_at_ms, price
    FROM revenue_events
    WHERE purchased_at IS NOT NULL
        AND event_id IN (SELECT event_id FROM lifecycle WHERE (paid OR refund) AND subscription IS NOT NULL)
), recorded AS (
    SELECT *, if(payment, 'payment', transaction_type) AS kind FROM merged_rows WHERE NOT is_sandbox
)
SELECT * FROM known ANTI JOIN recorded USING (original_transaction_id, purchased_at_ms, kind)
