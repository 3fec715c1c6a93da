-- uses: billing_notices
SELECT ingest_id, received_at, doc IS NOT NULL AS valid,
    text['$.id'] AS envelope_id,
    text['$.type'] AS event_type,
    text['id'] AS object_id,
    text['status'] AS status,
    text['customer'] AS customer,
    text['subscription'] AS subscription,
    text['invoice'] AS invoice,
    text['currency'] AS currency,
    number['amount_paid'] AS amount_paid,
    number['amount'] AS amount,
    number['amount_refunded'] AS amount_refunded,
    1000 * coalesce(nullif(number['created'], 0), number['$.created']) AS purchased_at_ms,
    CASE WHEN doc IS NOT NULL THEN coalesce((doc -> '$.livemode')::VARCHAR = 'false', false) END AS is_sandbox,
    CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.data.object.lines.data'), 0) END::INT
        AS line_count
FROM billing_notices
