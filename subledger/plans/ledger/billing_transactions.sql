-- uses: billing_notices, billing_events_load, attributed_objects
WITH events AS (
    SELECT e.*, doc, text, number FROM billing_events_load AS e JOIN billing_notices USING (ingest_id)
), movements AS (
    SELECT *,
        CASE
            WHEN text['billing_reason'] = 'subscription_create' THEN if(
                (json_type(doc, '$.data.object.lines.data[0].period') = 'OBJECT'
                    AND number['lines.data[0].plan.trial_period_days'] <> 0)
                    OR text['subscription_details.metadata.offer_kind'] = 'trial',
                'trial_to_paid', 'new_subscription')
            WHEN text['billing_reason'] IN ('manual', 'subscription_threshold') THEN 'one_time_purchase'
            ELSE 'renewal'
        END AS transaction_type,
        amount_paid AS minor_units, text['account_country'] AS country, NULL AS plan_product_id
    FROM events
    WHERE event_type IN ('invoice.paid', 'invoice.payment_succeeded') AND amount_paid > 0
    UNION ALL
    SELECT *, if(text['metadata.plan'] <> '', 'new_subscription', 'one_time_purchase'), amount,
        text['billing_details.address.country'], 'charge:' || nullif(text['metadata.plan'], '')
    FROM events
    WHERE event_type = 'charge.succeeded' AND status = 'succeeded' AND amount <> 0 AND nullif(invoice, '') IS NULL
    UNION ALL
    SELECT *, 'refund', -abs(coalesce(nullif(amount_refunded, 0), amount, 0)),
        text['billing_details.address.country'], NULL
    FROM events
    WHERE event_type = 'charge.refunded'
)
SELECT ingest_id, received_at, event_type, transaction_type, a.object_id AS dedupe_key, app_name,
    coalesce(plan_product_id, product_id) AS product_id, minor_units * 0.01 AS price,
    upper(coalesce(nullif(currency, ''), 'USD')) AS currency, upper(coalesce(country, '')) AS country_code,
    purchased_at_ms, app_user_id, original_transaction_id, is_sandbox
FROM movements JOIN attributed_objects AS a USING (ingest_id)
