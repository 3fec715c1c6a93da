SELECT id AS dedupe_key,
    CASE
        WHEN billing_reason = 'subscription_create' THEN if(
            (lines.data[1].period IS NOT NULL AND lines.data[1].plan.trial_period_days <> 0)
                OR subscription_details.metadata.offer_kind = 'trial',
            'trial_to_paid', 'new_subscription')
        WHEN billing_reason IN ('manual', 'subscription_threshold') THEN 'one_time_purchase'
        ELSE 'renewal'
    END AS transaction_type,
    amount_paid * 0.01 AS price,
    upper(coalesce(nullif(currency, ''), 'USD')) AS currency,
    upper(coalesce(account_country, '')) AS country_code,
    1000 * created AS purchased_at_ms,
    livemode IS FALSE AS is_sandbox
FROM billing_invoices
WHERE status = 'paid' AND amount_paid > 0
