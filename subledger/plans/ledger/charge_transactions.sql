WITH movements AS (
    SELECT *, if(metadata.plan <> '', 'new_subscription', 'one_time_purchase') AS transaction_type,
        'charge:' || nullif(metadata.plan, '') AS plan_product_id, amount AS minor_units
    FROM billing_charges
    WHERE status = 'succeeded' AND amount > 0 AND nullif(invoice, '') IS NULL
    UNION ALL
    SELECT *, 'refund', NULL, -abs(coalesce(nullif(amount_refunded, 0), amount, 0))
    FROM billing_charges
    WHERE refunded OR amount_refunded > 0
)
SELECT id AS dedupe_key, transaction_type, plan_product_id, minor_units * 0.01 AS price,
    upper(coalesce(nullif(currency, ''), 'USD')) AS currency,
    upper(coalesce(billing_details.address.country, '')) AS country_code,
    1000 * created AS purchased_at_ms,
    livemode IS FALSE AS is_sandbox
FROM movements
