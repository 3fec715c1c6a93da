-- uses: lifecycle, store_ledger_ingest, rule_patterns
WITH candidates AS (
    SELECT event_id, name AS event_type,
        CASE
            WHEN price < 0 THEN 'refund'
            WHEN name = 'initial_purchase' THEN if(upper(period_type) = 'TRIAL', NULL, 'new_subscription')
            WHEN name = 'renewal'
                THEN if(is_trial_conversion OR upper(period_type) IN ('TRIAL', 'INTRO'), 'trial_to_paid', 'renewal')
            WHEN name = 'non_renewing_purchase' THEN 'one_time_purchase'
            WHEN name IN ('billing_issue', 'cancellation', 'expiration') THEN name
        END AS transaction_type,
        coalesce(product_id, '') AS product_id, price, proceeds, coalesce(country_code, '') AS country_code,
        ts AS received_at, epoch_us(purchased_at) // 1000 AS purchased_at_ms,
        is_trial_conversion IS TRUE AS is_trial_conversion, coalesce(app_user_id, '') AS app_user_id,
        original_transaction_id
    FROM lifecycle
    ANTI JOIN (FROM lifecycle WHERE regexp_matches(product_id, '^(live:|test:)?price_')) AS web
        USING (application_id, subscription)
    WHERE subscription IS NOT NULL AND purchased_at IS NOT NULL AND ts < TIMESTAMPTZ '2024-07-01 12:00:00+00'
), missing AS (
    FROM candidates
    ANTI JOIN stored_ledger USING (original_transaction_id, transaction_type, purchased_at_ms)
    ANTI JOIN store_ledger_ingest USING (original_transaction_id, transaction_type, purchased_at_ms)
    WHERE transaction_type IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY original_transaction_id, transaction_type, purchased_at_ms ORDER BY received_at, event_id
    )
), names AS (
    SELECT product_id, arg_min(app_name, rule_id) AS ruled
    FROM missing JOIN rule_patterns ON rule_set = 'store' AND regexp_matches(lower(product_id), pattern)
    GROUP BY product_id
)
SELECT event_id, event_type, transaction_type,
    coalesce(ruled, string_split(product_id, '.')[3], nullif(product_id, ''), 'Unknown') AS app_name,
    missing.* EXCLUDE (event_id, event_type, transaction_type), false AS is_sandbox, true AS backfilled
FROM missing LEFT JOIN names USING (product_id)
