-- uses: store_events_load, store_app_attribution
SELECT ingest_id, event_type,
    CASE
        WHEN price < 0 THEN 'refund'
        WHEN event_type = 'initial_purchase' THEN if(period_type = 'TRIAL', NULL, 'new_subscription')
        WHEN event_type = 'renewal'
            THEN if(is_trial_conversion OR period_type IN ('TRIAL', 'INTRO'), 'trial_to_paid', 'renewal')
        WHEN event_type = 'non_renewing_purchase' THEN 'one_time_purchase'
        WHEN event_type IN ('billing_issue', 'cancellation', 'expiration') THEN event_type
    END AS transaction_type,
    app_name, a.product_id,
    coalesce(price, 0) AS price, coalesce(proceeds, 0) AS proceeds, coalesce(price_local, 0) AS price_local,
    coalesce(nullif(currency, ''), 'USD') AS currency,
    coalesce(nullif(store, ''), 'UNKNOWN') AS store,
    coalesce(nullif(environment, ''), 'PRODUCTION') AS environment,
    coalesce(country_code, '') AS country_code,
    received_at, purchased_at_ms, is_trial_conversion IS TRUE AS is_trial_conversion,
    coalesce(app_user_id, '') AS app_user_id,
    coalesce(original_transaction_id, '') AS original_transaction_id,
    (e.environment = 'SANDBOX') IS TRUE AS is_sandbox
FROM store_events_load AS e
JOIN store_app_attribution AS a
    ON a.bundle_id = coalesce(e.bundle_id, '') AND a.product_id = coalesce(e.product_id, '')
WHERE transaction_type IS NOT NULL AND upper(e.store) IS DISTINCT FROM 'WEBPAY'
