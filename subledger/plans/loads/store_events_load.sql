WITH documents AS (
    SELECT ingest_id, received_at,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM store_feed
), members AS (
    SELECT ingest_id,
        map_from_entries(list((m.key, m.value ->> '$')) FILTER (m.type = 'VARCHAR')) AS text,
        map_from_entries(list((m.key, m.value ->> '$')) FILTER (m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
            AS number
    FROM documents, json_each(doc, '$.data') AS m
    WHERE json_type(doc, '$.data') = 'OBJECT'
    GROUP BY ingest_id
)
SELECT ingest_id, received_at, doc IS NOT NULL AS valid,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS event_type,
    text['bundleId'] AS bundle_id,
    text['productId'] AS product_id,
    text['store'] AS store,
    text['environment'] AS environment,
    text['periodType'] AS period_type,
    CASE (doc -> '$.data.isTrialConversion')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
        AS is_trial_conversion,
    TRY_CAST(number['price'] AS DECIMAL(18, 6)) AS price,
    TRY_CAST(number['proceeds'] AS DECIMAL(18, 6)) AS proceeds,
    TRY_CAST(number['priceInPurchasedCurrency'] AS DECIMAL(18, 6)) AS price_local,
    text['currencyCode'] AS currency,
    text['countryCode'] AS country_code,
    text['originalAppUserId'] AS app_user_id,
    text['originalTransactionId'] AS original_transaction_id,
    CASE
        WHEN json_type(doc, '$.data.purchasedAt') IN ('BIGINT', 'UBIGINT')
            THEN nullif(TRY_CAST(number['purchasedAt'] AS BIGINT), 0)
        WHEN text['purchasedAt'] ~ '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'
            THEN epoch_ms(date_trunc('millisecond', TRY_CAST(text['purchasedAt'] AS TIMESTAMPTZ)))
    END AS purchased_at_ms
FROM documents LEFT JOIN members USING (ingest_id)
