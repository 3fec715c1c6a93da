-- The product, app, subscription and user of every exported object and, by ingest_id, every delivered one.
-- uses: billing_notices, rule_patterns
WITH invoices AS (
    SELECT 'invoice' AS kind, id AS object_id, customer, subscription,
        coalesce(nullif(lines.data[1].price.id, ''), nullif(lines.data[1].plan.id, '')) AS price_id,
        coalesce(nullif(lines.data[1].price.product, ''), nullif(lines.data[1].plan.product, '')) AS product,
        subscription_details.metadata AS inherited,
        coalesce(subscription_details.metadata, metadata) AS metadata
    FROM billing_invoices
), notices AS (
    SELECT *, starts_with(text['$.type'], 'invoice.') AS is_invoice,
        if(is_invoice AND json_type(doc, '$.data.object.subscription_details.metadata') = 'OBJECT',
            'subscription_details.metadata.', 'metadata.') AS m
    FROM billing_notices
), objects AS (
    SELECT * FROM invoices
    UNION ALL BY NAME
    SELECT 'charge' AS kind, id AS object_id, customer, invoice, description, metadata FROM billing_charges
    UNION ALL BY NAME
    SELECT ingest_id, coalesce(nullif(text['id'], ''), concat('evt_', text['$.id'])) AS object_id,
        text['customer'] AS customer,
        if(is_invoice, text['subscription'], NULL) AS subscription,
        if(is_invoice, coalesce(
            nullif(text['lines.data[0].price.id'], ''), nullif(text['lines.data[0].plan.id'], '')
        ), NULL) AS price_id,
        if(is_invoice, coalesce(
            nullif(text['lines.data[0].price.product'], ''), nullif(text['lines.data[0].plan.product'], '')
        ), NULL) AS product,
        if(is_invoice, NULL, text['invoice']) AS invoice,
        if(is_invoice, NULL, text['description']) AS description,
        {
            'origin_app_id': text[m || 'origin_app_id'], 'app_id': text[m || 'app_id'],
            'account_uid': text[m || 'account_uid'], 'app_user_id': text[m || 'app_user_id'],
            'handle': text[m || 'handle'], 'offer_kind': text[m || 'offer_kind'], 'plan': text[m || 'plan']
        } AS metadata
    FROM notices
), linked AS (
    SELECT o.ingest_id, o.kind, o.object_id, nullif(o.customer, '') AS customer,
        nullif(coalesce(i.subscription, o.subscription), '') AS subscription,
        coalesce(i.price_id, o.price_id) AS price_id,
        coalesce(i.inherited, o.metadata) AS metadata,
        coalesce(if(coalesce(i.product, o.product) IS NULL, o.description, p.name), '') AS name
    FROM objects AS o
    LEFT JOIN invoices AS i ON i.object_id = nullif(o.invoice, '')
    LEFT JOIN billing_products AS p ON p.id = coalesce(i.product, o.product)
), labels AS (
    SELECT name, arg_min(app_name, rule_id) AS label, min(rule_id) AS rule_id
    FROM (SELECT DISTINCT name FROM linked)
    JOIN rule_patterns ON rule_set = 'billing' AND regexp_matches(lower(name), pattern)
    GROUP BY name
)
SELECT ingest_id, kind, object_id, coalesce(price_id, name) AS product_id,
    coalesce(app_name, label, nullif(name, ''), 'Web') AS app_name,
    coalesce(subscription, customer, object_id) AS original_transaction_id,
    coalesce(
        nullif(metadata.account_uid, ''), nullif(metadata.app_user_id, ''), nullif(metadata.handle, ''), customer, ''
    ) AS app_user_id,
    if(app_name IS NULL, rule_id, NULL) AS rule_id
FROM linked
LEFT JOIN labels USING (name)
LEFT JOIN apps ON application_id::VARCHAR = coalesce(nullif(metadata.origin_app_id, ''), metadata.app_id)
