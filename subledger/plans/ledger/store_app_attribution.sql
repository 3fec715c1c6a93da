-- uses: store_events_load, rule_patterns
WITH products AS (
    SELECT coalesce(bundle_id, '') AS bundle_id, coalesce(product_id, '') AS product_id, count(*) AS deliveries
    FROM store_events_load
    WHERE valid
    GROUP BY 1, 2
)
SELECT DISTINCT ON (bundle_id, product_id) bundle_id, product_id,
    coalesce(app_name, string_split(product_id, '.')[3], nullif(product_id, ''), nullif(bundle_id, ''), 'Unknown')
        AS app_name,
    rule_id, deliveries
FROM products
LEFT JOIN rule_patterns ON rule_set = 'store' AND regexp_matches(lower(bundle_id || product_id), pattern)
ORDER BY rule_id
