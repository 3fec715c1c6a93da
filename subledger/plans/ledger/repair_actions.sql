-- Every stored row with what a repair does to it; rows of other stores have no action.
-- uses: rule_patterns
WITH stored AS (
    SELECT *, nullif(regexp_extract(product_id, 'price_[A-Za-z0-9]+'), '') AS price_id FROM stored_ledger
), prices AS (
    SELECT price_id, arg_min(app_name, rule_id) AS real_app, min(rule_id) AS rule_id
    FROM (SELECT DISTINCT price_id FROM stored)
    JOIN rule_patterns ON rule_set = 'price' AND regexp_matches(price_id, pattern)
    GROUP BY price_id
)
SELECT * EXCLUDE (price_id),
    CASE WHEN store = 'WEBPAY' THEN CASE
        WHEN backfilled THEN 'delete'
        WHEN app_name = 'Web Sales' OR app_name ^@ 'price_' OR app_name ^@ 'live:price_' OR app_name ^@ 'test:price_'
            THEN if(real_app IS NULL, 'ambiguous', 'relabel')
        ELSE 'already_clean'
    END END AS action
FROM stored LEFT JOIN prices USING (price_id)
