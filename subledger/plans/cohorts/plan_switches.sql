-- uses: lifecycle
WITH neighbours AS (
    SELECT application_id, subscription, lag(product_id) OVER w AS from_product, product_id AS to_product,
        lag(plan) OVER w AS from_plan, plan AS to_plan, proceeds - lag(proceeds) OVER w AS change
    FROM lifecycle
    WHERE paid AND subscription IS NOT NULL AND purchased_at IS NOT NULL AND product_id <> ''
    WINDOW w AS (PARTITION BY application_id, subscription ORDER BY purchased_at, event_id)
)
SELECT application_id, from_product, to_product, from_plan, to_plan, count(*) AS switches,
    count(DISTINCT subscription) AS subscriptions, sum(change) AS proceeds_change
FROM neighbours
WHERE from_product <> to_product
GROUP BY 1, 2, 3, 4, 5
