-- Production lifecycle events, each once, with the terms that the reports use.
SELECT * EXCLUDE (price, proceeds),
    coalesce(price, 0) AS price,
    coalesce(proceeds, 0) AS proceeds,
    nullif(original_transaction_id, '') AS subscription,
    timezone('UTC', ts)::DATE AS day,
    is_refund IS TRUE AS refund,
    name IN ('initial_purchase', 'renewal', 'non_renewing_purchase', 'product_change') AS charge,
    charge AND NOT refund AND coalesce(proceeds, 0) > 0 AS paid,
    name IN ('cancellation', 'billing_issue', 'expiration') OR (cancel_reason = 'BILLING_ERROR') IS TRUE AS loss,
    coalesce(if(refund, -abs(proceeds), proceeds), 0) AS net,
    (lower(period_type) = 'trial') IS TRUE AS trial,
    if(regexp_matches(lower(product_id), 'annual|year'), 'annual', 'weekly') AS plan,
    contains(lower(product_id), 'week') IS TRUE AS week_product
FROM (SELECT DISTINCT * FROM revenue_events WHERE NOT is_sandbox)
