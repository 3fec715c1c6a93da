-- uses: lifecycle
WITH payments AS (
    SELECT event_id, application_id, original_transaction_id, price, nullif(subscription, '0') AS known,
        (epoch_us(expiration_at) - epoch_us(purchased_at) >= 86400000000) IS TRUE AS dated,
        epoch_us(coalesce(purchased_at, ts)) AS starts,
        if(dated, epoch_us(expiration_at), starts + 86400000000
            * CASE WHEN plan = 'annual' THEN 365 WHEN product_id ILIKE '%month%' THEN 30 ELSE 7 END) AS ends,
        lead(starts) OVER (PARTITION BY application_id, subscription ORDER BY starts, event_id) AS next_start
    FROM lifecycle
    WHERE paid AND price > 0 AND name <> 'non_renewing_purchase'
), followed AS (
    SELECT p.*, min(epoch_us(ts)) FILTER (refund) AS refunded,
        min(epoch_us(ts)) FILTER (name = 'billing_issue') AS failed,
        min(epoch_us(ts)) FILTER (name = 'expiration') AS expired
    FROM payments AS p
    LEFT JOIN lifecycle AS e
        ON e.application_id = p.application_id AND e.subscription = p.known AND epoch_us(ts) >= starts
    GROUP BY ALL
), spans AS (
    SELECT *, 'unidentified' AS part, starts AS since, ends AS until FROM followed WHERE known IS NULL
    UNION ALL
    SELECT *, 'undated', starts, least(ends, next_start) FROM followed WHERE known IS NOT NULL AND NOT dated
    UNION ALL
    SELECT *, 'active', starts, least(ends, next_start, refunded) FROM followed WHERE known IS NOT NULL AND dated
    UNION ALL
    SELECT *, 'refunded', refunded, least(ends, next_start) FROM followed WHERE dated
    UNION ALL
    SELECT *, 'in_grace', greatest(ends, failed), least(ends + 16 * 86400000000, next_start, refunded, expired)
    FROM followed WHERE dated AND failed IS NOT NULL
)
SELECT event_id, part, application_id, original_transaction_id,
    make_timestamptz(since) AS starts_at, make_timestamptz(until) AS ends_at,
    (2 * (price * 1000000::HUGEINT)::HUGEINT * 262980000 + ends - starts) // (2 * (ends - starts)) * 0.01 AS mrr
FROM spans
WHERE since < until
