-- uses: lifecycle
WITH RECURSIVE signals AS (
    SELECT *, unnest(range(13)) AS monday,
        CASE
            WHEN paid THEN 'paying'
            WHEN name = 'initial_purchase' THEN 'unpaid'
            WHEN name = 'billing_issue' THEN 'troubled'
            WHEN name IN ('cancellation', 'expiration') THEN 'ended'
        END AS state
    FROM lifecycle
    WHERE subscription IS NOT NULL
), observed AS (
    SELECT application_id, subscription, monday, last(state ORDER BY ts, event_id) AS state
    FROM signals
    WHERE state IS NOT NULL AND day < DATE '2024-04-08' + 7 * monday::INT
    GROUP BY application_id, subscription, monday
), states AS (
    SELECT application_id, unnest(['unpaid', 'paying', 'troubled', 'ended']) AS state
    FROM (SELECT DISTINCT application_id FROM observed)
), rates AS (
    SELECT application_id, a.state, b.state AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY application_id, a.state) AS rate
    FROM observed AS a JOIN observed AS b USING (application_id, subscription)
    WHERE b.monday = a.monday + 1
    GROUP BY application_id, a.state, b.state
), forecast(application_id, week, state, expected) AS (
    SELECT application_id, 0, state, count(*)::DOUBLE FROM observed WHERE monday = 12 GROUP BY application_id, state
    UNION ALL
    SELECT application_id, week + 1, coalesce(next_state, state), sum(expected * coalesce(rate, 1))
    FROM forecast LEFT JOIN rates USING (application_id, state)
    WHERE week < 12
    GROUP BY 1, 2, 3
)
SELECT application_id, week, state, coalesce(expected, 0) AS expected
FROM (SELECT *, unnest(range(13))::INT AS week FROM states) LEFT JOIN forecast USING (application_id, week, state)
