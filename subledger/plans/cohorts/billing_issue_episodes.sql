-- uses: lifecycle
WITH signals AS (
    SELECT *,
        first_value(if(paid, {'id': event_id, 'ts': ts, 'proceeds': proceeds}, NULL) IGNORE NULLS) OVER (
            PARTITION BY application_id, subscription ORDER BY ts, event_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS recovery
    FROM lifecycle
    WHERE subscription IS NOT NULL
), episodes AS (
    SELECT application_id, subscription, recovery, min(ts) AS opened_at, min((ts, event_id)) AS opening,
        count(*) AS issues
    FROM signals
    WHERE name = 'billing_issue'
    GROUP BY application_id, subscription, recovery
)
SELECT application_id, subscription AS original_transaction_id,
    row_number() OVER (PARTITION BY application_id, subscription ORDER BY opening) AS episode,
    opened_at, issues, recovery.ts AS recovered_at, recovery.proceeds AS recovered_proceeds,
    (epoch_us(recovery.ts) - epoch_us(opened_at)) / 3600e6 AS hours_to_recover
FROM episodes
