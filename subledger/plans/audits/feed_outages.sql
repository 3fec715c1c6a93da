WITH deliveries AS (
    SELECT *, epoch_us(received_at) // 3600000000 AS hour
    FROM (SELECT 'store' AS feed, received_at FROM store_feed UNION ALL SELECT 'billing', received_at FROM billing_feed)
), silences AS (
    SELECT feed, hour, received_at AS silent_from, lead(received_at) OVER w IS NULL AS is_open,
        coalesce(lead(received_at) OVER w, TIMESTAMPTZ '2024-07-01 12:00:00+00') AS silent_until,
        least(hour - min(hour) OVER w + 1, 168) AS hours_known,
        (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours
    FROM deliveries
    WINDOW w AS (PARTITION BY feed ORDER BY received_at)
    QUALIFY silent_hours >= 1
)
SELECT s.feed, silent_from, silent_until, is_open, count(*) / hours_known AS hourly_rate, silent_hours,
    silent_hours * hourly_rate AS missed_deliveries, missed_deliveries >= 25 AS is_outage
FROM silences AS s JOIN deliveries AS d ON d.feed = s.feed AND d.hour BETWEEN s.hour - 167 AND s.hour
GROUP BY s.feed, silent_from, silent_until, is_open, hours_known, silent_hours
