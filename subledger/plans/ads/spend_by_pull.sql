-- Each pull's spend per app, geo and day.
-- uses: spend_rows_load
SELECT application_id, geo, spend_date, sum(spend_usd) AS spend_usd, count(*) AS source_rows, pulled_at
FROM (SELECT *, unnest(['all', country_code]) AS geo FROM spend_rows_load WHERE status = 'ok')
WHERE geo IS NOT NULL
GROUP BY application_id, geo, spend_date, pulled_at
