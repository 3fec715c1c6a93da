-- uses: lifecycle
WITH grid AS (
    SELECT application_id, unnest(['all', 'US', 'GB']) AS geo FROM apps
), valid AS (
    SELECT application_id, geo, count(*) FILTER (NOT refund) AS size, sum(net) AS net
    FROM grid JOIN lifecycle USING (application_id)
    WHERE geo IN ('all', country_code) AND week_product AND (refund OR (name = 'renewal' AND proceeds > 0))
        AND purchased_at >= TIMESTAMPTZ '2024-04-02 12:00:00+00'
    GROUP BY application_id, geo
    HAVING size >= 30 AND sum(net) > 0
)
SELECT g.application_id, g.geo,
    round(coalesce(1000 * own.net / own.size, 1000 * app.net / app.size)) / 1000 AS weekly_proceeds,
    coalesce(own.size, app.size, 0) AS sample_size,
    CASE WHEN own.size > 0 THEN if(g.geo = 'all', 'app', 'app_geo') WHEN app.size > 0 THEN 'app_fallback' END
        AS source
FROM grid AS g
LEFT JOIN valid AS own ON own.application_id = g.application_id AND own.geo = g.geo
LEFT JOIN valid AS app ON app.application_id = g.application_id AND app.geo = 'all'
