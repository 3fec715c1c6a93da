-- The exact counts that the rolling paywall reach estimates.
-- uses: scoped_behaviour
WITH views AS (
    SELECT DISTINCT scope, day, app_user_id FROM scoped_behaviour WHERE name = 'paywall_open' AND app_user_id <> ''
)
SELECT d.scope, d.day,
    count(DISTINCT app_user_id) FILTER (v.day = d.day) AS users_1d,
    count(DISTINCT app_user_id) FILTER (v.day > d.day - 7) AS users_7d,
    count(DISTINCT app_user_id) AS users_30d
FROM (SELECT DISTINCT scope, day FROM views) AS d
JOIN views AS v ON v.scope = d.scope AND v.day BETWEEN d.day - 29 AND d.day
GROUP BY d.scope, d.day
