-- The same-day install funnel for all dates.
-- uses: scoped_behaviour, scoped_lifecycle
WITH installers AS (
    SELECT DISTINCT scope, day, app_user_id FROM scoped_behaviour WHERE name = 'app_install'
), viewers AS (
    SELECT DISTINCT scope, day, app_user_id FROM scoped_behaviour WHERE name = 'paywall_open' AND app_user_id <> ''
), triers AS (
    SELECT DISTINCT scope, day, app_user_id FROM scoped_lifecycle
    WHERE name = 'initial_purchase' AND trial AND paywall_id > 0 AND app_user_id <> ''
)
SELECT scope, day, count(*) AS new_users, count(viewers.app_user_id) AS paywalled_users,
    count(triers.app_user_id) AS trial_users
FROM installers LEFT JOIN viewers USING (scope, day, app_user_id) LEFT JOIN triers USING (scope, day, app_user_id)
GROUP BY scope, day
