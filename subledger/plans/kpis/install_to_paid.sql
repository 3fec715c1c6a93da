-- uses: scoped_behaviour, scoped_lifecycle
WITH payers AS (
    SELECT DISTINCT scope, app_user_id FROM scoped_lifecycle
    WHERE day BETWEEN '2024-06-24' AND '2024-07-01' AND app_user_id <> '' AND (
        (name = 'renewal' AND is_trial_conversion) OR (name = 'initial_purchase' AND lower(period_type) <> 'trial')
    )
)
SELECT scope, day, count(DISTINCT app_user_id) AS new_users, count(DISTINCT payers.app_user_id) AS paid_users,
    100 * paid_users / new_users AS install_to_paid_rate
FROM scoped_behaviour LEFT JOIN payers USING (scope, app_user_id)
WHERE name = 'app_install' AND day BETWEEN '2024-06-25' AND '2024-06-27'
GROUP BY scope, day
