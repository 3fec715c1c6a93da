-- uses: scoped_behaviour, scoped_lifecycle
WITH purchases AS (
    SELECT DISTINCT scope, app_user_id, day FROM scoped_lifecycle
    WHERE app_user_id <> '' AND (
        (name = 'renewal' AND is_trial_conversion) OR (name = 'initial_purchase' AND lower(period_type) <> 'trial')
    )
), waits AS (
    SELECT i.scope, i.day, min(p.day - i.day) AS wait
    FROM (SELECT DISTINCT scope, day, app_user_id FROM scoped_behaviour WHERE name = 'app_install') AS i
    LEFT JOIN purchases AS p ON p.scope = i.scope AND p.app_user_id = i.app_user_id AND p.day >= i.day
    GROUP BY i.scope, i.day, i.app_user_id
)
SELECT scope, day, age, count(*) AS new_users, count(wait) AS ever_paid, count(*) FILTER (wait <= age) AS paid_users,
    if(day + age < '2024-07-01', 100 * paid_users / new_users, NULL) AS paid_rate,
    if(day + age < '2024-07-01', 100 * paid_users / nullif(ever_paid, 0), NULL) AS captured_pct
FROM waits, unnest([0, 1, 2, 3, 4, 7, 14, 30]) AS ages(age)
GROUP BY scope, day, age
