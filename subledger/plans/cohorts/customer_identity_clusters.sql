-- uses: lifecycle
WITH RECURSIVE known AS (
    SELECT * FROM lifecycle WHERE app_user_id NOT IN ('', 'guest')
), holders AS (
    SELECT DISTINCT application_id, subscription, app_user_id FROM known WHERE subscription <> '0'
), links AS (
    SELECT DISTINCT a.app_user_id AS one, b.app_user_id AS other
    FROM holders AS a JOIN holders AS b USING (application_id, subscription)
), reach(app_user_id, reached) AS (
    SELECT app_user_id, app_user_id FROM known
    UNION
    SELECT app_user_id, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT app_user_id, min(reached) AS customer_id FROM reach GROUP BY app_user_id
), customers AS (
    SELECT customer_id, count(DISTINCT app_user_id) AS customer_users,
        sum(if(charge OR refund, net, 0)) AS customer_net
    FROM members JOIN known USING (app_user_id)
    GROUP BY customer_id
)
SELECT app_user_id, customer_id, customer_users, customer_net FROM members JOIN customers USING (customer_id)
