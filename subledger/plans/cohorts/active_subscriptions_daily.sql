-- uses: lifecycle
WITH calendar AS (
    SELECT application_id, DATE '2024-01-03' + unnest(range(181))::INT AS day FROM apps
), periods AS (
    SELECT application_id, subscription, timezone('UTC', purchased_at) AS bought,
        timezone('UTC', expiration_at) AS expires
    FROM lifecycle
    WHERE paid AND subscription IS NOT NULL
), states AS (
    SELECT c.application_id, day, bool_or(expires > day) AS today, bool_or(bought <= day - 1) AS yesterday
    FROM calendar AS c JOIN periods AS p ON p.application_id = c.application_id AND bought <= day AND expires > day - 1
    GROUP BY c.application_id, day, subscription
)
SELECT application_id, day, count(*) FILTER (today) AS active,
    count(*) FILTER (today AND NOT yesterday) AS gained, count(*) FILTER (yesterday AND NOT today) AS lapsed
FROM calendar LEFT JOIN states USING (application_id, day)
GROUP BY application_id, day
