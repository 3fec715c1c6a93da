WITH documents AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(meta) THEN CASE WHEN json_type(meta) = 'OBJECT' THEN meta END END AS m,
        CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT' THEN props END END AS p
    FROM app_events
    WHERE NOT is_sandbox
)
SELECT event_id, application_id, name, ts, timezone('UTC', ts)::DATE AS day,
    if(json_type(m, '$.appUserId') = 'VARCHAR', m ->> '$.appUserId', '') AS app_user_id,
    if(json_type(p, '$.original_app_user_id') = 'VARCHAR', p ->> '$.original_app_user_id', '')
        AS original_app_user_id,
    coalesce(
        CASE WHEN json_type(p, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(p ->> '$.price' AS DECIMAL(28, 6)) END,
        0
    ) AS price,
    (meta IS NOT NULL AND m IS NULL) OR (props IS NOT NULL AND p IS NULL) AS bad_json
FROM documents
