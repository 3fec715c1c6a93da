-- uses: rule_patterns
WITH pages AS (
    SELECT report_id, pulled_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.rows[*]') END AS items
    FROM spend_reports
), elements AS (
    SELECT report_id, pulled_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS position FROM pages
), texts AS (
    SELECT report_id, pulled_at, position,
        if(json_type(item, '$.app') = 'VARCHAR', item ->> '$.app', '') AS app_label,
        if(json_type(item, '$.day') = 'VARCHAR', item ->> '$.day', '') AS day_field,
        if(json_type(item, '$.date') = 'VARCHAR', item ->> '$.date', '') AS date_field,
        if(json_type(item, '$.country') = 'VARCHAR', item ->> '$.country', '') AS country,
        left(if(day_field = '', date_field, day_field), 10) AS day_text,
        json_type(item, '$.network_cost') AS cost_type,
        item ->> '$.network_cost' AS cost
    FROM elements
), labels AS (
    SELECT app_label, arg_min(application_id, rule_id) AS application_id
    FROM (SELECT DISTINCT app_label FROM texts)
    JOIN rule_patterns ON rule_set = 'spend' AND regexp_matches(lower(app_label), pattern)
    GROUP BY app_label
)
SELECT report_id, position::INT AS position, pulled_at, app_label, application_id,
    CASE WHEN day_text ~ '\d{4}-\d\d-\d\d' THEN TRY_CAST(day_text AS DATE) END AS spend_date,
    CASE lower(country) WHEN 'united states' THEN 'US' WHEN 'united kingdom' THEN 'GB' END AS country_code,
    coalesce(CASE WHEN cost_type = 'DOUBLE' OR cost ~ '[+-]?[\d.]+' THEN TRY_CAST(cost AS DECIMAL(22, 2)) END, 0)
        AS spend_usd,
    CASE WHEN application_id IS NULL THEN 'unmapped_app' WHEN spend_date IS NULL THEN 'bad_date' ELSE 'ok' END
        AS status
FROM texts LEFT JOIN labels USING (app_label)
