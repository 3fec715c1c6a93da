-- Each usable rule as a regular expression.
SELECT rule_id, rule_set, app_name, application_id,
    CASE match_kind
        WHEN 'contains' THEN regexp_escape(keyword)
        WHEN 'prefix' THEN '\A' || regexp_escape(keyword)
        WHEN 'equals' THEN '\A' || regexp_escape(keyword) || '\z'
    END AS pattern
FROM label_rules
WHERE if(rule_set = 'spend', application_id IS NOT NULL, app_name IS NOT NULL)
