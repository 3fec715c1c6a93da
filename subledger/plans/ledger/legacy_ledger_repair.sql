-- uses: repair_actions
SELECT * EXCLUDE (real_app, rule_id, action) REPLACE (if(action = 'relabel', real_app, app_name) AS app_name),
    (action = 'relabel') IS TRUE AS relabeled_from_legacy
FROM repair_actions
WHERE action IS DISTINCT FROM 'delete'
