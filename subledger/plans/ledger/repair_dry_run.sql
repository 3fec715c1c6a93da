-- uses: repair_actions
SELECT action, count(ingest_id) AS row_count
FROM (VALUES ('delete'), ('already_clean'), ('ambiguous'), ('relabel')) AS actions(action)
LEFT JOIN repair_actions USING (action)
GROUP BY action
