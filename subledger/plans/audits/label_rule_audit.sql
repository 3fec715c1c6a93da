-- uses: rule_patterns, store_app_attribution, attributed_objects, repair_actions, spend_rows_load
WITH decisions(rule_id, decided) AS (
    SELECT rule_id, deliveries FROM store_app_attribution
    UNION ALL SELECT rule_id, 1 FROM attributed_objects WHERE ingest_id IS NULL
    UNION ALL SELECT rule_id, 1 FROM repair_actions WHERE action = 'relabel'
    UNION ALL
    SELECT min(rule_id), 1
    FROM spend_rows_load JOIN rule_patterns ON rule_set = 'spend' AND regexp_matches(lower(app_label), pattern)
    GROUP BY report_id, position
)
SELECT rule_id, rule_set, match_kind, keyword,
    (
        SELECT min(p.rule_id) FROM label_rules AS p SEMI JOIN rule_patterns USING (rule_id)
        WHERE p.rule_set = r.rule_set AND p.rule_id < r.rule_id AND CASE p.match_kind
            WHEN 'contains' THEN contains(r.keyword, p.keyword)
            WHEN 'prefix' THEN r.match_kind <> 'contains' AND starts_with(r.keyword, p.keyword)
            ELSE r.match_kind = 'equals' AND r.keyword = p.keyword
        END
    ) AS outranked_by,
    (SELECT coalesce(sum(decided), 0)::BIGINT FROM decisions AS d WHERE d.rule_id = r.rule_id) AS rows_decided
FROM label_rules AS r
