-- uses: attributed_objects
SELECT * EXCLUDE (ingest_id, rule_id) FROM attributed_objects WHERE ingest_id IS NULL
