-- Each billing delivery, with the strings and integers of its envelope in maps by their JSON path.
WITH documents AS (
    SELECT ingest_id, received_at,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body, '$.data.object') = 'OBJECT' THEN body::JSON END
        END AS doc
    FROM billing_feed
), leaves AS (
    SELECT ingest_id, replace(replace(leaf.fullkey, '"', ''), '$.data.object.', '') AS path, leaf.type,
        leaf.value ->> '$' AS value
    FROM documents, json_tree(doc) AS leaf
), maps AS (
    SELECT ingest_id,
        map_from_entries(list((path, value)) FILTER (type = 'VARCHAR')) AS text,
        map_from_entries(list((path, TRY_CAST(value AS BIGINT))) FILTER (type IN ('BIGINT', 'UBIGINT')))
            AS number
    FROM leaves
    GROUP BY ingest_id
)
SELECT * FROM documents LEFT JOIN maps USING (ingest_id)
