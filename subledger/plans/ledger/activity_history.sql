-- uses: ranked_movements
SELECT r.ingest_id, (r.place - 1) // 60 + 1 AS page, ((r.place - 1) % 60 + 1)::INT AS position,
    c.received_at AS cursor_received_at, c.ingest_id AS cursor_ingest_id,
    r.received_at, r.transaction_type, r.app_name, r.price
FROM ranked_movements AS r LEFT JOIN ranked_movements AS c ON c.place = (r.place - 1) // 60 * 60
