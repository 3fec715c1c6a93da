-- uses: ranked_movements
SELECT ingest_id, app_name, (row_number() OVER (PARTITION BY app_name ORDER BY place))::INT AS app_position,
    if(place <= 60, place, NULL)::INT AS position, received_at, transaction_type, price
FROM ranked_movements
QUALIFY app_position <= 60
