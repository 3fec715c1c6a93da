-- uses: ranked_movements
SELECT place::INT AS position, ingest_id, received_at, transaction_type, app_name, product_id, price, price_local,
    currency, store, country_code, app_user_id
FROM ranked_movements
WHERE place <= 60
