-- uses: spend_by_pull
SELECT * RENAME (pulled_at AS updated_at)
FROM spend_by_pull
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY application_id, geo, spend_date)
