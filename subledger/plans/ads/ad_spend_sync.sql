-- uses: spend_by_pull
SELECT application_id, geo, spend_date, coalesce(app_name, application_id::VARCHAR) AS app_name, spend_usd,
    pulled_at AS updated_at
FROM spend_by_pull LEFT JOIN apps USING (application_id)
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY application_id, geo, spend_date)
