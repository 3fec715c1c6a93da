-- uses: exact_funnel
SELECT scope::BIGINT AS application_id, * EXCLUDE (scope) FROM exact_funnel WHERE scope <> 'all'
