-- Each lifecycle event in the portfolio's scope and in its app's.
-- uses: lifecycle
SELECT unnest(['all', application_id::VARCHAR]) AS scope, * FROM lifecycle
