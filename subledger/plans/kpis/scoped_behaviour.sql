-- Each behaviour event in the portfolio's scope and in its app's.
-- uses: app_events_load
SELECT unnest(['all', application_id::VARCHAR]) AS scope, * FROM app_events_load
