-- The positive spend of each install day.
-- uses: ad_spend_sync
SELECT application_id, geo, spend_date AS cohort_day, spend_usd AS spend FROM ad_spend_sync WHERE spend_usd > 0
