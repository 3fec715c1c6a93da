-- uses: bucketed_cohorts
SELECT application_id, geo, range_days, grain, bucket_start, sum(buyers)::BIGINT AS buyers,
    sum(proceeds) AS proceeds, sum(spend) AS spend,
    100 * sum(proceeds) FILTER (spend > 0) / sum(spend) AS roas,
    100 * sum(p0) FILTER (spend > 0 AND age_days >= 0) / sum(spend) FILTER (age_days >= 0) AS roas_d0,
    100 * sum(p7) FILTER (spend > 0 AND age_days >= 7) / sum(spend) FILTER (age_days >= 7) AS roas_d7,
    100 * sum(p30) FILTER (spend > 0 AND age_days >= 30) / sum(spend) FILTER (age_days >= 30) AS roas_d30,
    100 * sum(p90) FILTER (spend > 0 AND age_days >= 90) / sum(spend) FILTER (age_days >= 90) AS roas_d90
FROM bucketed_cohorts JOIN (VALUES (30), (60), (90), (180)) AS ranges(range_days) ON age_days <= range_days
GROUP BY application_id, geo, range_days, grain, bucket_start
