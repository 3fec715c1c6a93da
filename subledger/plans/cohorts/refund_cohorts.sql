-- uses: recent_signups
WITH cohorts AS (
    SELECT application_id, plan, cohort_week, count(*) AS cohort_size,
        (DATE '2024-07-01' - cohort_week)::INT AS age_days, round(sum(gross), 2) AS gross_usd,
        [
            list(refunded) FILTER (refund_age = 1), list(refunded) FILTER (refund_age BETWEEN 2 AND 7),
            list(refunded) FILTER (refund_age BETWEEN 8 AND 30), list(refunded) FILTER (refund_age > 30)
        ] AS buckets
    FROM recent_signups
    GROUP BY application_id, plan, cohort_week
), rates AS (
    SELECT * EXCLUDE (buckets),
        [round(1000 * coalesce(len(b), 0) / cohort_size) / 10 FOR b IN buckets] AS txn,
        [coalesce(round(100000 * round(list_sum(b), 2) / nullif(100 * gross_usd, 0)) / 10, 0) FOR b IN buckets] AS usd
    FROM cohorts
)
SELECT * EXCLUDE (txn, usd),
    if(age_days >= 1, txn[1], NULL) AS txn_d1, if(age_days >= 2, txn[2], NULL) AS txn_d2_7,
    if(age_days >= 8, txn[3], NULL) AS txn_d8_30, if(age_days >= 30, txn[4], NULL) AS txn_d30plus,
    if(age_days >= 1, usd[1], NULL) AS usd_d1, if(age_days >= 2, usd[2], NULL) AS usd_d2_7,
    if(age_days >= 8, usd[3], NULL) AS usd_d8_30, if(age_days >= 30, usd[4], NULL) AS usd_d30plus,
    age_days >= 2 AS mature_d1, age_days >= 8 AS mature_d2_7,
    age_days >= 31 AS mature_d8_30, age_days >= 45 AS mature_d30plus
FROM rates
