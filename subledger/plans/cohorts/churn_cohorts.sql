-- uses: recent_signups
SELECT application_id, plan, cohort_week, count(*) AS cohort_size,
    (DATE '2024-07-01' - cohort_week)::INT AS age_days,
    if(age_days >= 0, round(1000 * count(*) FILTER (lost_age = 0) / cohort_size) / 10, NULL) AS d0,
    if(age_days >= 1, round(1000 * count(*) FILTER (lost_age BETWEEN 1 AND 7) / cohort_size) / 10, NULL) AS d1_7,
    if(age_days >= 8, round(1000 * count(*) FILTER (lost_age BETWEEN 8 AND 30) / cohort_size) / 10, NULL) AS d8_30,
    if(age_days >= 30, round(1000 * count(*) FILTER (lost_age > 30) / cohort_size) / 10, NULL) AS d30plus,
    age_days >= 1 AS mature_d0, age_days >= 8 AS mature_d1_7,
    age_days >= 31 AS mature_d8_30, age_days >= 45 AS mature_d30plus
FROM recent_signups
GROUP BY application_id, plan, cohort_week
