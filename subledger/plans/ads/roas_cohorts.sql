-- uses: cohort_events, cohort_spend
SELECT application_id, geo, cohort_day, (DATE '2024-07-01' - cohort_day)::INT AS age_days,
    count(DISTINCT subscription) AS buyers, spend,
    round(sum(if(age <= 0, net, 0)), 2) AS p0,
    round(sum(if(age <= 7, net, 0)), 2) AS p7,
    round(sum(if(age <= 14, net, 0)), 2) AS p14,
    round(sum(if(age <= 30, net, 0)), 2) AS p30,
    round(sum(if(age <= 45, net, 0)), 2) AS p45,
    round(sum(if(age <= 60, net, 0)), 2) AS p60,
    round(sum(if(age <= 90, net, 0)), 2) AS p90,
    round(sum(net), 2) AS proceeds,
    round(sum(if(refund, abs(net), 0)), 2) AS refunds
FROM cohort_events LEFT JOIN cohort_spend USING (application_id, geo, cohort_day)
GROUP BY application_id, geo, cohort_day, spend
