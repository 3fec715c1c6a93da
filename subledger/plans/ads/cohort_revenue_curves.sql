-- uses: cohort_events
SELECT application_id, geo, cohort_day, age, (row_number() OVER w)::INT AS point, net,
    sum(net) OVER w AS cumulative_net
FROM (SELECT application_id, geo, cohort_day, age, round(sum(net), 2) AS net FROM cohort_events GROUP BY 1, 2, 3, 4)
WHERE net <> 0
WINDOW w AS (PARTITION BY application_id, geo, cohort_day ORDER BY age)
