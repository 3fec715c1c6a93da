-- uses: cohort_events
SELECT application_id, geo, cohort_day, sum(if(recent, 0, net)) AS opening,
    sum(if(recent AND NOT refund, net, 0)) AS earned, sum(if(recent AND refund, abs(net), 0)) AS refunded,
    opening + earned - refunded AS closing, closing < opening AS dropped
FROM (SELECT *, ts >= TIMESTAMPTZ '2024-06-24 12:00:00+00' AS recent FROM cohort_events)
GROUP BY application_id, geo, cohort_day
HAVING bool_or(recent)
