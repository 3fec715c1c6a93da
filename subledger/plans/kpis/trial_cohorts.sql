-- uses: trial_outcomes
SELECT scope, day, count(*) AS trial_starts,
    count(*) FILTER (status = 'converted') AS converted,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'in_billing_retry') AS in_billing_retry,
    count(*) FILTER (status = 'expired') AS expired,
    count(*) FILTER (status = 'pending') AS pending,
    100 * converted / trial_starts AS trial_to_paid_rate,
    100 * cancelled / trial_starts AS cancellation_rate,
    100 * in_billing_retry / trial_starts AS billing_issue_rate
FROM trial_outcomes
GROUP BY scope, day
