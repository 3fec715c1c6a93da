-- uses: trial_cohorts, install_funnel, install_to_paid
WITH counts(scope, metric, day, part, whole) AS (
    SELECT scope, 'trial_to_paid', day, converted, trial_starts FROM trial_cohorts
    UNION ALL SELECT scope, 'cancellation', day, cancelled, trial_starts FROM trial_cohorts
    UNION ALL SELECT scope, 'billing_issue', day, in_billing_retry, trial_starts FROM trial_cohorts
    UNION ALL SELECT scope, 'paywall', day, paywalled_users, new_users FROM install_funnel
    UNION ALL SELECT scope, 'install_to_trial', day, trial_users, new_users FROM install_funnel
    UNION ALL SELECT scope, 'install_to_paid', day, paid_users, new_users FROM install_to_paid
), series AS (
    SELECT scope,
        unnest(['trial_to_paid', 'cancellation', 'billing_issue', 'paywall', 'install_to_trial', 'install_to_paid'])
            AS metric,
        DATE '2024-07-01' - unnest([3, 3, 3, 0, 0, 4]) AS last_day
    FROM (SELECT 'all' AS scope UNION ALL SELECT application_id::VARCHAR FROM apps)
), points AS (
    SELECT scope, metric, last_day - unnest(range(7))::INT AS day FROM series
)
SELECT scope, metric, day, coalesce(part, 0) AS numerator, coalesce(whole, 0) AS denominator,
    100 * part / whole AS rate
FROM points LEFT JOIN counts USING (scope, metric, day)
