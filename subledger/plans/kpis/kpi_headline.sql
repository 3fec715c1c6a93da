-- uses: trial_cohorts, install_funnel, install_to_paid
WITH periods AS (
    SELECT scope, unnest(['today', 'yesterday']) AS period, unnest([0, 1]) AS back
    FROM (SELECT 'all' AS scope UNION ALL SELECT application_id::VARCHAR FROM apps)
)
SELECT s.scope, period, trial_to_paid_rate, cancellation_rate, billing_issue_rate, paywall_rate,
    install_to_trial_rate, install_to_paid_rate,
    coalesce(trial_starts, 0) AS trial_starts,
    coalesce(converted, 0) AS converted,
    coalesce(cancelled, 0) AS cancelled,
    coalesce(in_billing_retry, 0) AS in_billing_retry,
    coalesce(f.new_users, 0) AS new_users,
    coalesce(paywalled_users, 0) AS paywalled_users,
    coalesce(trial_users, 0) AS trial_users,
    coalesce(p.new_users, 0) AS itp_new_users,
    coalesce(paid_users, 0) AS itp_paid_users
FROM periods AS s
LEFT JOIN trial_cohorts AS t ON t.scope = s.scope AND t.day = DATE '2024-06-28' - back
LEFT JOIN install_funnel AS f ON f.scope = s.scope AND f.day = DATE '2024-07-01' - back
LEFT JOIN install_to_paid AS p ON p.scope = s.scope AND p.day = DATE '2024-06-27' - back
