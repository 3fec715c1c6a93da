-- uses: exact_funnel
SELECT *, 100 * paywalled_users / new_users AS paywall_rate, 100 * trial_users / new_users AS install_to_trial_rate
FROM exact_funnel
WHERE day BETWEEN '2024-06-25' AND '2024-07-01'
