-- uses: lifecycle
WITH timed AS (
    SELECT *, timezone('America/New_York', purchased_at)::DATE AS local_day FROM lifecycle
), subscriptions AS (
    SELECT application_id, subscription,
        coalesce(timezone('America/New_York', min(install_date) FILTER (charge))::DATE, min(local_day) FILTER (charge))
            AS cohort_day,
        first(plan ORDER BY purchased_at NULLS LAST, event_id) FILTER (charge) AS plan,
        min(local_day) FILTER (paid) AS start_day,
        min(local_day) FILTER (loss) AS loss_day,
        min(local_day) FILTER (cancel_reason = 'UNSUBSCRIBE') AS unsubscribe_day,
        (max(purchased_at) FILTER (paid) > max(purchased_at) FILTER (loss)) IS TRUE AS recovered,
        (max(purchased_at) FILTER (name = 'billing_issue' OR cancel_reason = 'BILLING_ERROR')
            >= max(purchased_at) FILTER (paid)) IS TRUE AS in_billing,
        bool_or(cancel_reason = 'UNSUBSCRIBE') IS TRUE AS unsubscribed,
        bool_or(name = 'expiration') AS expired
    FROM timed
    WHERE subscription IS NOT NULL
    GROUP BY application_id, subscription
    HAVING bool_or(paid)
)
SELECT application_id, subscription AS original_transaction_id, cohort_day, plan, start_day,
    (if(plan = 'annual', unsubscribe_day, if(recovered, NULL, loss_day)) - start_day)::INT AS churn_age,
    recovered, in_billing, unsubscribed, expired
FROM subscriptions
