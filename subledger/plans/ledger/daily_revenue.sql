-- uses: row_histories
SELECT timezone('America/New_York', received_at)::DATE AS day, app_name, store,
    count(*) FILTER (transaction_type = 'new_subscription') AS new_subscriptions,
    count(*) FILTER (transaction_type = 'trial_to_paid') AS trial_conversions,
    count(*) FILTER (transaction_type = 'renewal') AS renewals,
    count(*) FILTER (transaction_type = 'one_time_purchase') AS one_time_purchases,
    count(*) FILTER (NOT payment) AS refunds,
    count(*) FILTER (recovered_from_billing) AS recoveries,
    round(sum(if(payment, price, 0)), 2) AS gross,
    round(sum(if(payment, 0, abs(price))), 2) AS refunded,
    round(sum(if(payment, proceeds, -abs(proceeds))), 2) AS net_proceeds
FROM row_histories
WHERE history = 'receipt' AND NOT is_sandbox AND (payment OR transaction_type = 'refund')
GROUP BY 1, 2, 3
