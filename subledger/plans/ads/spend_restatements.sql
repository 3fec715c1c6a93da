-- uses: spend_by_pull
SELECT n.application_id, n.geo, n.spend_date, n.pulled_at, o.pulled_at AS previous_pulled_at, n.spend_usd,
    o.spend_usd AS previous_usd, n.spend_usd - o.spend_usd AS change_usd,
    (timezone('America/New_York', n.pulled_at)::DATE - n.spend_date)::INT AS lag_days
FROM spend_by_pull AS n
ASOF JOIN spend_by_pull AS o ON o.application_id = n.application_id AND o.geo = n.geo
    AND o.spend_date = n.spend_date AND n.pulled_at > o.pulled_at
WHERE n.spend_usd <> o.spend_usd
