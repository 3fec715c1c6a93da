-- uses: roas_cohorts, proas_cohorts
SELECT application_id, geo, cohort_day, buyers, coalesce(weekly_subs + annual_subs, 0) AS payers,
    buyers - payers AS unpaid_buyers, r.proceeds AS roas_proceeds, coalesce(p.proceeds, 0) AS proas_proceeds,
    roas_proceeds - proas_proceeds AS difference, abs(difference) <= 0.01 AS reconciled
FROM roas_cohorts AS r LEFT JOIN proas_cohorts AS p USING (application_id, geo, cohort_day)
