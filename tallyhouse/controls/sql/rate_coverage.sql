SELECT on_date, currency_rk,
       CASE WHEN rate_found THEN 'exact' WHEN quote IS NOT NULL THEN 'interval_only' ELSE 'none' END AS coverage,
       count(*) AS accounts, sum(debet_amount) AS debet_amount, sum(credit_amount) AS credit_amount
FROM fx_exact_date
JOIN account_days USING (on_date, account_rk)
LEFT JOIN interval_rates USING (on_date, currency_rk)
WHERE currency_code NOT IN ('810', '643')
GROUP BY ALL
