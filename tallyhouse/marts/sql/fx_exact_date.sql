SELECT on_date, account_rk,
       credit_amount, (credit_amount * ifnull(quote, 1))::DECIMAL(23, 8) AS credit_amount_rub,
       debet_amount, (debet_amount * ifnull(quote, 1))::DECIMAL(23, 8) AS debet_amount_rub,
       ifnull(quote, 1)::DECIMAL(14, 8) AS rate, quote IS NOT NULL AS rate_found
FROM daily_sums
LEFT JOIN account_days USING (on_date, account_rk)
LEFT JOIN quoted_rates USING (on_date, currency_rk)
