SELECT on_date, account_rk, balance_out, (balance_out * ifnull(quote, 1))::DECIMAL(23, 8) AS balance_out_rub
FROM (SELECT * EXCLUDE (currency_rk) FROM ft_balance_f WHERE on_date = DATE '2017-12-31')
LEFT JOIN account_days USING (on_date, account_rk)
LEFT JOIN quoted_rates USING (on_date, currency_rk)
