SELECT on_date, account_rk, currency_rk, balance_out,
       (balance_out * ifnull(quote, 1))::DECIMAL(23, 8) AS balance_out_rub
FROM ft_balance_f
LEFT JOIN quoted_rates USING (on_date, currency_rk)
WHERE on_date = DATE '2017-12-31'
