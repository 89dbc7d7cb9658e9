SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub, quote AS rate,
       (balance_out * quote)::DECIMAL(38, 8) AS revalued_rub, revalued_rub - balance_out_rub AS difference_rub
FROM (
    SELECT * FROM daily_balances JOIN account_days USING (on_date, account_rk)
    WHERE on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31') AND currency_code NOT IN ('810', '643')
)
ASOF LEFT JOIN (SELECT * FROM quoted_rates WHERE quote IS NOT NULL) USING (currency_rk, on_date)
