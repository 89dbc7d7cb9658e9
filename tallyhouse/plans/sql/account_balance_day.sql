SELECT * FROM daily_balances WHERE on_date = DATE '2018-01-01'
